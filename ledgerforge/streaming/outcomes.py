"""Streaming over the conversion outcome log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import schema_of
from ledgerforge.streaming.changes import latest_rows, run_available, write_batch_changes

COLUMNS = ["day", "outcome", "uploads"]


def daily_outcome_counts_stream(spark: SparkSession, source: str, checkpoint: str, output: str) -> DataFrame:
    """Distinct uploads per (day, outcome) while the outcome log streams in.

    Each (day, outcome, upload) is kept once by streaming de-duplication,
    so exact repeated records and repeated uploads count once, and late
    records update their day. No watermark: nothing is dropped for lateness.
    """
    log = spark.readStream.schema(schema_of("upload_log")).parquet(source)
    counts = (log.select(F.to_date("logged_at").alias("day"), "outcome", "xid")
              .dropDuplicates(["day", "outcome", "xid"])
              .groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("uploads")))
    run_available(lambda: counts.writeStream.outputMode("update").foreachBatch(write_batch_changes(output))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return latest_rows(spark, output, ["day", "outcome"], COLUMNS)


# Final state of the outcome-log stream, stated over the whole log.
DAILY_OUTCOME_COUNTS_SQL = """
SELECT CAST(logged_at AS DATE) AS day, outcome, count(DISTINCT xid) AS uploads FROM upload_log GROUP BY ALL
"""
