"""Streaming conversion: convert each eligible upload once as catalog rows arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.text import integer_text
from ledgerforge.operators import catalog as cat_ops
from ledgerforge.plans.convert import run_conversion
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sources.books import Books
from ledgerforge.streaming.changes import run_available
from ledgerforge.streaming.uploads import catalog_stream


def ingest_upload_stream(spark: SparkSession, source: str, books: Books, log: DataFrame, store: LedgerStore,
                         checkpoint: str, as_of: dt.date = dt.date(2025, 6, 30), lookback: int = 200) -> DataFrame:
    """Convert eligible uploads of a catalog stream into ``store`` and verify them.

    Eligibility is that of ``pending_uploads`` against ``log`` as it was
    when the stream started: not settled, a known client, a recent fiscal
    year, and an id above the highest loaded id minus ``lookback``. Each
    micro-batch converts its eligible ids that the store has not processed
    yet (so copies and re-sends convert once), writes their ledgers and
    verification findings and outcomes, in that order, so a batch that
    stops halfway is repeated whole. Returns
    xid, status, stage of every upload the stream converted.
    """
    settled = log.filter(F.col("outcome").isin(cat_ops.SETTLED_OUTCOMES)).select("xid").distinct()
    top = log.filter(F.col("outcome") == "loaded").agg(F.max("xid")).first()[0]
    year = integer_text("ztyear")

    def process(batch: DataFrame, batch_id: int) -> None:
        # Copies of an upload may arrive in any order: judge the row that de-duplication keeps.
        store.append("arrivals", batch.withColumn("_batch", F.lit(batch_id)))
        arrived = store.read("arrivals").drop("_batch").join(batch.select("xid").distinct(), "xid", "left_semi")
        cand = (cat_ops.dedupe_uploads(arrived).join(settled, "xid", "left_anti")
                .filter(F.col("customid").isNotNull() & year.isNotNull() & ((F.lit(as_of.year) - year) < 5)))
        if top is not None:
            cand = cand.filter(F.col("xid") > F.lit(top - lookback))
        ids = cand.select("xid").distinct()
        if store.exists("outcomes"):
            ids = ids.join(store.read("outcomes").select("xid"), "xid", "left_anti")
        ids = store.stage("ingest_batch_ids", ids)
        if ids.isEmpty():
            return
        run_conversion(books.only(ids), store, verify=True)

    stream = catalog_stream(spark, source)
    run_available(lambda: stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                  .trigger(availableNow=True).start())
    if not store.exists("outcomes"):
        return spark.createDataFrame([], "xid bigint, status string, stage string")
    return store.latest_outcomes().select("xid", "status", "stage")


def _ingest_sql() -> str:
    from ledgerforge.operators.catalog import PENDING_UPLOADS_SQL
    from ledgerforge.plans.convert import CONVERT_UPLOADS_SQL
    return f"""
SELECT xid, status, stage FROM ({CONVERT_UPLOADS_SQL})
WHERE xid IN (SELECT xid FROM ({PENDING_UPLOADS_SQL}))
"""


# Final state of the ingestion stream: the pending uploads' conversion outcomes.
INGEST_UPLOAD_STREAM_SQL = _ingest_sql()
