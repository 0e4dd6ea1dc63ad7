"""Remote catalogs over JDBC: partitioned reads with pushdown, bulk writes by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_remote_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
                      predicate: str | None = None, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None, partitions: int = 8,
                      properties: dict | None = None) -> DataFrame:
    """Read a remote table (the upload catalog, a client list or a project's
    fingerprints). Selected columns and ``predicate`` are pushed to the
    database; a numeric ``partition_column`` splits the read into parallel
    range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    df = reader.load()
    if predicate:
        df = df.filter(predicate)
    if columns:
        df = df.select(*columns)
    return df


def write_remote_table(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                       properties: dict | None = None, mode: str = "append") -> None:
    """Bulk-insert rows into an existing remote table, matching columns by name."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
