"""Partitioned storage of canonical ledger tables.

Each table is a Parquet folder partitioned by ``xid``. Writing a set of
ledgers replaces exactly their partitions in one write: Spark's dynamic
partition overwrite replaces the partitions that receive rows, and every
ledger of the set receives a marker row, so one whose new content is empty
loses its old rows too. Reading leaves the markers out. Other ledgers'
partitions are never touched. The writes are repeatable: running the same
write again leaves the same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerforge.session import ensure_checkpoint_dir

#: True on the one row of each written partition that stands for the write, null on all others.
MARKER = "_written"
#: Name of the append that brought a row; null on rows that replaced a partition.
APPEND = "_append"
#: Fingerprints are hex digits, which zstd stores in about half the bytes that Spark's default takes.
COMPRESSION = "zstd"


class LedgerStore:
    """Tables under one base path, partitioned by ledger (``xid``)."""

    #: Whether a table's files may differ in their columns.
    mixed_columns = False

    def __init__(self, spark: SparkSession, base: str, key: str = "xid", key_type: str = "bigint"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.key, self.key_type = key, key_type
        ensure_checkpoint_dir(spark)

    def path(self, table: str) -> str:
        return f"{self.base}/{table}"

    def exists(self, table: str) -> bool:
        """Whether the table holds any file or partition; a write without rows may leave none."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        files = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = files.listStatusIterator(p) if files.exists(p) else None
        while found is not None and found.hasNext():
            name = found.next().getPath().getName()
            # A partition folder may begin with an underscore, as Spark's own hidden files do.
            if name[0] not in "_." or "=" in name:
                return True
        return False

    def read(self, table: str) -> DataFrame:
        """The table; a text key such as ``0012`` stays text, whatever its partitions look like."""
        found = self.spark.read.option("mergeSchema", self.mixed_columns).parquet(self.path(table))
        if self.key in found.columns and self.key_type != found.schema[self.key].dataType.simpleString():
            fields = [StructField(f.name, StringType()) if f.name == self.key else f for f in found.schema]
            typed = self.spark.read.schema(StructType(fields)).parquet(self.path(table))
            found = typed.withColumn(self.key, F.col(self.key).cast(self.key_type))
        found = found.drop(APPEND)
        return found.filter(F.col(MARKER).isNull()).drop(MARKER) if MARKER in found.columns else found

    def replace_ledgers(self, table: str, df: DataFrame, ledgers: DataFrame, laid_out: bool = False) -> None:
        """Replace the partitions of ``ledgers`` (a DataFrame of ``xid``) with ``df``.

        ``laid_out`` says that each ledger's rows are already in as few tasks as their size allows.
        """
        markers = ledgers.select(self.key).distinct().withColumn(MARKER, F.lit(True))
        rows = df.withColumn(MARKER, F.lit(None).cast("boolean")).unionByName(markers, allowMissingColumns=True)
        # Rows of one ledger meet in as few tasks as their size allows, so a small one is a single file.
        (rows if laid_out else rows.hint("rebalance", self.key)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").option("compression", COMPRESSION).partitionBy(self.key).parquet(self.path(table))

    def add_rows(self, table: str, df: DataFrame, laid_out: bool = False) -> DataFrame:
        """Append ``df`` to the partitions of its ledgers and return the added rows, read back.

        ``laid_out`` says that each ledger's rows are already in as few tasks as their size allows.
        """
        name = uuid.uuid4().hex
        rows = df.withColumn(MARKER, F.lit(None).cast("boolean")).withColumn(APPEND, F.lit(name))
        (rows if laid_out else rows.hint("rebalance", self.key)).write.mode("append").option("compression", COMPRESSION).partitionBy(self.key).parquet(self.path(table))
        added = self.spark.read.schema(rows.schema).parquet(self.path(table))
        return added.filter(F.col(APPEND) == name).select(df.columns)

    def clear_ledgers(self, table: str, ledgers: DataFrame) -> None:
        """Empty the partitions of ``ledgers`` in ``table`` by overwriting them
        with no rows; other ledgers are untouched."""
        if self.exists(table):
            stored = self.read(table)
            held = ledgers.join(stored.select(self.key).distinct(), self.key, "left_semi")
            self.replace_ledgers(table, self.spark.createDataFrame([], stored.schema), held)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Replace an unpartitioned ``table`` with ``df``, which is staged first,
        so that it may read the table, and return it read back."""
        self.stage(f"{table}__next", df).write.mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def rewrite(self, table: str, transform) -> DataFrame:
        """Replace an unpartitioned ``table`` with ``transform(table)``."""
        return self.overwrite(table, transform(self.read(table)))

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under a fresh name and return it read back, so later
        steps reuse the stored rows and no other run ever changes them."""
        path = f"{self.path(table)}__{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def latest_outcomes(self) -> DataFrame:
        """The last recorded outcome of each ledger."""
        rows = self.read("outcomes")
        last = rows.groupBy("xid").agg(F.max_by(F.struct(*rows.columns), "logged_at").alias("_o"))
        return last.select("_o.*")

    def loaded_and_stored(self) -> DataFrame | None:
        """Ledgers recorded as loaded that also hold accounts or journal rows;
        None for a new store."""
        if not (self.exists("outcomes") and (self.exists("accounts") or self.exists("journal"))):
            return None
        logged = self.latest_outcomes().filter(F.col("status") == "loaded").select("xid")
        parts = [self.read(t).select("xid") for t in ("accounts", "journal") if self.exists(t)]
        stored = parts[0]
        for p in parts[1:]:
            stored = stored.unionByName(p)
        return logged.join(stored.distinct(), "xid", "left_semi")
