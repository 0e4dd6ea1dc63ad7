"""A folder of raw upload tables, read lazily with declared schemas.

``Books`` gives each raw table as a DataFrame read from
``<root>/<table>.parquet`` with the schema of ``ledgerforge.schemas``, so no
schema is inferred and the columns a query does not use are pruned at the
scan. Journal rows also get ``_row_ref``, the file and row position of the
raw line: a stable identity for line ids that survives filter pushdown and
recomputation, and distinguishes exact repeated lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.schemas import RAW_SCHEMAS, columns_of, schema_of

ROW_REF = "_row_ref"


def _with_row_ref(df: DataFrame) -> DataFrame:
    return df.withColumn(
        ROW_REF,
        F.concat(F.lower(F.hex(F.xxhash64(F.col("_metadata.file_path")))), F.lit("."),
                 F.col("_metadata.row_index").cast("string")))


class Books:
    """Raw tables of many uploads, one DataFrame per table name."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: dict[str, DataFrame] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no table {name!r} and no folder to read it from")
            df = self._load(name)
            if name == "jzpz":
                df = _with_row_ref(df)
            self._frames[name] = df
        return self._frames[name]

    def _load(self, name: str) -> DataFrame:
        path, schema = f"{self.root}/{name}.{self.fmt}", schema_of(name)
        if name == "t_itemdetail":
            # One column for each dimension class, as many as the books have.
            found = self.spark.read.format(self.fmt).load(path).columns
            more = [c for c in found if re.fullmatch(r"f[0-9]+", c) and c not in columns_of(name)]
            schema += "".join(f", {c} string" for c in more)
        return self.spark.read.format(self.fmt).schema(schema).load(path)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def only(self, xids) -> "Books":
        """The same books restricted to some upload ids (a list, or a DataFrame
        with ``xid``). A list becomes a filter pushed down to every scan;
        conversion is per upload, so a subset converts exactly as it would
        with all uploads together."""
        frames = {}
        for name in RAW_SCHEMAS:
            if "xid" not in columns_of(name):
                frames[name] = self.table(name)
            elif isinstance(xids, DataFrame):
                frames[name] = self.table(name).join(F.broadcast(xids.select("xid").distinct()), "xid", "left_semi")
            else:
                frames[name] = self.table(name).filter(F.col("xid").isin(list(xids)))
        return Books(self.spark, self.root, frames, self.fmt)

    def with_tables(self, **frames: DataFrame) -> "Books":
        """A copy whose named tables are replaced (for subsets or streams)."""
        merged = dict(self._frames)
        merged.update(frames)
        return Books(self.spark, self.root, merged, self.fmt)


def read_books(spark: SparkSession, root: str) -> Books:
    return Books(spark, root)
