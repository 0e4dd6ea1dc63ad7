"""Upload folders: find each ledger's table files and load raw tables across ledgers.

An upload unpacks to one folder per ledger holding one file per raw table
plus a manifest. Listing uses Spark's ``binaryFile`` source with the
content column pruned, so only paths and sizes are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw table names kept from an upload folder (lower-cased file stems); any
# stem containing "jzpz" is kept too, as an extra journal volume.
KNOWN_TABLES = ["km", "kmye", "xm", "xmye", "bm", "bmye", "wl", "wlye", "t_fzye", "t_itemclass",
                "t_itemdetail", "jzpz", "pzk"]
JOURNAL_STEM = "jzpz"
# Manifest file every ledger folder must hold (lower-cased name ending).
MANIFEST_SUFFIX = "ztsjbf.ini"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its ledger folder (the first level below root)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    base = root.rstrip("/")
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.") + "/", "")
    return files.select(
        "path", "length",
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("ledger"),
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"))


def kept_table(file_name: Column, extensions: Sequence[str] = (".db", ".ini")) -> Column:
    """The table that a file of this name holds, or null when it isn't kept."""
    stem = F.lower(F.regexp_replace(file_name, r"\.[^.]*$", ""))
    ext_ok = F.lit(False)
    for ext in extensions:
        ext_ok = ext_ok | file_name.endswith(ext)
    return F.when(ext_ok & (stem.isin(KNOWN_TABLES) | stem.contains(JOURNAL_STEM)), stem)


def discover_tables(files: DataFrame, extensions: Sequence[str] = (".db", ".ini")) -> DataFrame:
    """Kept table files of each ledger folder, and the rejected ledgers.

    ``files`` has ledger, path, file_name and length, as ``list_files`` gives them.

    A file is kept when its extension (case as written) is one of
    ``extensions`` and its lower-cased stem is a known table name or
    contains ``jzpz``. A ledger is accepted when it has a non-empty
    manifest and at least one kept file. One row per kept file of an
    accepted ledger (ledger, table_name, path, accepted=true, reason null),
    and one row per rejected ledger (table_name and path null).
    """
    files = files.filter(F.col("ledger") != "")
    kept = (files.select("ledger", kept_table(F.col("file_name"), extensions).alias("table_name"), "path")
            .filter(F.col("table_name").isNotNull()))
    manifest = (files.filter(F.lower("file_name").endswith(MANIFEST_SUFFIX) & (F.col("length") > 0))
                .select("ledger").distinct().withColumn("_m", F.lit(True)))
    has_kept = kept.select("ledger").distinct().withColumn("_k", F.lit(True))
    ledgers = (files.select("ledger").distinct().join(manifest, "ledger", "left").join(has_kept, "ledger", "left"))
    reason = (F.when(F.col("_m").isNull(), F.lit("no manifest"))
              .when(F.col("_k").isNull(), F.lit("no table files")))
    assessed = ledgers.select("ledger", reason.alias("reason"))
    ok = assessed.filter(F.col("reason").isNull()).select("ledger")
    accepted = kept.join(ok, "ledger").select("ledger", "table_name", "path", F.lit(True).alias("accepted"),
                                              F.lit(None).cast("string").alias("reason"))
    rejected = assessed.filter(F.col("reason").isNotNull()).select(
        "ledger", F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("string").alias("path"),
        F.lit(False).alias("accepted"), "reason")
    return accepted.unionByName(rejected)


def load_raw_tables(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet",
                    ledger_pattern: str = r"/([^/]+)/[^/]*$") -> DataFrame:
    """One raw table of many ledgers from per-ledger extract files.

    Files may have different columns: each path (one folder per layout) is
    read on its own (Parquet schemas merged within it, CSV by its header),
    and the layouts are unioned by name, a column missing from a layout
    reading as null. Column
    names are lower-cased. The ledger comes from the file's folder name.
    A file without rows contributes nothing, so an empty file is the same
    as an absent table.
    """
    out = None
    for path in paths:
        reader = spark.read
        if fmt == "parquet":
            reader = reader.option("mergeSchema", "true")
        elif fmt == "csv":
            # Each layout folder carries its own header; values stay text.
            reader = reader.option("header", "true")
        df = reader.format(fmt).load(path)
        df = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns],
                       F.regexp_extract(F.col("_metadata.file_path"), ledger_pattern, 1).alias("ledger"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def table_presence(df: DataFrame, table: str) -> DataFrame:
    """(ledger, table, rows) for ledgers whose file of ``table`` has rows."""
    return df.groupBy("ledger").agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(table))
