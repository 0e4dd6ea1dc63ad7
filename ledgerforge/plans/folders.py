"""Jobs over upload folders: ``upload_files`` lists their files, ``upload_records`` holds the files' records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import folders as ops
from ledgerforge.session import work_path
from ledgerforge.sources import files as sources


def _files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{root}/upload_files.parquet"), spark.read.parquet(f"{root}/upload_records.parquet")


def discover_tables(spark: SparkSession, root: str) -> DataFrame:
    """ledger, table_name, path, accepted, reason: kept table files, and ledgers without a manifest or kept file.

    A file's length is its number of records.
    """
    files, records = _files(spark, root)
    lengths = records.groupBy("file_id").agg(F.count("*").alias("length"))
    return sources.discover_tables(files.join(lengths, "file_id", "left").select(
        F.col("xid").cast("string").alias("ledger"), "path", F.regexp_extract("path", "[^/]*$", 0).alias("file_name"),
        F.coalesce("length", F.lit(0)).alias("length")))


def stage(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the records of all ledgers to ``path``/tables, one partition per table, and the
    rejected folders to ``path``/rejected; return the staged records."""
    path = path or work_path(spark, "staged-folders")
    files, records = _files(spark, root)
    ops.rejected_folders(files).write.parquet(f"{path}/rejected")
    staged = ops.stage_records(files, records)
    staged.hint("rebalance", "table_name").write.partitionBy("table_name").parquet(f"{path}/tables")
    return spark.read.schema(staged.schema).parquet(f"{path}/tables")


def stage_upload_folders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """xid, table_name, column_name, staged_type, row_count, filled, total of every staged table."""
    return ops.staged_columns(stage(spark, root, path)).select(
        "xid", "table_name", "column_name", "staged_type", "row_count", "filled", "total")


def link_folder_dimensions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """xid, fdetailid, class_id, type_code, account_code, item_code, opening, debit, credit."""
    return ops.folder_links(stage(spark, root, path))


_NUMBER_TYPES = ", ".join(f"'{t}'" for t in ops.NUMBER_TYPES)
_KNOWN_TABLES = ", ".join(f"'{t}'" for t in sources.KNOWN_TABLES)
_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

STAGED_CELLS_SQL = f"""
WITH named AS (SELECT *, regexp_extract(path, '[^/]*$') AS name FROM upload_files),
kept AS (SELECT *, lower(regexp_replace(name, '\\.[^.]*$', '')) AS table_name FROM named
         WHERE (name LIKE '%.db' OR name LIKE '%.ini')
           AND xid IN (SELECT xid FROM upload_files WHERE lower(path) LIKE '%ztsjbf.ini')
           AND len(fields) > 0 AND file_id IN (SELECT file_id FROM upload_records)),
newest AS (SELECT xid, table_name, max(file_id) AS file_id FROM kept
           WHERE table_name IN ({_KNOWN_TABLES}) OR table_name LIKE '%jzpz%' GROUP BY ALL),
cols AS (SELECT n.*, lower(f.fields[i]) AS column_name, min(i) AS at
         FROM newest n JOIN upload_files f USING (file_id), range(1, 1000) r(i) WHERE i <= len(f.fields) GROUP BY ALL)
SELECT c.xid, c.table_name, r.row_no, c.column_name, coalesce(f.types[c.at] IN ({_NUMBER_TYPES}), false) AS is_number, r.cells[c.at] AS cell
FROM cols c JOIN upload_files f USING (file_id) JOIN upload_records r USING (file_id)
"""

STAGE_UPLOAD_FOLDERS_SQL = f"""
SELECT xid, table_name, column_name, CASE WHEN is_number THEN 'decimal(19,3)' ELSE 'text' END AS staged_type, count(*) AS row_count,
  CASE WHEN is_number THEN count(try_cast(cell AS DECIMAL(19,3))) ELSE count(cell) END AS filled,
  CASE WHEN is_number THEN coalesce(sum(try_cast(cell AS DECIMAL(19,3))), 0) END::DECIMAL(38,3) AS total
FROM ({STAGED_CELLS_SQL}) GROUP BY xid, table_name, column_name, is_number
"""

LINK_FOLDER_DIMENSIONS_SQL = f"""
WITH cells AS ({STAGED_CELLS_SQL}),
class AS (SELECT xid, row_no, max(cell) FILTER (column_name = 'fitemclassid')::INTEGER AS class_id,
            max(cell) FILTER (column_name = 'fitemid') AS type_code FROM cells WHERE table_name = 't_itemclass' GROUP BY ALL),
ids AS (SELECT xid, row_no, cell::BIGINT AS fdetailid FROM cells WHERE table_name = 't_itemdetail' AND column_name = 'fdetailid'),
item AS (SELECT * FROM ids JOIN cells USING (xid, row_no) WHERE table_name = 't_itemdetail' AND {_TRIM.format(c='cell')} <> ''),
bal AS (SELECT xid, row_no, max(cell) FILTER (column_name = 'fdetailid')::BIGINT AS fdetailid,
          max(cell) FILTER (column_name = 'kmdm') AS kmdm, {', '.join(
              f"coalesce(max(cell) FILTER (column_name = '{c}')::DECIMAL(19,3), 0) AS {c}" for c in ("ncye", "jfje1", "dfje1"))}
        FROM cells WHERE table_name = 't_fzye' GROUP BY ALL)
SELECT xid, fdetailid, class_id, {_TRIM.format(c='type_code')} AS type_code, {_TRIM.format(c='kmdm')} AS account_code,
  {_TRIM.format(c='cell')} AS item_code, ncye AS opening, jfje1 AS debit, dfje1 AS credit
FROM item JOIN class USING (xid) JOIN bal USING (xid, fdetailid) WHERE column_name = 'f' || class_id
"""
