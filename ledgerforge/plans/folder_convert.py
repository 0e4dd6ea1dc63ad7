"""Conversion of uploads that arrive as folders of table files.

The files of all ledgers are staged together (``ledgerforge.plans.folders``).
Out of the staged records come the same canonical tables as from books that
were loaded into raw tables, whatever fields a ledger's files have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.numeric import sum_money
from ledgerforge.operators import accounts as acc_ops
from ledgerforge.operators import dimensions as dim_ops
from ledgerforge.operators import folders as ops
from ledgerforge.operators import journal as jnl_ops
from ledgerforge.plans import folders
from ledgerforge.plans.convert import Conversion, store_ledgers
from ledgerforge.schemas import columns_of, type_of
from ledgerforge.session import work_path
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sources.books import Books

#: Raw tables that a folder may bring beside its journal.
TABLES = ["km", "kmye", "xm", "xmye", "t_itemclass"]


class FolderConversion(Conversion):
    """The canonical tables of staged folders; ``files`` lists the files of every folder, staged or not."""

    def __init__(self, files: DataFrame, staged: DataFrame):
        self.files, self.staged = files, staged
        self.books = Books(staged.sparkSession, frames={name: ops.raw_table(staged, name) for name in TABLES})
        self.accounts = acc_ops.build_accounts(self.books.km, self.books.kmye)
        self.parents = acc_ops.resolve_parents(self.accounts)
        self.lines = ops.folder_lines(staged)
        self.journal = jnl_ops.conform_lines(self.lines)
        self.links = ops.folder_links(staged)
        self.balances = dim_ops.dimension_balances(self.links, self.books.xm, self.books.xmye)

    def outcomes(self) -> DataFrame:
        """xid, status, stage, accounts, lines, links, debit, credit for every folder."""
        def flag(rows: DataFrame, name: str) -> DataFrame:
            return rows.select("xid").distinct().withColumn(name, F.lit(True))

        lines = self.journal.groupBy("xid").agg(
            F.count("*").alias("_lines"), sum_money(F.col("debit")).alias("_debit"), sum_money(F.col("credit")).alias("_credit"))
        found = self.files.select("xid").distinct()
        for part in [flag(self.staged, "_staged"), lines, flag(self.books.kmye.filter("ncye <> 0"), "_opening"),
                     flag(self.books.km.filter("kmdm is null"), "_no_code"), *self.chart_facts()]:
            found = found.join(part, "xid", "left")
        stage = (F.when(F.col("_staged").isNull(), "folder")
                 .when(F.col("_lines").isNull() & F.col("_opening").isNull(), "balance")
                 .when(F.col("_no_code").isNotNull() | F.col("_acc_bad").isNotNull(), "accounts")
                 .when(F.col("_has_dims").isNotNull() & F.col("_bal").isNull(), "dimensions"))
        found = found.withColumn("stage", stage)

        def amount(name: str, kind: str) -> Column:
            return F.when(F.col("stage").isNull() & F.col(f"_{name}").isNotNull(), F.col(f"_{name}")).otherwise(0).cast(kind).alias(name)

        return found.select(
            "xid", F.when(F.col("stage").isNull(), "loaded").otherwise("failed").alias("status"), "stage", amount("acc", "bigint").alias("accounts"),
            amount("lines", "bigint"), amount("links", "bigint"), amount("debit", "decimal(20,2)"), amount("credit", "decimal(20,2)"))

    def ledger_tables(self) -> dict[str, DataFrame]:
        links = self.links.withColumn("data_year", F.lit(None).cast("int"))
        return {
            "dimension_types": dim_ops.dimension_types(self.books.t_itemclass),
            "dimension_items": dim_ops.dimension_items(self.books.xm),
            "accounts": self.finished_accounts(),
            "journal": self.finished_journal(),
            "links": dim_ops.with_link_fingerprint(links),
            "dimension_balances": self.balances,
        }


def _convert(spark: SparkSession, root: str, store_path: str | None) -> tuple[DataFrame, LedgerStore]:
    store = LedgerStore(spark, store_path or work_path(spark, "folder-ledgers"))
    files = spark.read.parquet(f"{root}/upload_files.parquet")
    return store_ledgers(FolderConversion(files, folders.stage(spark, root)), store), store


def convert_folders(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Convert every upload folder under ``root`` into a ledger store and return one outcome each.

    Stages, in the order in which they are checked: ``folder`` (no manifest, or no
    table with records), ``balance`` (no journal and no opening balance),
    ``accounts`` (a missing or repeated code, or no single parent) and
    ``dimensions`` (declared, but without a single balance).
    """
    return _convert(spark, root, store_path)[0]


def finish_folder_journal(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Convert the folders and read back the stored journal, with the columns of ``finish_journal``."""
    rows = _convert(spark, root, store_path)[1].read("journal")
    return rows.select("xid", *[c for c in rows.columns if c != "xid"])


def _raw_table_sql(name: str, where: str) -> str:
    """The staged records of a table with its declared columns."""
    def value(column: str) -> str:
        cell = f"max(cell) FILTER (column_name = '{column}')"
        number = f"try_cast({cell} AS DECIMAL(19,3))"
        whole = f"CASE WHEN {number} = floor({number}) THEN {number} END"
        kind = type_of(name, column)
        return f"{cell if kind == 'string' else f'CAST({whole} AS BIGINT)' if 'int' in kind else number} AS {column}"
    columns = [value(c) for c in columns_of(name) if c not in ("xid", "volume")]
    return f"SELECT xid, table_name, row_no, 'jzpz' AS volume, {', '.join(columns)} FROM cells WHERE {where} GROUP BY xid, table_name, row_no"


CONVERT_FOLDERS_SQL = f"""
WITH cells AS (SELECT * REPLACE (CASE WHEN is_number THEN CAST(try_cast(cell AS DECIMAL(19,3)) AS VARCHAR) ELSE cell END AS cell)
               FROM ({folders.STAGED_CELLS_SQL})),
{', '.join(f"{name} AS ({_raw_table_sql(name, f"table_name = '{name}'")})" for name in TABLES)},
jzpz AS ({_raw_table_sql("jzpz", """xid IN (SELECT xid FROM cells WHERE table_name = 'jzpz') AND (table_name = 'jzpz' OR (xid, table_name) IN (
    SELECT (xid, lower(cell)) FROM cells WHERE table_name = 'pzk' AND column_name = 'pzk_tablename' AND cell LIKE 'Jzpz%'))""")}),
lines AS (SELECT xid, count(*) AS n, sum(debit) AS debit, sum(credit) AS credit FROM ({jnl_ops.SPLIT_DEBIT_CREDIT_SQL}) GROUP BY xid),
links AS ({folders.LINK_FOLDER_DIMENSIONS_SQL}),
accounts AS ({acc_ops.BUILD_ACCOUNTS_SQL}),
bad AS (SELECT xid FROM km GROUP BY xid, trim(kmdm) HAVING count(*) > 1 OR count(kmdm) = 0
        UNION SELECT xid FROM ({acc_ops.RESOLVE_PARENTS_SQL}) WHERE status IN ('no_parent', 'several_parents')),
held AS (SELECT DISTINCT l.xid FROM links l JOIN xm ON xm.xid = l.xid AND trim(xm.xmdm) = l.item_code
         JOIN xmye b ON b.xid = l.xid AND trim(b.kmdm) = l.account_code AND trim(b.xmdm) = l.item_code),
judged AS (SELECT xid, CASE
    WHEN xid NOT IN (SELECT xid FROM cells) THEN 'folder'
    WHEN xid NOT IN (SELECT xid FROM lines) AND xid NOT IN (SELECT xid FROM kmye WHERE ncye <> 0) THEN 'balance'
    WHEN xid IN (SELECT xid FROM bad) THEN 'accounts'
    WHEN xid IN (SELECT xid FROM t_itemclass) AND xid IN (SELECT xid FROM xm) AND xid NOT IN (SELECT xid FROM held) THEN 'dimensions'
  END AS stage FROM (SELECT DISTINCT xid FROM upload_files))
SELECT xid, CASE WHEN stage IS NULL THEN 'loaded' ELSE 'failed' END AS status, stage,
  CASE WHEN stage IS NULL THEN (SELECT count(*) FROM accounts a WHERE a.xid = j.xid) ELSE 0 END AS accounts,
  CASE WHEN stage IS NULL THEN coalesce(l.n, 0) ELSE 0 END AS lines,
  CASE WHEN stage IS NULL THEN (SELECT count(*) FROM links k WHERE k.xid = j.xid) ELSE 0 END AS links,
  CAST(CASE WHEN stage IS NULL THEN coalesce(l.debit, 0) ELSE 0 END AS DECIMAL(20,2)) AS debit,
  CAST(CASE WHEN stage IS NULL THEN coalesce(l.credit, 0) ELSE 0 END AS DECIMAL(20,2)) AS credit
FROM judged j LEFT JOIN lines l USING (xid)
"""
