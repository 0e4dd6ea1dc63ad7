"""The whole conversion: raw books of many uploads to canonical ledger tables.

``conversion_outcomes`` decides, per upload, whether it converts and which
stage fails first; it is a pure DataFrame. ``run_conversion`` runs the job:
it writes the canonical tables of every loaded upload (replacing that
ledger's earlier content), writes nothing for failed uploads, records the
outcomes with time and message, and skips uploads the store already holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.functions.text import trim_ws
from ledgerforge.operators import accounts as acc_ops
from ledgerforge.operators import catalog as cat_ops
from ledgerforge.operators import dimensions as dim_ops
from ledgerforge.operators import journal as jnl_ops
from ledgerforge.operators import quality as q_ops
from ledgerforge.operators import statements as st_ops
from ledgerforge.session import work_path
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sources.books import Books

# Conversion stages in the order they are checked.
STAGES = ["period", "balance", "accounts", "dimensions"]

def _flag(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _ids(*dfs: DataFrame) -> DataFrame:
    out = None
    for df in dfs:
        part = df.select("xid")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


class Conversion:
    """The canonical tables of a set of books, built lazily and shared by
    the outcome check and the writes."""

    def __init__(self, books: Books):
        self.books = books
        self.catalog = cat_ops.dedupe_uploads(books.uploads)
        self.periods = cat_ops.fiscal_periods(self.catalog)
        self.accounts = acc_ops.build_accounts(books.km, books.kmye)
        self.parents = acc_ops.resolve_parents(self.accounts)
        self.layouts = jnl_ops.journal_layouts(books.jzpz)
        self.lines = jnl_ops.dated_lines(books.jzpz, books.pzk, self.periods, self.layouts)
        self.journal = jnl_ops.conform_lines(self.lines)
        self.links = dim_ops.unpivot_dimensions(books.t_itemdetail, books.t_fzye, books.t_itemclass,
                                                self.periods)
        self.balances = dim_ops.dimension_balances(self.links, books.xm, books.xmye)

    def keep(self, uploads: DataFrame) -> None:
        """Leave out the journal lines of all but ``uploads`` (a DataFrame of ``xid``)."""
        self.lines, self.journal = (df.join(F.broadcast(uploads), "xid", "left_semi") for df in (self.lines, self.journal))

    def mapping(self) -> DataFrame:
        return st_ops.map_by_alias(self.accounts, self.books.statement_templates)

    def trial_balance(self) -> DataFrame:
        return st_ops.trial_balance(self.accounts, self.mapping(), self.parents)

    def outcomes(self) -> DataFrame:
        """xid, status, stage, accounts, lines, links for every upload with
        accounts, balances or journal lines."""
        b = self.books
        ids = _ids(b.km, b.kmye, b.jzpz)
        period_ok = (self.periods.filter(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
                     .select("xid", F.lit(True).alias("_period_ok")))
        # One canonical line per kept raw line: count the kept lines directly.
        n_lines = (jnl_ops.union_journals(b.jzpz, b.pzk).groupBy("xid")
                   .agg(F.count(F.lit(1)).alias("_lines")))
        bal_ok = q_ops.check_balance_only(b.jzpz, b.km, b.kmye).select("xid", F.col("accepted").alias("_bal_ok"))
        j = ids
        for part in [period_ok, n_lines, bal_ok, *self.chart_facts()]:
            j = j.join(part, "xid", "left")
        no_lines = F.coalesce(F.col("_lines"), F.lit(0)) == 0
        stage = (F.when(~_flag("_period_ok"), "period")
                 .when(no_lines & ~_flag("_bal_ok"), "balance")
                 .when(_flag("_acc_bad"), "accounts")
                 .when(_flag("_has_dims") & (F.coalesce(F.col("_bal"), F.lit(0)) == 0), "dimensions"))
        loaded = stage.isNull()

        def count(c: str) -> Column:
            return F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("bigint")

        return j.select("xid", F.when(loaded, "loaded").otherwise("failed").alias("status"),
                        stage.alias("stage"), count("_acc").alias("accounts"), count("_lines").alias("lines"),
                        count("_links").alias("links"))

    def chart_facts(self) -> list[DataFrame]:
        """Per upload: whether its account codes are repeated or lack a single parent, whether it
        has dimensions, and its numbers of dimension balances, accounts and links."""
        b = self.books
        dup_code = (b.km.groupBy("xid", trim_ws("kmdm")).count().filter(F.col("count") > 1).select("xid"))
        orphan = self.parents.filter(F.col("status").isin("no_parent", "several_parents")).select("xid")
        acc_bad = dup_code.unionByName(orphan).distinct().withColumn("_acc_bad", F.lit(True))
        has_dims = (b.t_itemclass.select("xid").distinct().join(b.xm.select("xid").distinct(), "xid")
                    .withColumn("_has_dims", F.lit(True)))
        n_bal = self.balances.groupBy("xid").agg(F.count(F.lit(1)).alias("_bal"))
        n_acc = self.accounts.groupBy("xid").agg(F.count(F.lit(1)).alias("_acc"))
        n_links = self.links.groupBy("xid").agg(F.count(F.lit(1)).alias("_links"))
        return [acc_bad, has_dims, n_bal, n_acc, n_links]

    def classes(self) -> DataFrame:
        return acc_ops.inherit_classes(self.parents, acc_ops.classify_accounts(self.accounts))

    def finished_accounts(self) -> DataFrame:
        b = self.books
        types = acc_ops.account_dimension_types(self.accounts, b.xmye, b.xm, b.t_itemclass)
        return acc_ops.finish_accounts(self.accounts, self.parents, self.classes(), types)

    def finished_journal(self) -> DataFrame:
        return jnl_ops.finish_journal(self.lines, jnl_ops.entry_summary(self.journal, self.classes()))

    def ledger_tables(self) -> dict[str, DataFrame]:
        """The canonical tables, keyed by store table name (all uploads)."""
        # Written as a table and read again by the dimension-balance mapping.
        tb = pin(self.trial_balance())
        return {
            "fiscal_periods": self.periods,
            "dimension_types": dim_ops.dimension_types(self.books.t_itemclass),
            "dimension_items": dim_ops.dimension_items(self.books.xm),
            "accounts": self.finished_accounts(),
            "journal": self.finished_journal(),
            "links": dim_ops.with_link_fingerprint(self.links),
            "dimension_balances": dim_ops.map_dimension_balances(self.balances, tb),
            "trial_balance": tb,
        }


def conversion_outcomes(books: Books) -> DataFrame:
    return Conversion(books).outcomes()


def run_conversion(books: Books, store: LedgerStore, as_of: dt.datetime | None = None,
                   verify: bool = False) -> DataFrame:
    """Convert every upload of ``books`` not already loaded and stored."""
    return store_ledgers(Conversion(books), store, as_of, verify)


def store_ledgers(conv: Conversion, store: LedgerStore, as_of: dt.datetime | None = None,
                  verify: bool = False) -> DataFrame:
    """Write the ledgers of ``conv`` that are not already loaded and stored.

    The canonical tables of loaded uploads replace those ledgers' partitions,
    and earlier data of uploads that now fail is cleared; with ``verify`` the
    findings follow. Outcomes are written last, in one write: a run that stops
    anywhere before has recorded nothing and is simply run again. Returns the
    outcome of every upload, the stored one where it was skipped.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    everything = store.stage("run_outcomes", conv.outcomes())
    columns = everything.columns
    outcomes, skipped = everything, None
    had_ledgers = store.exists("accounts") or store.exists("journal")
    done = store.loaded_and_stored()
    if done is not None:
        done = store.stage("run_skipped", done.join(everything, "xid", "left_semi"))
        outcomes = everything.join(done, "xid", "left_anti")
        skipped = store.stage("run_known", store.latest_outcomes().join(done, "xid", "left_semi").select(columns))
    loaded = outcomes.filter(F.col("status") == "loaded").select("xid")
    conv.keep(loaded)
    tables = conv.ledger_tables()
    for name, table in tables.items():
        store.replace_ledgers(name, table.join(F.broadcast(loaded), "xid", "left_semi"), loaded, laid_out=name == "journal")
    if had_ledgers:
        # A failed re-conversion discards what an earlier run stored for that upload.
        failed = outcomes.filter(F.col("status") == "failed").select("xid")
        for name in tables:
            store.clear_ledgers(name, failed)
    if verify:
        findings = q_ops.verify_uploads(loaded, conv.journal, conv.accounts, conv.parents, conv.periods)
        store.replace_ledgers("findings", findings, loaded)
    store.append("outcomes", outcomes.select(*columns, F.lit(as_of).cast("timestamp_ntz").alias("logged_at")))
    outcomes = outcomes.select(columns)
    return outcomes if skipped is None else outcomes.unionByName(skipped)


# --------------------------------------------------------------------------- jobs of (spark, root)

def convert_uploads(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Convert every upload under ``root`` into a ledger store (a fresh one
    under the shared work folder unless ``store_path`` is given).

    Returns xid, status, stage, accounts, lines, links.
    """
    store = LedgerStore(spark, store_path or work_path(spark, "ledgers"))
    return run_conversion(Books(spark, root), store)


def finish_journal(spark: SparkSession, root: str) -> DataFrame:
    """Convert the books and read back the stored journal: canonical lines with
    entry number, entry type and fingerprint, for every upload that loads."""
    return _stored(spark, root, "journal")


def finish_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Convert the books and read back the stored accounts: balances with parent,
    closing class and dimension types, for every upload that loads."""
    return _stored(spark, root, "accounts")


def _stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    store = LedgerStore(spark, work_path(spark, "ledgers"))
    run_conversion(Books(spark, root), store)
    rows = store.read(table)
    return rows.select("xid", *[c for c in rows.columns if c != "xid"])


def verify_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every upload that converts: xid, rule, subject, lines, difference."""
    conv = Conversion(Books(spark, root))
    loaded = conv.outcomes().filter(F.col("status") == "loaded").select("xid")
    return q_ops.verify_uploads(loaded, conv.journal, conv.accounts, conv.parents, conv.periods)


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """xid, accounts, lines, entries, links, balances for every upload with
    accounts, journal lines or dimension combinations."""
    b = Books(spark, root)
    conv = Conversion(b)
    ids = _ids(b.km, b.jzpz, b.t_itemdetail)
    return q_ops.ledger_summary(ids, conv.accounts, conv.journal, conv.links, conv.balances)


# --------------------------------------------------------------------------- SQL definitions

def _sql():
    from ledgerforge.operators import accounts as a
    from ledgerforge.operators import catalog as c
    from ledgerforge.operators import dimensions as d
    from ledgerforge.operators import journal as j
    from ledgerforge.operators import quality as q
    return a, c, d, j, q


def _outcomes_sql() -> str:
    a, c, d, j, q = _sql()
    trim = "regexp_replace(kmdm, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"
    return f"""
WITH ids AS (SELECT xid FROM km UNION SELECT xid FROM kmye UNION SELECT xid FROM jzpz),
fp AS ({c.FISCAL_PERIODS_SQL}),
nl AS (SELECT xid, count(*) AS n FROM ({j.CONFORMED_LINES_SQL}) GROUP BY xid),
bo AS ({q.CHECK_BALANCE_ONLY_SQL}),
bad AS (SELECT xid FROM km GROUP BY xid, {trim} HAVING count(*) > 1
        UNION SELECT xid FROM ({a.RESOLVE_PARENTS_SQL}) WHERE status IN ('no_parent', 'several_parents')),
dims AS (SELECT DISTINCT xid FROM t_itemclass WHERE xid IN (SELECT xid FROM xm)),
nb AS (SELECT xid, count(*) AS n FROM ({d.DIMENSION_BALANCES_SQL}) GROUP BY xid),
na AS (SELECT xid, count(*) AS n FROM ({a.BUILD_ACCOUNTS_SQL}) GROUP BY xid),
nk AS (SELECT xid, count(*) AS n FROM ({d.UNPIVOT_DIMENSIONS_SQL}) GROUP BY xid),
s AS (
SELECT ids.xid,
  CASE WHEN fp.begin_date IS NULL OR fp.end_date IS NULL THEN 'period'
       WHEN coalesce(nl.n, 0) = 0 AND NOT coalesce(bo.accepted, false) THEN 'balance'
       WHEN ids.xid IN (SELECT xid FROM bad) THEN 'accounts'
       WHEN ids.xid IN (SELECT xid FROM dims) AND coalesce(nb.n, 0) = 0 THEN 'dimensions' END AS stage,
  coalesce(na.n, 0) AS a, coalesce(nl.n, 0) AS l, coalesce(nk.n, 0) AS k
FROM ids LEFT JOIN fp USING (xid) LEFT JOIN nl USING (xid) LEFT JOIN bo USING (xid)
  LEFT JOIN nb USING (xid) LEFT JOIN na USING (xid) LEFT JOIN nk USING (xid))
SELECT xid, CASE WHEN stage IS NULL THEN 'loaded' ELSE 'failed' END AS status, stage,
  CASE WHEN stage IS NULL THEN a ELSE 0 END AS accounts, CASE WHEN stage IS NULL THEN l ELSE 0 END AS lines,
  CASE WHEN stage IS NULL THEN k ELSE 0 END AS links
FROM s
"""


CONVERT_UPLOADS_SQL = _outcomes_sql()


def _verify_sql() -> str:
    a, c, d, j, q = _sql()
    return f"""
WITH ok AS (SELECT xid FROM ({CONVERT_UPLOADS_SQL}) WHERE status = 'loaded'),
l AS (SELECT * FROM ({j.CONFORMED_LINES_SQL}) WHERE xid IN (SELECT xid FROM ok)),
acc AS (SELECT * FROM ({a.BUILD_ACCOUNTS_SQL}) WHERE xid IN (SELECT xid FROM ok)),
fp AS ({c.FISCAL_PERIODS_SQL}), rp AS ({a.RESOLVE_PARENTS_SQL}),
ao AS (SELECT xid, account_code, max(opening) AS o FROM acc GROUP BY ALL),
kids AS (SELECT rp.xid, rp.parent_code AS account_code, sum(ao.o) AS k, count(*) AS n
         FROM rp JOIN ao ON ao.xid = rp.xid AND ao.account_code = rp.account_code WHERE rp.status = 'ok' GROUP BY ALL)
SELECT xid, 'unbalanced_entry' AS rule, coalesce(CAST(date AS VARCHAR), 'null') || ' ' || lower(rtrim(voucher_no, ' ')) AS subject,
  count(*) AS lines, (coalesce(sum(debit), 0) - coalesce(sum(credit), 0))::DECIMAL(20,2) AS difference
FROM l GROUP BY xid, date, lower(rtrim(voucher_no, ' ')) HAVING coalesce(sum(debit), 0) <> coalesce(sum(credit), 0)
UNION ALL
SELECT xid, 'unknown_account', account_code, count(*), (coalesce(sum(debit), 0) - coalesce(sum(credit), 0))::DECIMAL(20,2)
FROM l WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.xid = l.xid AND acc.account_code = l.account_code) GROUP BY ALL
UNION ALL
SELECT l.xid, 'out_of_period', coalesce(CAST(l.date AS VARCHAR), 'null'), count(*),
  (coalesce(sum(debit), 0) - coalesce(sum(credit), 0))::DECIMAL(20,2)
FROM l LEFT JOIN fp USING (xid)
WHERE l.date IS NULL OR NOT coalesce(l.date >= fp.begin_date AND l.date <= fp.end_date, false) GROUP BY 1, 2, 3
UNION ALL
SELECT kids.xid, 'parent_mismatch', kids.account_code, kids.n, (ao.o - kids.k)::DECIMAL(20,2)
FROM kids JOIN ao USING (xid, account_code) WHERE ao.o <> kids.k
"""


VERIFY_UPLOADS_SQL = _verify_sql()


def _summary_sql() -> str:
    a, c, d, j, q = _sql()
    return f"""
WITH ids AS (SELECT xid FROM km UNION SELECT xid FROM jzpz UNION SELECT xid FROM t_itemdetail),
l AS ({j.CONFORMED_LINES_SQL}),
na AS (SELECT xid, count(*) n FROM ({a.BUILD_ACCOUNTS_SQL}) GROUP BY xid),
nl AS (SELECT xid, count(*) n FROM l GROUP BY xid),
ne AS (SELECT xid, count(*) n FROM (SELECT DISTINCT xid, date, lower(rtrim(voucher_no, ' ')) FROM l) GROUP BY xid),
nk AS (SELECT xid, count(*) n FROM ({d.UNPIVOT_DIMENSIONS_SQL}) GROUP BY xid),
nb AS (SELECT xid, count(*) n FROM ({d.DIMENSION_BALANCES_SQL}) GROUP BY xid)
SELECT ids.xid, coalesce(na.n, 0) AS accounts, coalesce(nl.n, 0) AS lines, coalesce(ne.n, 0) AS entries,
  coalesce(nk.n, 0) AS links, coalesce(nb.n, 0) AS balances
FROM ids LEFT JOIN na USING (xid) LEFT JOIN nl USING (xid) LEFT JOIN ne USING (xid) LEFT JOIN nk USING (xid)
  LEFT JOIN nb USING (xid)
"""


LEDGER_SUMMARY_SQL = _summary_sql()
