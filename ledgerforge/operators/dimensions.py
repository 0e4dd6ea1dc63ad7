"""Sub-ledger dimensions: types, items, links and balances per account and item.

Raw books hold dimension combinations as a wide table with one ``f<n>``
column per dimension class. ``unpivot_dimensions`` turns each combination
balance into one long row per filled class column, the form the audit
tables use. Joins are keyed by (upload, combination id) or
(upload, account, item), so no single upload's rows meet in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.fingerprint import with_fingerprint_column
from ledgerforge.functions.hierarchy import proper_prefixes
from ledgerforge.functions.numeric import RAW, money_or_zero
from ledgerforge.functions.text import is_blank_spaces, is_blank_ws, trim_ws

LINK_FINGERPRINT_FIELDS = ["account_code", "item_code", "fdetailid", "data_year"]


def dimension_types(itemclass: DataFrame) -> DataFrame:
    """One row per dimension class: id, trimmed type prefix and name."""
    return itemclass.select("xid", F.col("fitemclassid").alias("class_id"),
                            trim_ws("fitemid").alias("type_code"), trim_ws("fname").alias("type_name"))


def item_type(code: Column) -> Column:
    """Type of an item code: the raw code up to and including its first dot,
    leading spaces removed; '' when there is no dot."""
    pos = F.instr(code, ".")
    return F.when(pos > 0, F.ltrim(F.substring(code, F.lit(1), pos))).otherwise(F.lit(""))


def dimension_items(xm: DataFrame) -> DataFrame:
    """Canonical dimension items, one per raw item row."""
    return xm.select(
        "xid", item_type(F.col("xmdm")).alias("type_code"), trim_ws("xmdm").alias("item_code"),
        F.coalesce(F.col("xmmc"), F.lit("")).alias("item_name"), F.col("xmjb").alias("level"),
        F.col("xmmx").alias("is_leaf"), F.lit(None).cast("string").alias("parent_code"))


def dimension_parents(items: DataFrame) -> DataFrame:
    """Parent of each distinct item: the longest same-type item one level up
    whose code is a proper prefix of its code; null when none."""
    nodes = items.select("xid", "type_code", "item_code", "level").distinct()
    probes = nodes.filter(F.col("level") > 1).select(
        "xid", "type_code", "item_code", "level",
        F.explode(proper_prefixes(F.col("item_code"))).alias("_prefix"))
    cand = nodes.select(F.col("xid").alias("_x"), F.col("type_code").alias("_t"),
                        F.col("item_code").alias("_c"), F.col("level").alias("_l"))
    hits = probes.join(cand, (probes["xid"] == cand["_x"]) & (probes["type_code"] == cand["_t"])
                       & (probes["_prefix"] == cand["_c"]) & (cand["_l"] == probes["level"] - 1))
    best = hits.groupBy("xid", "type_code", "item_code", "level").agg(
        F.max(F.struct(F.length("_c").alias("n"), F.col("_c").alias("c"))).alias("_best"))
    j = nodes.join(best, ["xid", "type_code", "item_code", "level"], "left")
    return j.select("xid", "type_code", "item_code", "level", F.col("_best.c").alias("parent_code"))


def combination_items(itemdetail: DataFrame, itemclass: DataFrame) -> DataFrame:
    """xid, fdetailid, class_id and item_code of every filled column of a class that the upload declares."""
    fcols = [c for c in itemdetail.columns if re.fullmatch(r"f[0-9]+", c)]
    long = itemdetail.unpivot(["xid", "fdetailid"], fcols, "_col", "_raw")
    long = long.filter(~is_blank_ws("_raw")).select(
        "xid", "fdetailid", F.expr("substring(_col, 2)").cast("int").alias("class_id"),
        trim_ws("_raw").alias("item_code"))
    declared = itemclass.select("xid", F.col("fitemclassid").alias("class_id")).distinct()
    return long.join(declared, ["xid", "class_id"], "left_semi")


def unpivot_dimensions(itemdetail: DataFrame, fzye: DataFrame, itemclass: DataFrame,
                       periods: DataFrame) -> DataFrame:
    """Dimension links: one row per combination balance and filled class column.

    The combination's class columns are unpivoted, kept when the class is
    declared for the upload and the cell is not blank (``'0'`` counts as a
    value), then joined to the combination's balance rows. Amounts repeat
    for each class of a combination.
    """
    long = combination_items(itemdetail, itemclass)
    bal = fzye.select("xid", "fdetailid", trim_ws("kmdm").alias("account_code"),
                      F.coalesce(F.col("ncye"), F.lit(0).cast(RAW)).cast(RAW).alias("opening"),
                      F.coalesce(F.col("jfje1"), F.lit(0).cast(RAW)).cast(RAW).alias("debit"),
                      F.coalesce(F.col("dfje1"), F.lit(0).cast(RAW)).cast(RAW).alias("credit"))
    j = long.join(bal, ["xid", "fdetailid"])
    years = periods.select("xid", F.col("fiscal_year").alias("data_year"))
    j = j.join(years, "xid", "left")
    return j.select("xid", "account_code", "item_code", "opening", "debit", "credit", "fdetailid",
                    "class_id", F.lit(0).alias("data_type"), "data_year")


def with_link_fingerprint(links: DataFrame) -> DataFrame:
    """Add the fingerprint over account, item, combination id and year."""
    return with_fingerprint_column(links, LINK_FINGERPRINT_FIELDS)


def dimension_balances(links: DataFrame, xm: DataFrame, xmye: DataFrame) -> DataFrame:
    """Opening per (account, item) for links with a known item and an item balance.

    The opening comes from the item balance table; ``grouping`` is the
    account code.
    """
    keys = links.select("xid", "account_code", "item_code").distinct()
    names = xm.select("xid", trim_ws("xmdm").alias("item_code"),
                      F.coalesce(F.col("xmmc"), F.lit("")).alias("item_name"))
    bal = xmye.select("xid", trim_ws("kmdm").alias("account_code"), trim_ws("xmdm").alias("item_code"),
                      money_or_zero(F.col("ncye")).alias("opening"))
    j = keys.join(names, ["xid", "item_code"]).join(bal, ["xid", "account_code", "item_code"])
    return j.select("xid", "account_code", "item_code", "item_name", "opening",
                    F.col("account_code").alias("grouping")).distinct()


def map_dimension_balances(balances: DataFrame, trial_balance: DataFrame) -> DataFrame:
    """Copy statement line, side and category from the account's trial-balance rows.

    One distinct line: ``ok``; none: ``unmatched`` with '', 0, ''; several:
    ``ambiguous`` with nulls (a ledger error).
    """
    per_acc = trial_balance.groupBy("xid", "account_code").agg(
        F.countDistinct("fscode").alias("_n"),
        F.min(F.struct("fscode", "yefx", "kmsx")).alias("_m"))
    j = balances.join(per_acc, ["xid", "account_code"], "left")
    status = F.when(F.col("_n").isNull(), "unmatched").when(F.col("_n") == 1, "ok").otherwise("ambiguous")
    return j.select(
        "xid", "account_code", "item_code", "item_name", "opening",
        F.when(status == "ok", F.col("_m.fscode")).when(status == "unmatched", F.lit("")).alias("fscode"),
        F.when(status == "ok", F.col("_m.yefx")).when(status == "unmatched", F.lit(0)).alias("yefx"),
        F.when(status == "ok", F.col("_m.kmsx")).when(status == "unmatched", F.lit("")).alias("kmsx"),
        status.alias("status"))


def fill_blanks(column: str, fallback: Column) -> Column:
    """``column`` unless it is null, empty or only ASCII spaces, else ``fallback``."""
    return F.when(is_blank_spaces(column), fallback).otherwise(F.col(column))


def item_names_filled(xm: DataFrame) -> DataFrame:
    """Items with blank names replaced by their code."""
    code = trim_ws("xmdm")
    return xm.select("xid", code.alias("item_code"), fill_blanks("xmmc", code).alias("item_name"))


def unknown_item_balances(xmye: DataFrame, xm: DataFrame, km: DataFrame) -> DataFrame:
    """Item balance rows naming an item or account missing from the upload's lists.

    Rows are combined per (account, item) first, so the lookups join one
    row per pair rather than one per balance row.
    """
    agg = (xmye.groupBy("xid", trim_ws("kmdm").alias("account_code"), trim_ws("xmdm").alias("item_code"))
           .agg(F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("ncye"), F.lit(0)).cast("decimal(20,3)").alias("opening")))
    items = xm.select("xid", trim_ws("xmdm").alias("item_code")).distinct().withColumn("_ki", F.lit(True))
    accs = km.select("xid", trim_ws("kmdm").alias("account_code")).distinct().withColumn("_ka", F.lit(True))
    j = agg.join(items, ["xid", "item_code"], "left").join(accs, ["xid", "account_code"], "left")
    problems = F.array_compact(F.array(
        F.when(F.col("_ki").isNull(), F.lit("unknown_item")),
        F.when(F.col("_ka").isNull(), F.lit("unknown_account"))))
    return j.select("xid", "account_code", "item_code", F.explode(problems).alias("problem"),
                    "rows", "opening")


def orphan_detail_lines(lines: DataFrame, itemdetail: DataFrame) -> DataFrame:
    """Journal lines whose positive combination id is not among the upload's
    combinations, counted per (upload, combination id)."""
    agg = (lines.filter(F.col("fdetailid") > 0).groupBy("xid", "fdetailid")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("rmb"), F.lit(0)).cast("decimal(20,3)").alias("amount")))
    known = itemdetail.select("xid", "fdetailid").distinct()
    return agg.join(known, ["xid", "fdetailid"], "left_anti")


# --------------------------------------------------------------------------- SQL definitions

_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _periods_sql() -> str:
    from ledgerforge.operators.catalog import FISCAL_PERIODS_SQL
    return FISCAL_PERIODS_SQL


DIMENSION_TYPES_SQL = f"""
SELECT xid, fitemclassid AS class_id, {_TRIM.format(c='fitemid')} AS type_code,
  {_TRIM.format(c='fname')} AS type_name FROM t_itemclass
"""

DIMENSION_ITEMS_SQL = f"""
SELECT xid, CASE WHEN strpos(xmdm, '.') > 0 THEN ltrim(substring(xmdm, 1, strpos(xmdm, '.')), ' ') ELSE '' END AS type_code,
  {_TRIM.format(c='xmdm')} AS item_code, coalesce(xmmc, '') AS item_name, xmjb AS level, xmmx AS is_leaf,
  CAST(NULL AS VARCHAR) AS parent_code
FROM xm
"""

DIMENSION_PARENTS_SQL = f"""
WITH n AS (SELECT DISTINCT xid, type_code, item_code, level FROM ({DIMENSION_ITEMS_SQL})),
c AS (SELECT n.xid, n.type_code, n.item_code, n.level,
        arg_max(p.item_code, length(p.item_code)) AS parent_code
      FROM n JOIN n p ON p.xid = n.xid AND p.type_code = n.type_code AND p.level = n.level - 1
        AND length(p.item_code) < length(n.item_code) AND starts_with(n.item_code, p.item_code)
      WHERE n.level > 1 GROUP BY ALL)
SELECT n.xid, n.type_code, n.item_code, n.level, c.parent_code FROM n LEFT JOIN c USING (xid, type_code, item_code, level)
"""

UNPIVOT_DIMENSIONS_SQL = f"""
WITH fp AS ({_periods_sql()}),
l AS (UNPIVOT (SELECT xid, fdetailid, f1, f2, f3, f4, f5, f6 FROM t_itemdetail) ON f1, f2, f3, f4, f5, f6
      INTO NAME col VALUE raw),
k AS (SELECT xid, fdetailid, CAST(substring(col, 2) AS INTEGER) AS class_id, {_TRIM.format(c='raw')} AS item_code
      FROM l WHERE raw IS NOT NULL AND {_TRIM.format(c='raw')} <> ''
        AND (xid, CAST(substring(col, 2) AS INTEGER)) IN (SELECT (xid, fitemclassid) FROM t_itemclass))
SELECT k.xid, {_TRIM.format(c='z.kmdm')} AS account_code, k.item_code,
  coalesce(z.ncye, 0)::DECIMAL(19,3) AS opening, coalesce(z.jfje1, 0)::DECIMAL(19,3) AS debit,
  coalesce(z.dfje1, 0)::DECIMAL(19,3) AS credit, k.fdetailid, k.class_id, 0 AS data_type, fp.fiscal_year AS data_year
FROM k JOIN t_fzye z ON z.xid = k.xid AND z.fdetailid = k.fdetailid LEFT JOIN fp ON fp.xid = k.xid
"""


def _frame_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END"


FINGERPRINT_LINKS_SQL = f"""
SELECT xid, account_code, item_code, fdetailid, data_year,
  sha1({' || '.join(_frame_sql(c) for c in LINK_FINGERPRINT_FIELDS)}) AS fingerprint
FROM ({UNPIVOT_DIMENSIONS_SQL})
"""

DIMENSION_BALANCES_SQL = f"""
WITH k AS (SELECT DISTINCT xid, account_code, item_code FROM ({UNPIVOT_DIMENSIONS_SQL}))
SELECT DISTINCT k.xid, k.account_code, k.item_code, coalesce(m.xmmc, '') AS item_name,
  coalesce(round(y.ncye, 2), 0)::DECIMAL(20,2) AS opening, k.account_code AS "grouping"
FROM k JOIN xm m ON m.xid = k.xid AND {_TRIM.format(c='m.xmdm')} = k.item_code
JOIN xmye y ON y.xid = k.xid AND {_TRIM.format(c='y.kmdm')} = k.account_code AND {_TRIM.format(c='y.xmdm')} = k.item_code
"""

FILL_BLANKS_SQL = f"""
SELECT xid, {_TRIM.format(c='xmdm')} AS item_code,
  CASE WHEN xmmc IS NULL OR length(rtrim(xmmc, ' ')) = 0 THEN {_TRIM.format(c='xmdm')} ELSE xmmc END AS item_name
FROM xm
"""

UNKNOWN_ITEM_BALANCES_SQL = f"""
WITH a AS (SELECT xid, {_TRIM.format(c='kmdm')} AS account_code, {_TRIM.format(c='xmdm')} AS item_code,
             count(*) AS rows, coalesce(sum(ncye), 0)::DECIMAL(20,3) AS opening FROM xmye GROUP BY ALL),
i AS (SELECT DISTINCT xid, {_TRIM.format(c='xmdm')} AS item_code FROM xm),
k AS (SELECT DISTINCT xid, {_TRIM.format(c='kmdm')} AS account_code FROM km)
SELECT a.xid, a.account_code, a.item_code, 'unknown_item' AS problem, rows, opening FROM a
  WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.xid = a.xid AND i.item_code = a.item_code)
UNION ALL
SELECT a.xid, a.account_code, a.item_code, 'unknown_account', rows, opening FROM a
  WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.xid = a.xid AND k.account_code = a.account_code)
"""


def _union_sql() -> str:
    from ledgerforge.operators.journal import UNION_JOURNALS_SQL
    return UNION_JOURNALS_SQL


ORPHAN_DETAIL_LINES_SQL = f"""
SELECT xid, fdetailid, count(*) AS lines, coalesce(sum(rmb), 0)::DECIMAL(20,3) AS amount
FROM ({_union_sql()}) u
WHERE fdetailid > 0 AND NOT EXISTS (SELECT 1 FROM t_itemdetail d WHERE d.xid = u.xid AND d.fdetailid = u.fdetailid)
GROUP BY ALL
"""
