"""Journal lines: volumes, posting dates, amounts, fingerprints and entries.

The journal is the largest table and one upload may hold a third of it, so
nothing here orders or collects the lines of one upload in a single task:
per-upload facts (layout, fiscal year, listed volumes) are small tables sent
to the lines, which stay where they were read, entries are formed by grouped aggregation with map-side combine,
and entry numbers come from a range-partitioned global sort
(``ledgerforge.functions.sequence``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.fingerprint import with_fingerprint_column
from ledgerforge.functions.materialize import PART_ROWS
from ledgerforge.functions.numeric import MONEY, money, qty, sum_money
from ledgerforge.functions.sequence import number_within
from ledgerforge.functions.text import rtrim_spaces, trim_ws
from ledgerforge.sources.books import ROW_REF

# Side marks of a raw journal line: debit and credit.
DEBIT_MARK = "借"
CREDIT_MARK = "贷"

# Name of the main journal volume, and the prefix of listed extra volumes.
MAIN_VOLUME = "jzpz"
EXTRA_VOLUME_PREFIX = "Jzpz"

LINE_KEY = ["xid", "volume", "incno", "pzh", "kmdm"]

FINGERPRINT_FIELDS = [
    "date", "voucher_no", "attachments", "account_code", "memo", "debit", "credit", "debit_qty",
    "signed_amount", "direction", "credit_qty", "preparer", "contra_account", "currency",
    "foreign_amount", "rate", "fdetailid"]

#: What the canonical columns of a raw line are worked out of, besides its upload, date and voucher number.
RAW_FIELDS = ["line_id", "fjzs", "kmdm", "zy", "jd", "rmb", "sl", "sr", "dfkm", "wbdm", "wbje", "hl", "fdetailid"]

CONFORMED_COLUMNS = [
    "xid", "line_id", "date", "period", "voucher_no", "attachments", "account_code", "memo", "debit",
    "credit", "debit_qty", "credit_qty", "direction", "signed_amount", "preparer", "contra_account",
    "currency", "foreign_amount", "rate", "entry_type", "fdetailid"]


def journal_layouts(jzpz: DataFrame) -> DataFrame:
    """Per-upload journal facts: has a main volume, full dates, detail ids."""
    return jzpz.groupBy("xid").agg(
        F.max(F.col("volume") == MAIN_VOLUME).alias("has_journal"),
        F.max(F.col("kjqj").isNotNull()).alias("full_dates"),
        F.max(F.col("fdetailid").isNotNull()).alias("has_detail"))


def union_journals(jzpz: DataFrame, pzk: DataFrame) -> DataFrame:
    """Lines of the main volume plus every listed extra volume.

    An extra volume counts when the volume list of the same upload names it
    exactly and it starts with ``Jzpz`` (case-sensitive) but is not
    ``Jzpz`` itself. Each raw line is kept once, however often it is listed.
    """
    listed = (pzk.filter(F.col("pzk_tablename").startswith(EXTRA_VOLUME_PREFIX)
                         & (F.col("pzk_tablename") != EXTRA_VOLUME_PREFIX))
              .select("xid", F.col("pzk_tablename").alias("volume")).distinct()
              .withColumn("_listed", F.lit(True)))
    j = jzpz.join(F.broadcast(listed), ["xid", "volume"], "left")
    return j.filter((F.col("volume") == MAIN_VOLUME) | F.col("_listed").isNotNull()).drop("_listed")


def full_date() -> Column:
    """The posting date of the full layout: the first 10 characters of ``pz_date``."""
    return F.try_to_date(F.substring(trim_ws("pz_date"), 1, 10), "yyyy-MM-dd")


def compact_date(year: Column) -> Column:
    """The posting date of the compact layout: month and day in characters 3-4 and 5-6 of ``pzrq``."""
    parts = [year.cast("string"), F.trim(F.substring("pzrq", 3, 2)), F.trim(F.substring("pzrq", 5, 2))]
    return F.try_to_date(F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2]), "yyyy-M-d")


def with_date(lines: DataFrame, date: Column) -> DataFrame:
    """Add ``date`` and its ``period`` (yyyymm)."""
    return lines.withColumn("date", date).withColumn("period", (F.year("date") * 100 + F.month("date")).cast("int"))


def derive_posting_dates(lines: DataFrame, layouts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``date`` and ``period`` (yyyymm) to journal lines, and ``has_detail`` of their upload.

    Full-layout uploads have whole dates, compact ones take the year from the
    fiscal period. Anything that is not a real date gives null.
    """
    facts = layouts.select("xid", "full_dates", "has_detail").join(periods.select("xid", "fiscal_year"), "xid", "left")
    is_full = F.coalesce(F.col("full_dates"), F.lit(False))
    dated = with_date(lines.join(F.broadcast(facts), "xid", "left"), F.when(is_full, full_date()).otherwise(compact_date(F.col("fiscal_year"))))
    return dated.drop("full_dates", "fiscal_year")


def _side(col: str = "jd") -> Column:
    return rtrim_spaces(col)


def split_debit_credit(lines: DataFrame) -> DataFrame:
    """Add debit, credit, debit_qty and credit_qty by the side mark.

    A side of 借 is debit and 贷 credit (trailing spaces ignored); any other
    mark puts 0 everywhere. A null amount on a matching side stays null;
    a null quantity is 0.
    """
    side = _side()
    is_d, is_c = side == DEBIT_MARK, side == CREDIT_MARK
    zero_m, zero_q = F.lit(0).cast(MONEY), F.lit(0).cast("decimal(20,4)")
    q = F.coalesce(qty(F.col("sl")), zero_q)
    return lines.select(
        "*",
        F.when(is_d, money(F.col("rmb"))).otherwise(zero_m).alias("debit"),
        F.when(is_c, money(F.col("rmb"))).otherwise(zero_m).alias("credit"),
        F.when(is_d, q).otherwise(zero_q).alias("debit_qty"),
        F.when(is_c, q).otherwise(zero_q).alias("credit_qty"))


def sign_amounts(lines: DataFrame) -> DataFrame:
    """Add ``direction`` (+1 only for a positive debit, else -1) and
    ``signed_amount`` = direction * amount, so a negative debit is positive."""
    direction = F.when((_side() == DEBIT_MARK) & (F.col("rmb") > 0), 1).otherwise(-1)
    return lines.select("*", direction.alias("direction"),
                        money(direction * F.col("rmb")).alias("signed_amount"))


def line_ids(lines: DataFrame) -> Column:
    """Line id from the upload and the raw row's file position."""
    return F.concat(F.col("xid").cast("string"), F.lit("-"), F.col(ROW_REF))


def conform_journal(jzpz: DataFrame, pzk: DataFrame, periods: DataFrame,
                    layouts: DataFrame | None = None) -> DataFrame:
    """Canonical journal line for every kept raw line.

    ``periods`` gives the fiscal year per upload (``fiscal_periods``). The
    account is trimmed, amounts are split and signed, rate and attachments
    default to 0, the entry type is 1, and the detail id is -1 for every
    line of an upload whose raw journal has no detail ids at all.
    """
    return conform_lines(dated_lines(jzpz, pzk, periods, layouts))


def dated_lines(jzpz: DataFrame, pzk: DataFrame, periods: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """The kept raw lines with ``line_id``, ``date``, ``period`` and ``has_detail``."""
    layouts = layouts if layouts is not None else journal_layouts(jzpz)
    lines = union_journals(jzpz, pzk)
    return derive_posting_dates(lines.withColumn("line_id", line_ids(lines)).drop(ROW_REF), layouts, periods)


def conform_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The canonical columns of ``dated_lines``, and those to ``keep``."""
    return sign_amounts(split_debit_credit(lines)).select(
        "xid", "line_id", "date", "period",
        F.col("pzh").alias("voucher_no"),
        F.coalesce(F.col("fjzs"), F.lit(0)).cast("int").alias("attachments"),
        trim_ws("kmdm").alias("account_code"),
        F.col("zy").alias("memo"),
        "debit", "credit", "debit_qty", "credit_qty", "direction", "signed_amount",
        F.col("sr").alias("preparer"),
        F.col("dfkm").alias("contra_account"),
        F.col("wbdm").alias("currency"),
        qty(F.col("wbje")).alias("foreign_amount"),
        F.coalesce(qty(F.col("hl")), F.lit(0).cast("decimal(20,4)")).alias("rate"),
        F.lit(1).alias("entry_type"),
        F.when(F.coalesce(F.col("has_detail"), F.lit(False)), F.col("fdetailid"))
        .otherwise(F.lit(-1).cast("bigint")).alias("fdetailid"), *keep)


def with_fingerprint(journal: DataFrame) -> DataFrame:
    """Add the content fingerprint over the seventeen hashed fields."""
    return with_fingerprint_column(journal, FINGERPRINT_FIELDS)


def voucher_key(col: str = "voucher_no") -> Column:
    """Voucher number compared without case and trailing spaces; null counts as empty."""
    return F.lower(rtrim_spaces(F.coalesce(F.col(col), F.lit(""))))


def entry_lines(journal: DataFrame) -> DataFrame:
    """Lines with their ``voucher_key``, those of an entry in one task.

    They are exchanged before they are grouped: grouped where they are read, the
    entries of a whole source split, millions of lines of a compressed file,
    would be in one task's memory.
    """
    return journal.withColumn("voucher_key", voucher_key()).repartition("xid", "date", "voucher_key")


def number_entries(journal: DataFrame) -> DataFrame:
    """One row per entry (xid, date, voucher_key) with its number and line count.

    Numbers run from 1 within each upload in voucher-key code-point order,
    then date with null last.
    """
    entries = (entry_lines(journal).groupBy("xid", "date", "voucher_key")
               .agg(F.count(F.lit(1)).alias("lines")))
    numbered = number_within(entries, ["xid"],
                             [F.col("voucher_key").asc(), F.col("date").asc_nulls_last()], "entry_no")
    return numbered.select("xid", "date", "voucher_key", F.col("entry_no").cast("int").alias("entry_no"),
                           "lines")


def _parts(lines: DataFrame) -> DataFrame:
    """Into how many parts of about ``PART_ROWS`` the lines of each upload are dealt."""
    return lines.groupBy("xid").agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))


def _part(voucher: str) -> Column:
    """The part of an entry, all of whose lines go there."""
    return F.pmod(F.xxhash64("date", voucher), F.col("_parts"))


def _entry_votes(journal: DataFrame, account_classes: DataFrame) -> DataFrame:
    """Per entry: line count, debit and credit totals, and class votes.

    Lines are exchanged once, dealt by entry into parts. Each part also gets
    its upload's account classes, which within an account come first.
    """
    parts = F.broadcast(_parts(journal).withColumnRenamed("xid", "_xid"))
    amounts = journal.select("xid", "date", voucher_key().alias("voucher_key"), "account_code", "debit", "credit", F.lit(True).alias("_line"))
    # Lines without an upload id are entries too.
    lines = amounts.join(parts, F.col("xid").eqNullSafe(F.col("_xid"))).withColumn("_part", _part("voucher_key"))
    votes = account_classes.filter(F.col("account_code").isNotNull()).groupBy("xid", "account_code").agg(F.max("syjz").alias("_v"))
    sent = votes.join(parts, F.col("xid") == F.col("_xid")).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    rows = lines.drop("_xid", "_parts").unionByName(sent.drop("_xid", "_parts"), allowMissingColumns=True)
    account = Window.partitionBy("xid", "_part", "account_code").orderBy(F.col("_line").asc_nulls_first())
    vote = F.first("_v").over(account.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.repartition("xid", "_part").withColumn("_vote", vote).filter("_line").groupBy("xid", "_part", "date", "voucher_key").agg(
        F.count("*").alias("lines"), sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit"),
        F.max("_vote").alias("_vmax"), F.min("_vote").alias("_vmin")).drop("_part")


def _entry_type(vmax: Column, vmin: Column) -> Column:
    return F.when(vmax == 3, 3).when((vmax == 2) & (vmin == 1), 2).otherwise(1)


def classify_entries(journal: DataFrame, account_classes: DataFrame) -> DataFrame:
    """Entry type from the closing classes of the entry's known accounts.

    ``account_classes`` is ``inherit_classes``. 3 when the highest vote is
    3, 2 when the highest is 2 and the lowest 1, otherwise 1.
    """
    v = _entry_votes(journal, account_classes)
    return v.select("xid", "date", "voucher_key",
                    _entry_type(F.col("_vmax"), F.col("_vmin")).cast("int").alias("entry_type"))


def entry_summary(journal: DataFrame, account_classes: DataFrame) -> DataFrame:
    """One row per entry: number, type, line count, totals and whether it balances."""
    v = _entry_votes(journal, account_classes)
    numbered = number_within(v, ["xid"], [F.col("voucher_key").asc(), F.col("date").asc_nulls_last()],
                             "entry_no")
    return numbered.select(
        "xid", "date", "voucher_key", F.col("entry_no").cast("int").alias("entry_no"),
        _entry_type(F.col("_vmax"), F.col("_vmin")).cast("int").alias("entry_type"),
        "lines", "debit", "credit", (F.col("debit") == F.col("credit")).alias("balanced"))


def finish_journal(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Canonical lines, out of ``dated_lines``, with their entry's number and type (``entry_summary``) and their fingerprint.

    The type replaces the default 1; lines without a date take those of their
    undated entry. Raw lines are exchanged once: an upload's lines are dealt by
    entry into parts of about ``PART_ROWS``, which is also how they are to be
    written, and within a part each entry's own row comes first. What is worked
    out of the lines comes after that exchange, in which their raw fields are
    one value: that takes a quarter less than a column for each.
    """
    types = dict(lines.select(RAW_FIELDS).dtypes)
    packed = lines.select("xid", "date", "pzh", "has_detail", F.to_variant_object(F.struct(*RAW_FIELDS)).alias("_raw"))
    found = entries.select("xid", "date", F.col("voucher_key").alias("pzh"), "entry_no", F.col("entry_type").alias("_type"))
    rows = packed.unionByName(found, allowMissingColumns=True).join(F.broadcast(_parts(lines)), "xid")
    dealt = rows.withColumn("_voucher", voucher_key("pzh")).withColumn("_part", _part("_voucher")).drop("_voucher", "_parts")
    entry = Window.partitionBy("xid", "_part", "date", "_voucher").orderBy(F.col("entry_no").asc_nulls_last())
    so_far = entry.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = dealt.repartition("xid", "_part").withColumn("_voucher", voucher_key("pzh")).withColumns(
        {c: F.first(c).over(so_far) for c in ("entry_no", "_type")}).filter(F.col("_raw").isNotNull())
    raw = with_date(met.select("*", *[F.variant_get("_raw", f"$.{c}", t).alias(c) for c, t in types.items()]), F.col("date"))
    journal = with_fingerprint(conform_lines(raw, ["entry_no", "_type"]))
    kept = [c for c in CONFORMED_COLUMNS if c != "entry_type"]
    return journal.select(*kept, "entry_no", F.col("_type").alias("entry_type"), "fingerprint")


def entry_type_summary(entries: DataFrame) -> DataFrame:
    """Entries, lines and totals per upload, posting month and entry type,
    from ``entry_summary`` rows (those without a date have a null period)."""
    return (entries.groupBy("xid", (F.year("date") * 100 + F.month("date")).cast("int").alias("period"), "entry_type")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("lines").cast("bigint").alias("lines"),
                 sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit"),
                 F.count_if(~F.col("balanced")).alias("unbalanced")))


def monthly_turnover(journal: DataFrame) -> DataFrame:
    """Debit, credit, net and line count per (xid, account_code, period)."""
    return (journal.filter(F.col("period").isNotNull())
            .groupBy("xid", "account_code", "period")
            .agg(sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("net", (F.col("debit") - F.col("credit")).cast(MONEY))
            .select("xid", "account_code", "period", "debit", "credit", "net", "lines"))


def account_turnover(journal: DataFrame, accounts: DataFrame, periods: DataFrame) -> DataFrame:
    """Debit and credit totals per known account of lines dated up to the period end."""
    ends = periods.select("xid", "end_date")
    kept = journal.join(F.broadcast(ends), "xid").filter(F.col("date").isNotNull() & (F.col("date") <= F.col("end_date")))
    per_acc = kept.groupBy("xid", "account_code").agg(
        sum_money(F.col("debit")).alias("debit"), sum_money(F.col("credit")).alias("credit"))
    known = accounts.select("xid", "account_code").distinct()
    return per_acc.join(known, ["xid", "account_code"], "left_semi")


# --------------------------------------------------------------------------- SQL definitions

_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

UNION_JOURNALS_SQL = """
SELECT j.xid, j.volume, j.incno, j.pzh, j.fjzs, j.kmdm, j.zy, j.jd, j.rmb, j.sl, j.sr, j.dfkm, j.wbdm,
  j.wbje, j.hl, j.fdetailid, j.kjqj, j.pz_date, j.pzrq
FROM jzpz j
WHERE j.volume = 'jzpz' OR (starts_with(j.volume, 'Jzpz') AND j.volume <> 'Jzpz'
  AND EXISTS (SELECT 1 FROM pzk WHERE pzk.xid = j.xid AND pzk.pzk_tablename = j.volume))
"""


def _periods_sql() -> str:
    from ledgerforge.operators.catalog import FISCAL_PERIODS_SQL
    return FISCAL_PERIODS_SQL


DATED_LINES_SQL = f"""
WITH u AS ({UNION_JOURNALS_SQL}),
fp AS ({_periods_sql()}),
lay AS (SELECT xid, bool_or(kjqj IS NOT NULL) AS full_dates, bool_or(fdetailid IS NOT NULL) AS has_detail
        FROM jzpz GROUP BY xid),
d AS (SELECT u.*, lay.has_detail,
  CASE WHEN lay.full_dates THEN CAST(try_strptime(substring({_TRIM.format(c='u.pz_date')}, 1, 10), '%Y-%m-%d') AS DATE)
       ELSE CAST(try_strptime(CAST(fp.fiscal_year AS VARCHAR) || '-' || trim(substring(u.pzrq, 3, 2)) || '-'
                 || trim(substring(u.pzrq, 5, 2)), '%Y-%m-%d') AS DATE) END AS date
  FROM u LEFT JOIN lay USING (xid) LEFT JOIN fp USING (xid))
SELECT *, CAST(year(date) * 100 + month(date) AS INTEGER) AS period FROM d
"""

DERIVE_POSTING_DATES_SQL = f"""
SELECT xid, volume, incno, pzh, kmdm, date, period FROM ({DATED_LINES_SQL})
"""

_D = "rtrim(jd, ' ') = '借'"
_C = "rtrim(jd, ' ') = '贷'"

SPLIT_DEBIT_CREDIT_SQL = f"""
SELECT xid, volume, incno, pzh, kmdm,
  CASE WHEN {_D} THEN round(rmb, 2)::DECIMAL(20,2) ELSE 0::DECIMAL(20,2) END AS debit,
  CASE WHEN {_C} THEN round(rmb, 2)::DECIMAL(20,2) ELSE 0::DECIMAL(20,2) END AS credit,
  CASE WHEN {_D} THEN coalesce(round(sl, 4), 0)::DECIMAL(20,4) ELSE 0::DECIMAL(20,4) END AS debit_qty,
  CASE WHEN {_C} THEN coalesce(round(sl, 4), 0)::DECIMAL(20,4) ELSE 0::DECIMAL(20,4) END AS credit_qty
FROM ({UNION_JOURNALS_SQL})
"""

SIGN_AMOUNTS_SQL = f"""
SELECT xid, volume, incno, pzh, kmdm, CASE WHEN {_D} AND rmb > 0 THEN 1 ELSE -1 END AS direction,
  round((CASE WHEN {_D} AND rmb > 0 THEN 1 ELSE -1 END) * rmb, 2)::DECIMAL(20,2) AS signed_amount
FROM ({UNION_JOURNALS_SQL})
"""

# Canonical lines without line ids (the id form is free, so checks compare the rest).
CONFORMED_LINES_SQL = f"""
SELECT xid, date, period, pzh AS voucher_no, coalesce(fjzs, 0) AS attachments,
  {_TRIM.format(c='kmdm')} AS account_code, zy AS memo,
  CASE WHEN {_D} THEN round(rmb, 2)::DECIMAL(20,2) ELSE 0::DECIMAL(20,2) END AS debit,
  CASE WHEN {_C} THEN round(rmb, 2)::DECIMAL(20,2) ELSE 0::DECIMAL(20,2) END AS credit,
  CASE WHEN {_D} THEN coalesce(round(sl, 4), 0)::DECIMAL(20,4) ELSE 0::DECIMAL(20,4) END AS debit_qty,
  CASE WHEN {_C} THEN coalesce(round(sl, 4), 0)::DECIMAL(20,4) ELSE 0::DECIMAL(20,4) END AS credit_qty,
  CASE WHEN {_D} AND rmb > 0 THEN 1 ELSE -1 END AS direction,
  round((CASE WHEN {_D} AND rmb > 0 THEN 1 ELSE -1 END) * rmb, 2)::DECIMAL(20,2) AS signed_amount,
  sr AS preparer, dfkm AS contra_account, wbdm AS currency, round(wbje, 4)::DECIMAL(20,4) AS foreign_amount,
  coalesce(round(hl, 4), 0)::DECIMAL(20,4) AS rate, 1 AS entry_type,
  CASE WHEN coalesce(has_detail, false) THEN fdetailid ELSE -1 END AS fdetailid
FROM ({DATED_LINES_SQL})
"""


def _frame_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'N' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END"


FINGERPRINTED_LINES_SQL = f"""
SELECT *, sha1({' || '.join(_frame_sql(c) for c in FINGERPRINT_FIELDS)}) AS fingerprint
FROM ({CONFORMED_LINES_SQL})
"""

NUMBER_ENTRIES_SQL = f"""
WITH e AS (SELECT xid, date, lower(rtrim(voucher_no, ' ')) AS voucher_key, count(*) AS lines
           FROM ({CONFORMED_LINES_SQL}) GROUP BY ALL)
SELECT xid, date, voucher_key,
  CAST(row_number() OVER (PARTITION BY xid ORDER BY voucher_key, date NULLS LAST) AS INTEGER) AS entry_no, lines
FROM e
"""


def _inherit_sql() -> str:
    from ledgerforge.operators.accounts import INHERIT_CLASSES_SQL
    return INHERIT_CLASSES_SQL


ENTRY_SUMMARY_SQL = f"""
WITH cls AS (SELECT xid, account_code, max(syjz) AS v FROM ({_inherit_sql()}) GROUP BY ALL),
l AS (SELECT xid, date, lower(rtrim(voucher_no, ' ')) AS voucher_key, account_code, debit, credit FROM ({CONFORMED_LINES_SQL})),
v AS (SELECT l.xid, l.date, l.voucher_key, count(*) AS lines, coalesce(sum(l.debit), 0)::DECIMAL(20,2) AS debit,
        coalesce(sum(l.credit), 0)::DECIMAL(20,2) AS credit, max(cls.v) AS vmax, min(cls.v) AS vmin
      FROM l LEFT JOIN cls ON cls.xid = l.xid AND cls.account_code = l.account_code GROUP BY ALL)
SELECT xid, date, voucher_key,
  CAST(row_number() OVER (PARTITION BY xid ORDER BY voucher_key, date NULLS LAST) AS INTEGER) AS entry_no,
  CASE WHEN vmax = 3 THEN 3 WHEN vmax = 2 AND vmin = 1 THEN 2 ELSE 1 END AS entry_type,
  lines, debit, credit, debit = credit AS balanced
FROM v
"""

CLASSIFY_ENTRIES_SQL = f"""
SELECT xid, date, voucher_key, entry_type FROM ({ENTRY_SUMMARY_SQL})
"""

MONTHLY_TURNOVER_SQL = f"""
SELECT xid, account_code, period, coalesce(sum(debit), 0)::DECIMAL(20,2) AS debit,
  coalesce(sum(credit), 0)::DECIMAL(20,2) AS credit,
  (coalesce(sum(debit), 0) - coalesce(sum(credit), 0))::DECIMAL(20,2) AS net, count(*) AS lines
FROM ({CONFORMED_LINES_SQL}) WHERE period IS NOT NULL GROUP BY ALL
"""


def _accounts_sql() -> str:
    from ledgerforge.operators.accounts import BUILD_ACCOUNTS_SQL
    return BUILD_ACCOUNTS_SQL


ACCOUNT_TURNOVER_SQL = f"""
WITH fp AS ({_periods_sql()}), acc AS (SELECT DISTINCT xid, account_code FROM ({_accounts_sql()})),
l AS ({CONFORMED_LINES_SQL})
SELECT l.xid, l.account_code, coalesce(sum(debit), 0)::DECIMAL(20,2) AS debit,
  coalesce(sum(credit), 0)::DECIMAL(20,2) AS credit
FROM l JOIN fp USING (xid) JOIN acc ON acc.xid = l.xid AND acc.account_code = l.account_code
WHERE l.date IS NOT NULL AND l.date <= fp.end_date GROUP BY ALL
"""

ENTRY_TYPE_SUMMARY_SQL = f"""
SELECT xid, CAST(year(date) * 100 + month(date) AS INTEGER) AS period, entry_type, count(*) AS entries,
  sum(lines) AS lines, coalesce(sum(debit), 0)::DECIMAL(20,2) AS debit, coalesce(sum(credit), 0)::DECIMAL(20,2) AS credit,
  count(*) FILTER (WHERE NOT balanced) AS unbalanced
FROM ({ENTRY_SUMMARY_SQL}) GROUP BY ALL
"""
