"""Data quality, layout profiling and upload-level comparisons.

Checks run per upload and report problems as rows, so one bad upload never
aborts a job over many. Comparisons between uploads (duplicates, near
duplicates) work on per-upload signatures built by aggregation, never by
pairing every line of one upload with every line of another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.functions.numeric import MONEY, sum_money
from ledgerforge.functions.text import trim_ws
from ledgerforge.operators.journal import MAIN_VOLUME, entry_lines, voucher_key
from ledgerforge.schemas import JOURNAL_COLUMNS

# Journal columns staged as decimal(19,3); every other raw column is text.
NUMERIC_JOURNAL_COLUMNS = ["incno", "fjzs", "fdetailid", "rmb", "sl", "wbje", "hl"]


def coerce_raw_types(jzpz: DataFrame) -> DataFrame:
    """Raw journal rows with numbers as decimal(19,3) and everything else as text."""
    out = []
    for c in JOURNAL_COLUMNS:
        if c == "xid":
            out.append(F.col(c))
        elif c in NUMERIC_JOURNAL_COLUMNS:
            out.append(F.col(c).cast("decimal(19,3)").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return jzpz.select(*out)


def profile_layouts(jzpz: DataFrame, xm: DataFrame, xmye: DataFrame, itemclass: DataFrame,
                    km: DataFrame, kmye: DataFrame) -> DataFrame:
    """Which raw layout each upload has: journal, full dates, detail ids, items, dimensions."""
    def flags(df: DataFrame, **exprs) -> DataFrame:
        return df.groupBy("xid").agg(*[F.max(e).alias(k) for k, e in exprs.items()])

    j = flags(jzpz, _j=F.col("volume") == MAIN_VOLUME, _f=F.col("kjqj").isNotNull(),
              _d=F.col("fdetailid").isNotNull())
    t = F.lit(True)
    parts = [j, flags(xm, _xm=t), flags(xmye, _xy=t), flags(itemclass, _ic=t),
             flags(km, _km=t), flags(kmye, _ky=t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "xid", "full_outer")
    def f(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    items = f("_xm") & f("_xy")
    return out.select("xid", f("_j").alias("has_journal"), f("_f").alias("full_dates"),
                      f("_d").alias("has_detail"), items.alias("has_items"),
                      (items & f("_ic")).alias("has_dimensions"))


def check_balance_only(jzpz: DataFrame, km: DataFrame, kmye: DataFrame) -> DataFrame:
    """Uploads with accounts but no main journal: accepted only when some
    opening balance is not zero."""
    ids = km.select("xid").unionByName(kmye.select("xid")).distinct()
    with_journal = jzpz.filter(F.col("volume") == MAIN_VOLUME).select("xid").distinct()
    ext = kmye.groupBy("xid").agg(F.max("ncye").alias("_hi"), F.min("ncye").alias("_lo"))
    j = ids.join(with_journal, "xid", "left_anti").join(ext, "xid", "left")
    ok = F.coalesce((F.abs("_hi") + F.abs("_lo")) > 0, F.lit(False))
    return j.select("xid", ok.alias("accepted"))


def check_constraints(km: DataFrame, dated_lines: DataFrame) -> DataFrame:
    """Violations of the canonical tables' keys, required values and conversions.

    ``dated_lines`` are the kept journal lines with derived dates.
    """
    dup = (km.groupBy("xid", trim_ws("kmdm").alias("subject")).agg(F.count(F.lit(1)).alias("rows"))
           .filter(F.col("rows") > 1)
           .select("xid", F.lit("accounts").alias("table_name"), F.lit("duplicate_key").alias("rule"),
                   "subject", "rows"))
    lvl = (km.filter(F.col("kmjb").isNull()).groupBy("xid").agg(F.count(F.lit(1)).alias("rows"))
           .select("xid", F.lit("accounts").alias("table_name"), F.lit("not_null").alias("rule"),
                   F.lit("level").alias("subject"), "rows"))
    per = dated_lines.groupBy("xid").agg(
        F.count_if(F.col("date").isNull()).alias("_nd"),
        F.count_if(trim_ws("kmdm") == "").alias("_na"))
    jd = per.filter(F.col("_nd") > 0).select("xid", F.lit("journal").alias("table_name"),
                                            F.lit("conversion").alias("rule"), F.lit("date").alias("subject"),
                                            F.col("_nd").alias("rows"))
    ja = per.filter(F.col("_na") > 0).select("xid", F.lit("journal").alias("table_name"),
                                            F.lit("not_null").alias("rule"), F.lit("account").alias("subject"),
                                            F.col("_na").alias("rows"))
    return dup.unionByName(lvl).unionByName(jd).unionByName(ja)


#: Columns that identify a row of a canonical table, and columns that must have a value.
TABLE_RULES: dict[str, tuple[list[str], list[str]]] = {
    "dimension_types": (["type_code"], ["type_name"]),
    "dimension_items": (["type_code", "item_code"], []),
    "links": (["account_code", "item_code", "fdetailid", "data_year"], ["data_year"]),
    "dimension_balances": (["account_code", "item_code"], []),
}


def check_rules(name: str, table: DataFrame, key: list[str], required: list[str]) -> DataFrame:
    """Repeated keys and missing values of a canonical table, per upload, in one pass.

    A repeated key's subject is its values as text, a missing value's the column.
    """
    missing = [F.count_if(F.col(c).isNull()).alias(f"_no_{c}") for c in required]
    groups = table.groupBy("xid", *key).agg(F.count("*").alias("_rows"), *missing)

    def violation(rule: str, subject: list[Column], rows: Column, least: int) -> Column:
        found = F.struct(F.lit(rule).alias("rule"), F.array(*subject).alias("subject"), rows.alias("rows"))
        return F.when(rows >= least, found)

    found = [violation("duplicate_key", [F.col(c).cast("string") for c in key], F.col("_rows"), 2)]
    found += [violation("not_null", [F.lit(c)], F.col(f"_no_{c}"), 1) for c in required]
    rows = groups.select("xid", F.inline(F.array_compact(F.array(*found))))
    return rows.groupBy("xid", F.lit(name).alias("table_name"), "rule", "subject").agg(F.sum("rows").alias("rows"))


def verify_uploads(loaded: DataFrame, journal: DataFrame, accounts: DataFrame, parents: DataFrame,
                   periods: DataFrame) -> DataFrame:
    """Findings per loaded upload.

    ``unbalanced_entry``: entries whose debit and credit totals differ.
    ``unknown_account``: line accounts missing from the chart.
    ``out_of_period``: posting dates outside the fiscal period, or null.
    ``parent_mismatch``: parents whose opening differs from their children's sum.
    Every finding carries a line (or child) count and a difference.
    """
    lines = journal.join(F.broadcast(loaded.select("xid")), "xid", "left_semi")
    date_txt = F.coalesce(F.col("date").cast("string"), F.lit("null"))
    diff = (F.col("_d") - F.col("_c")).cast(MONEY)
    totals = [F.count("*").alias("lines"), sum_money(F.col("debit")).alias("_d"), sum_money(F.col("credit")).alias("_c")]
    # Entries are about a third as many as lines; the totals of days are rolled up from them.
    entries = pin(entry_lines(lines).groupBy("xid", "date", F.col("voucher_key").alias("_vk")).agg(*totals))

    ent = (entries.filter(F.col("_d") != F.col("_c"))
           .select("xid", F.lit("unbalanced_entry").alias("rule"),
                   F.concat(date_txt, F.lit(" "), F.col("_vk")).alias("subject"), "lines",
                   diff.alias("difference")))

    # An upload has few accounts, so their lines are summed where they are read.
    known = accounts.select("xid", "account_code").distinct()
    unk = lines.groupBy("xid", "account_code").agg(*totals).join(known, ["xid", "account_code"], "left_anti").select(
        "xid", F.lit("unknown_account").alias("rule"), F.col("account_code").alias("subject"), "lines",
        diff.alias("difference"))

    per_day = entries.groupBy("xid", "date").agg(*[F.sum(c).alias(c) for c in ("lines", "_d", "_c")])
    bounds = periods.select("xid", "begin_date", "end_date")
    out = (per_day.join(bounds, "xid", "left")
           .filter(F.col("date").isNull() | ~F.coalesce(
               (F.col("date") >= F.col("begin_date")) & (F.col("date") <= F.col("end_date")), F.lit(False)))
           .select("xid", "date", "lines", "_d", "_c"))
    oop = (out.groupBy("xid", date_txt.alias("subject"))
           .agg(F.sum("lines").alias("lines"), F.sum("_d").alias("_d"), F.sum("_c").alias("_c"))
           .select("xid", F.lit("out_of_period").alias("rule"), "subject", "lines", diff.alias("difference")))

    acc = (accounts.join(loaded.select("xid"), "xid", "left_semi")
           .groupBy("xid", "account_code").agg(F.max("opening").alias("_o")))
    kids = (parents.filter(F.col("status") == "ok")
            .join(acc, ["xid", "account_code"])
            .groupBy("xid", F.col("parent_code").alias("account_code"))
            .agg(F.sum("_o").alias("_k"), F.count(F.lit(1)).alias("lines")))
    pm = (kids.join(acc, ["xid", "account_code"]).filter(F.col("_o") != F.col("_k"))
          .select("xid", F.lit("parent_mismatch").alias("rule"), F.col("account_code").alias("subject"),
                  "lines", (F.col("_o") - F.col("_k")).cast(MONEY).alias("difference")))
    return ent.unionByName(unk).unionByName(oop).unionByName(pm)


def ledger_summary(ids: DataFrame, accounts: DataFrame, journal: DataFrame, links: DataFrame,
                   balances: DataFrame) -> DataFrame:
    """Row counts of each upload's converted ledger; 0 where a table is empty."""
    def count(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("xid").agg(F.count(F.lit(1)).alias(name))

    entries = (journal.select("xid", "date", voucher_key().alias("_vk")).distinct()
               .groupBy("xid").agg(F.count(F.lit(1)).alias("entries")))
    out = ids.select("xid").distinct()
    for part, name in [(count(accounts, "accounts"), "accounts"), (count(journal, "lines"), "lines"),
                       (entries, "entries"), (count(links, "links"), "links"),
                       (count(balances, "balances"), "balances")]:
        out = out.join(part, "xid", "left")
    names = ["accounts", "lines", "entries", "links", "balances"]
    return out.select("xid", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


# --------------------------------------------------------------------------- upload comparisons

def _multiset_signature(fps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-(upload, fingerprint) counts and an order-free signature per upload.

    Two independent 64-bit hashes of (fingerprint, count) are summed per
    upload, next to the line and distinct-fingerprint counts.
    """
    # Exchanged before they are grouped, the lines in a task's memory are not those of a whole source split.
    per_fp = pin(fps.repartition("xid", "fingerprint").groupBy("xid", "fingerprint").agg(F.count(F.lit(1)).alias("_c")))
    return per_fp, per_fp.groupBy("xid").agg(
        F.sum(F.xxhash64("fingerprint", "_c").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("b"), "fingerprint", "_c").cast("decimal(38,0)")).alias("_h2"),
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_k"))


def duplicate_uploads(fps: DataFrame) -> DataFrame:
    """Uploads whose journals are identical line for line, grouped.

    Uploads with equal signatures are candidates; each candidate is then
    checked exactly against the group's smallest id by joining their
    (fingerprint, count) rows, so a hash collision cannot merge two
    different journals.
    """
    per_fp, sig = _multiset_signature(fps)
    groups = sig.groupBy("_h1", "_h2", "_n", "_k").agg(F.min("xid").alias("group_id"),
                                                        F.count(F.lit(1)).alias("_size"))
    cand = sig.join(groups.filter(F.col("_size") >= 2), ["_h1", "_h2", "_n", "_k"]).select("xid", "group_id", "_k")
    mine = per_fp.join(F.broadcast(cand), "xid")
    rep = per_fp.select(F.col("xid").alias("group_id"), "fingerprint", F.col("_c").alias("_rc"))
    same = (mine.join(rep, ["group_id", "fingerprint"]).filter(F.col("_c") == F.col("_rc"))
            .groupBy("xid", "group_id", "_k").agg(F.count(F.lit(1)).alias("_m"))
            .filter(F.col("_m") == F.col("_k")).select("xid", "group_id"))
    sizes = same.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return same.join(sizes, "group_id").filter(F.col("size") >= 2).select("xid", "group_id", "size")


def near_duplicate_uploads(fps: DataFrame, threshold: float = 0.8, bands: int = 20,
                           rows_per_band: int = 4) -> DataFrame:
    """Pairs of uploads whose fingerprint sets have Jaccard similarity >= threshold.

    MinHash signatures (``bands * rows_per_band`` minima per upload, built
    by grouped aggregation) are split into bands; uploads sharing any band
    are candidates. Each candidate pair's similarity is then computed
    exactly from its sets, so the reported value is the true Jaccard index
    and only candidate generation is approximate. With 20 bands of 4 rows a
    pair at similarity 0.85 is missed with probability below 1e-7.

    Uploads with equal sets are settled first: only the smallest id of each such
    group is compared, so many re-sends of one upload don't multiply its lines.
    """
    sets = pin(fps.select("xid", "fingerprint").distinct())
    k = bands * rows_per_band
    mins = pin(sets.groupBy("xid").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.xxhash64("fingerprint").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.xxhash64(F.lit("b"), "fingerprint").cast("decimal(38,0)")).alias("_h2"),
        *[F.min(F.xxhash64(F.lit(i), "fingerprint")).alias(f"_m{i}") for i in range(k)]))
    equal = ["_n", "_h1", "_h2"]
    first = mins.groupBy(*equal).agg(F.min("xid").alias("first"))
    members = mins.select("xid", *equal).join(first, equal).select("xid", "first")
    band_rows = mins.join(first.select(F.col("first").alias("xid")), "xid", "left_semi").select("xid", "_n", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"_m{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("bucket"))
        for b in range(bands)])).alias("_b")).select("xid", "_n", "_b.band", "_b.bucket")
    a = band_rows.select(F.col("xid").alias("xid_a"), F.col("_n").alias("_na"), "band", "bucket")
    b = band_rows.select(F.col("xid").alias("xid_b"), F.col("_n").alias("_nb"), "band", "bucket")
    pairs = (a.join(b, ["band", "bucket"]).filter(F.col("xid_a") < F.col("xid_b"))
             .select("xid_a", "xid_b", "_na", "_nb").distinct())
    # Exact intersection of each candidate pair's sets.
    left = pairs.join(sets.withColumnRenamed("xid", "xid_a"), "xid_a")
    inter = (left.join(sets.withColumnRenamed("xid", "xid_b"), ["xid_b", "fingerprint"], "left_semi")
             .groupBy("xid_a", "xid_b").agg(F.count(F.lit(1)).alias("_i")))
    j = pairs.join(inter, ["xid_a", "xid_b"], "left")
    i = F.coalesce(F.col("_i"), F.lit(0))
    sim = i / (F.col("_na") + F.col("_nb") - i)
    alike = j.select("xid_a", "xid_b", sim.cast("double").alias("similarity")).filter(F.col("similarity") >= threshold)
    alike = alike.unionAll(first.select("first", "first", F.lit(1.0)))
    pairs = (alike.join(members.toDF("x", "xid_a"), "xid_a").join(members.toDF("y", "xid_b"), "xid_b")
             .filter((F.col("xid_a") != F.col("xid_b")) | (F.col("x") < F.col("y"))))
    return pairs.select(F.least("x", "y").alias("xid_a"), F.greatest("x", "y").alias("xid_b"), "similarity")


def approx_entry_counts(journal_fps: DataFrame, log_size: int = 16) -> DataFrame:
    """Estimated distinct entries and distinct fingerprints per upload.

    Theta sketches of up to ``2 ** log_size`` hashes are built map-side and
    merged in one pass: exact below that many distinct values, within about
    0.4 % (one standard error) above it.
    """
    entry = F.concat(F.coalesce(F.col("date").cast("string"), F.lit("N")), F.lit("|"), voucher_key())

    def estimate(col: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(col, log_size)), F.lit(0)).cast("double")

    return journal_fps.groupBy("xid").agg(estimate(entry).alias("entries"), estimate("fingerprint").alias("fingerprints"))


# --------------------------------------------------------------------------- SQL definitions

def _jsql():
    from ledgerforge.operators import journal
    return journal


CHECK_BALANCE_ONLY_SQL = """
WITH ids AS (SELECT xid FROM km UNION SELECT xid FROM kmye),
e AS (SELECT xid, max(ncye) AS hi, min(ncye) AS lo FROM kmye GROUP BY xid)
SELECT ids.xid, coalesce(abs(hi) + abs(lo) > 0, false) AS accepted
FROM ids LEFT JOIN e USING (xid)
WHERE ids.xid NOT IN (SELECT xid FROM jzpz WHERE volume = 'jzpz')
"""

PROFILE_LAYOUTS_SQL = """
WITH ids AS (SELECT xid FROM jzpz UNION SELECT xid FROM xm UNION SELECT xid FROM xmye
             UNION SELECT xid FROM t_itemclass UNION SELECT xid FROM km UNION SELECT xid FROM kmye),
j AS (SELECT xid, bool_or(volume = 'jzpz') AS hj, bool_or(kjqj IS NOT NULL) AS fd, bool_or(fdetailid IS NOT NULL) AS hd
      FROM jzpz GROUP BY xid)
SELECT ids.xid, coalesce(hj, false) AS has_journal, coalesce(fd, false) AS full_dates, coalesce(hd, false) AS has_detail,
  (ids.xid IN (SELECT xid FROM xm) AND ids.xid IN (SELECT xid FROM xmye)) AS has_items,
  (ids.xid IN (SELECT xid FROM xm) AND ids.xid IN (SELECT xid FROM xmye) AND ids.xid IN (SELECT xid FROM t_itemclass)) AS has_dimensions
FROM ids LEFT JOIN j USING (xid)
"""

COERCE_RAW_TYPES_SQL = "SELECT " + ", ".join(
    "xid" if c == "xid" else (f"CAST({c} AS DECIMAL(19,3)) AS {c}" if c in NUMERIC_JOURNAL_COLUMNS
                              else f"CAST({c} AS VARCHAR) AS {c}") for c in JOURNAL_COLUMNS) + " FROM jzpz"

_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

CHECK_CONSTRAINTS_SQL = f"""
WITH d AS ({_jsql().DATED_LINES_SQL})
SELECT xid, 'accounts' AS table_name, 'duplicate_key' AS rule, {_TRIM.format(c='kmdm')} AS subject, count(*) AS rows
  FROM km GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT xid, 'accounts', 'not_null', 'level', count(*) FROM km WHERE kmjb IS NULL GROUP BY xid
UNION ALL
SELECT xid, 'journal', 'conversion', 'date', count(*) FROM d WHERE date IS NULL GROUP BY xid
UNION ALL
SELECT xid, 'journal', 'not_null', 'account', count(*) FROM d WHERE {_TRIM.format(c='kmdm')} = '' GROUP BY xid
"""


def _all_constraints_sql() -> str:
    from ledgerforge.operators import dimensions as d
    tables = {"dimension_types": d.DIMENSION_TYPES_SQL, "dimension_items": d.DIMENSION_ITEMS_SQL,
              "links": d.UNPIVOT_DIMENSIONS_SQL, "dimension_balances": d.DIMENSION_BALANCES_SQL}
    parts = [f"SELECT xid, table_name, rule, [subject] AS subject, rows FROM ({CHECK_CONSTRAINTS_SQL})"]
    for name, (key, required) in TABLE_RULES.items():
        values = ", ".join(f"CAST({c} AS VARCHAR)" for c in key)
        parts.append(f"SELECT xid, '{name}', 'duplicate_key', [{values}], count(*) FROM ({tables[name]}) GROUP BY xid, {', '.join(key)} HAVING count(*) > 1")
        parts += [f"SELECT xid, '{name}', 'not_null', ['{c}'], count(*) FROM ({tables[name]}) WHERE {c} IS NULL GROUP BY xid" for c in required]
    return " UNION ALL ".join(parts)


CHECK_ALL_CONSTRAINTS_SQL = _all_constraints_sql()
