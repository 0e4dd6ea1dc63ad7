"""Financial-statement mapping and the trial balance.

Level-1 accounts map to leaf lines of a statement template by exact name,
or, failing that, through the template's alias lists. Every account then
takes the line of the mapped level-1 code that prefixes it. Spark decides by
size whether to broadcast the template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.hierarchy import all_prefixes, closure
from ledgerforge.functions.numeric import MONEY, sum_money

# The template pack used for conversion.
MAIN_PACK = "main"

TEMPLATE_COLUMNS = ["fscode", "fsname", "fstype", "tbtype", "ismx", "kmsx", "yefx", "tbgrouping"]

TRIAL_BALANCE_COLUMNS = [
    "xid", "account_code", "account_name", "level", "is_leaf", "opening", "fscode", "yefx", "kmsx",
    "grouping", "debit", "credit", "data_type", "is_aux", "auxiliary_code"]


def pack_lines(templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    return templates.filter(F.col("pack") == pack)


def statement_lines(templates: DataFrame, uploads: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """The template pack copied for every upload id in ``uploads``.

    The pack is packed into one array row (a fixed-size rule table), joined
    to the ids and exploded, so each id costs one row of the join.
    """
    packed = pack_lines(templates, pack).agg(
        F.collect_list(F.struct(*TEMPLATE_COLUMNS)).alias("_lines"))
    ids = uploads.select("xid").distinct()
    j = ids.join(F.broadcast(packed), how="cross")
    return j.select("xid", F.explode("_lines").alias("_l")).select("xid", *[F.col(f"_l.{c}").alias(c)
                                                                          for c in TEMPLATE_COLUMNS])


def _level1(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.col("level") == 1).select("xid", "account_code", "account_name").distinct()


def map_by_name(accounts: DataFrame, templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """Level-1 accounts matched to leaf lines of exactly the same name."""
    leaves = (pack_lines(templates, pack).filter(F.col("ismx") == 1)
              .select(F.col("fsname").alias("account_name"), "fscode", "yefx", "kmsx"))
    return _level1(accounts).join(leaves, "account_name").select(
        "xid", "account_code", "account_name", "fscode", "yefx", "kmsx").distinct()


def alias_targets(templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """(alias, leaf line) pairs: an alias listed under a line maps to every
    leaf line carrying that line's name."""
    lines = pack_lines(templates, pack)
    aliases = lines.select(F.explode("aliases").alias("alias"), F.col("fsname").alias("_target"))
    leaves = lines.filter(F.col("ismx") == 1).select(F.col("fsname").alias("_target"), "fscode", "yefx", "kmsx")
    return aliases.join(leaves, "_target").select("alias", "fscode", "yefx", "kmsx").distinct()


def map_by_alias(accounts: DataFrame, templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """Name matches plus alias matches for level-1 names with no name match."""
    by_name = map_by_name(accounts, templates, pack)
    unmatched = _level1(accounts).join(by_name.select("xid", "account_name").distinct(),
                                       ["xid", "account_name"], "left_anti")
    targets = alias_targets(templates, pack).withColumnRenamed("alias", "account_name")
    by_alias = unmatched.join(targets, "account_name").select(
        "xid", "account_code", "account_name", "fscode", "yefx", "kmsx", F.lit("alias").alias("source"))
    return by_name.withColumn("source", F.lit("name")).unionByName(by_alias).distinct()


def _prefix_matches(codes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Mapping rows whose account code prefixes each distinct (xid, account_code)."""
    probes = codes.select("xid", "account_code", F.explode(all_prefixes(F.col("account_code"))).alias("_p"))
    m = mapping.select("xid", F.col("account_code").alias("_p"), "fscode", "yefx", "kmsx")
    return probes.join(m, ["xid", "_p"]).select("xid", "account_code", "fscode", "yefx", "kmsx")


def trial_balance(accounts: DataFrame, mapping: DataFrame, parents: DataFrame) -> DataFrame:
    """Opening trial balance: each account with the line of every mapped
    level-1 code that prefixes it (or '' / 1 / '0' when none).

    ``grouping`` is the parent code, else the line code, else ''. Movements
    stay 0 here; see ``trial_balance_with_movements``.
    """
    codes = accounts.select("xid", "account_code").distinct()
    hits = _prefix_matches(codes, mapping)
    j = accounts.join(hits, ["xid", "account_code"], "left")
    par = parents.select("xid", "account_code", "level", "parent_code")
    j = j.join(par, ["xid", "account_code", "level"], "left")
    fscode = F.coalesce(F.col("fscode"), F.lit(""))
    zero = F.lit(0).cast(MONEY)
    return j.select(
        "xid", "account_code", "account_name", "level", "is_leaf", "opening",
        fscode.alias("fscode"), F.coalesce(F.col("yefx"), F.lit(1)).alias("yefx"),
        F.coalesce(F.col("kmsx"), F.lit("0")).alias("kmsx"),
        F.coalesce(F.col("parent_code"), F.col("fscode"), F.lit("")).alias("grouping"),
        zero.alias("debit"), zero.alias("credit"), F.lit(0).alias("data_type"), F.lit(0).alias("is_aux"),
        F.lit("").alias("auxiliary_code"))


def movements_by_prefix(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Debit, credit and line count of each code and all codes it prefixes.

    Lines are summed per (xid, account_code) first; each sum then adds to
    every prefix of its code that is itself an account, so a parent
    includes its sub-accounts.
    """
    per_code = lines.groupBy("xid", "account_code").agg(
        F.sum("debit").alias("_d"), F.sum("credit").alias("_c"), F.count(F.lit(1)).alias("_n"))
    spread = per_code.select("xid", F.explode(all_prefixes(F.col("account_code"))).alias("account_code"),
                             "_d", "_c", "_n")
    hit = spread.join(codes.select("xid", "account_code").distinct(), ["xid", "account_code"], "left_semi")
    return hit.groupBy("xid", "account_code").agg(
        sum_money(F.col("_d")).alias("debit"), sum_money(F.col("_c")).alias("credit"),
        F.sum("_n").alias("lines"))


def in_period(journal: DataFrame, periods: DataFrame) -> DataFrame:
    """Lines dated within their upload's fiscal period, both ends included."""
    bounds = periods.select("xid", "begin_date", "end_date")
    return (journal.join(bounds, "xid")
            .filter((F.col("date") >= F.col("begin_date")) & (F.col("date") <= F.col("end_date"))))


def trial_balance_with_movements(accounts: DataFrame, tb: DataFrame, journal: DataFrame,
                                 periods: DataFrame) -> DataFrame:
    """Opening, in-period debit and credit (sub-accounts included) and closing
    per account that occurs once in the chart."""
    once = (accounts.groupBy("xid", "account_code")
            .agg(F.count(F.lit(1)).alias("_k"), F.first("opening").alias("opening"))
            .filter(F.col("_k") == 1).drop("_k"))
    fs = tb.groupBy("xid", "account_code").agg(F.min("fscode").alias("fscode"))
    mv = movements_by_prefix(in_period(journal, periods), once)
    j = once.join(fs, ["xid", "account_code"], "left").join(mv, ["xid", "account_code"], "left")
    debit = F.coalesce(F.col("debit"), F.lit(0).cast(MONEY))
    credit = F.coalesce(F.col("credit"), F.lit(0).cast(MONEY))
    return j.select("xid", "account_code", "fscode", "opening", debit.alias("debit"), credit.alias("credit"),
                    (F.col("opening") + debit - credit).cast(MONEY).alias("closing"))


def lines_above(templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """Each line (fscode) with itself and every line above it in the template tree (_to)."""
    edges = (pack_lines(templates, pack).filter(F.col("tbgrouping") != "")
             .select("pack", "fscode", "tbgrouping"))
    up = closure(edges, ["pack"], "fscode", "tbgrouping").select(
        F.col("descendant").alias("fscode"), F.col("ancestor").alias("_to"))
    selfs = pack_lines(templates, pack).select("fscode", F.col("fscode").alias("_to"))
    return up.unionByName(selfs).distinct()


def statement_rollup(lines: DataFrame, tb: DataFrame, templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """Opening totals per statement line rolled up the template tree.

    A leaf's own amount sums the level-1 trial-balance rows mapped to it;
    every line's total adds the totals of all lines below it.
    """
    own = (tb.filter(F.col("level") == 1).groupBy("xid", "fscode")
           .agg(F.sum("opening").alias("_amt"), F.count(F.lit(1)).alias("_n")))
    reach = lines_above(templates, pack)
    rolled = (own.join(reach, "fscode").groupBy("xid", F.col("_to").alias("fscode"))
              .agg(F.sum("_amt").alias("_t"), F.sum("_n").alias("_a")))
    j = lines.select("xid", "fscode").distinct().join(rolled, ["xid", "fscode"], "left")
    return j.select("xid", "fscode", F.coalesce(F.col("_t"), F.lit(0)).cast(MONEY).alias("total"),
                    F.coalesce(F.col("_a"), F.lit(0)).cast("bigint").alias("accounts"))


def statement_movements(lines: DataFrame, tb: DataFrame, journal: DataFrame, periods: DataFrame,
                        templates: DataFrame, pack: str = MAIN_PACK) -> DataFrame:
    """Opening, in-period debit and credit, and closing per statement line,
    rolled up the template tree to every ancestor line.

    Openings sum the level-1 trial-balance rows, as in ``statement_rollup``. An
    account's movements (sub-accounts included) count once under each line that
    it maps to, however many rows the account has.
    """
    level1 = tb.filter((F.col("level") == 1) & (F.col("fscode") != ""))
    per_line = level1.groupBy("xid", "fscode", "account_code").agg(
        F.sum("opening").alias("_o"), F.count(F.lit(1)).alias("_n"))
    moved = movements_by_prefix(in_period(journal, periods), level1)
    own = (per_line.join(moved, ["xid", "account_code"], "left").groupBy("xid", "fscode")
           .agg(F.sum("_o").alias("_o"), F.sum("debit").alias("_d"), F.sum("credit").alias("_c"),
                F.sum("_n").alias("_n")))
    reach = lines_above(templates, pack)
    rolled = (own.join(reach, "fscode").groupBy("xid", F.col("_to").alias("fscode"))
              .agg(F.sum("_o").alias("_o"), F.sum("_d").alias("_d"), F.sum("_c").alias("_c"),
                   F.sum("_n").alias("_n")))
    j = lines.select("xid", "fscode").distinct().join(rolled, ["xid", "fscode"], "left")
    z = F.lit(0)
    o, d, c = (F.coalesce(F.col(x), z).cast(MONEY) for x in ("_o", "_d", "_c"))
    return j.select("xid", "fscode", o.alias("opening"), d.alias("debit"), c.alias("credit"),
                    (o + d - c).cast(MONEY).alias("closing"),
                    F.coalesce(F.col("_n"), z).cast("bigint").alias("accounts"))


def account_activity_gaps(tbm: DataFrame) -> DataFrame:
    """Accounts (occurring once in the chart) with a non-zero opening and no
    debit or credit movement in the period: balances carried without activity."""
    return (tbm.filter((F.col("opening") != 0) & (F.col("debit") == 0) & (F.col("credit") == 0))
            .select("xid", "account_code", "fscode", "opening"))


def unmapped_accounts(accounts: DataFrame, mapping: DataFrame, journal: DataFrame) -> DataFrame:
    """Level-1 accounts with no statement line, with opening and line count
    (lines on the account and its sub-accounts)."""
    l1 = accounts.filter(F.col("level") == 1)
    un = (l1.join(mapping.select("xid", "account_code").distinct(), ["xid", "account_code"], "left_anti")
          .groupBy("xid", "account_code")
          .agg(F.min("account_name").alias("account_name"), sum_money(F.col("opening")).alias("opening")))
    mv = movements_by_prefix(journal, un)
    j = un.join(mv.select("xid", "account_code", "lines"), ["xid", "account_code"], "left")
    return j.select("xid", "account_code", "account_name", "opening",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def multi_mapped_accounts(tb: DataFrame) -> DataFrame:
    """Accounts with trial-balance rows of two or more distinct lines."""
    g = tb.groupBy("xid", "account_code").agg(
        F.sort_array(F.collect_set("fscode")).alias("_f"), F.count(F.lit(1)).alias("rows"))
    return g.filter(F.size("_f") >= 2).select("xid", "account_code", F.array_join("_f", ";").alias("fscodes"),
                                              "rows")


# --------------------------------------------------------------------------- SQL definitions

def _acc_sql() -> str:
    from ledgerforge.operators.accounts import BUILD_ACCOUNTS_SQL
    return BUILD_ACCOUNTS_SQL


def _parents_sql() -> str:
    from ledgerforge.operators.accounts import RESOLVE_PARENTS_SQL
    return RESOLVE_PARENTS_SQL


STATEMENT_LINES_SQL = f"""
SELECT k.xid, {', '.join('t.' + c for c in TEMPLATE_COLUMNS)}
FROM (SELECT DISTINCT xid FROM km) k, statement_templates t WHERE t.pack = 'main'
"""

MAP_BY_NAME_SQL = f"""
SELECT DISTINCT a.xid, a.account_code, a.account_name, t.fscode, t.yefx, t.kmsx
FROM (SELECT DISTINCT xid, account_code, account_name FROM ({_acc_sql()}) WHERE level = 1) a
JOIN statement_templates t ON t.pack = 'main' AND t.ismx = 1 AND t.fsname = a.account_name
"""

MAP_BY_ALIAS_SQL = f"""
WITH l1 AS (SELECT DISTINCT xid, account_code, account_name FROM ({_acc_sql()}) WHERE level = 1),
bn AS ({MAP_BY_NAME_SQL}),
al AS (SELECT DISTINCT a.alias, f.fscode, f.yefx, f.kmsx
       FROM (SELECT unnest(aliases) AS alias, fsname FROM statement_templates WHERE pack = 'main') a
       JOIN statement_templates f ON f.pack = 'main' AND f.ismx = 1 AND f.fsname = a.fsname)
SELECT DISTINCT * FROM (
  SELECT *, 'name' AS source FROM bn
  UNION ALL
  SELECT l1.xid, l1.account_code, l1.account_name, al.fscode, al.yefx, al.kmsx, 'alias'
  FROM l1 JOIN al ON al.alias = l1.account_name
  WHERE NOT EXISTS (SELECT 1 FROM bn WHERE bn.xid = l1.xid AND bn.account_name = l1.account_name))
"""

TRIAL_BALANCE_SQL = f"""
WITH acc AS ({_acc_sql()}), m AS ({MAP_BY_ALIAS_SQL}), rp AS ({_parents_sql()})
SELECT a.xid, a.account_code, a.account_name, a.level, a.is_leaf, a.opening,
  coalesce(m.fscode, '') AS fscode, coalesce(m.yefx, 1) AS yefx, coalesce(m.kmsx, '0') AS kmsx,
  coalesce(rp.parent_code, m.fscode, '') AS "grouping", 0::DECIMAL(20,2) AS debit, 0::DECIMAL(20,2) AS credit,
  0 AS data_type, 0 AS is_aux, '' AS auxiliary_code
FROM acc a LEFT JOIN m ON m.xid = a.xid AND starts_with(a.account_code, m.account_code)
LEFT JOIN rp ON rp.xid = a.xid AND rp.account_code = a.account_code AND rp.level = a.level
"""


def _conformed_sql() -> str:
    from ledgerforge.operators.journal import CONFORMED_LINES_SQL
    return CONFORMED_LINES_SQL


def _periods_sql() -> str:
    from ledgerforge.operators.catalog import FISCAL_PERIODS_SQL
    return FISCAL_PERIODS_SQL


TRIAL_BALANCE_WITH_MOVEMENTS_SQL = f"""
WITH acc AS ({_acc_sql()}), tb AS ({TRIAL_BALANCE_SQL}), fp AS ({_periods_sql()}), j AS ({_conformed_sql()}),
once AS (SELECT xid, account_code, any_value(opening) AS opening FROM acc GROUP BY ALL HAVING count(*) = 1),
fs AS (SELECT xid, account_code, min(fscode) AS fscode FROM tb GROUP BY ALL),
l AS (SELECT j.* FROM j JOIN fp USING (xid) WHERE j.date >= fp.begin_date AND j.date <= fp.end_date),
mv AS (SELECT o.xid, o.account_code, sum(l.debit) AS d, sum(l.credit) AS c
       FROM once o JOIN l ON l.xid = o.xid AND starts_with(l.account_code, o.account_code) GROUP BY ALL)
SELECT o.xid, o.account_code, fs.fscode, o.opening, coalesce(mv.d, 0)::DECIMAL(20,2) AS debit,
  coalesce(mv.c, 0)::DECIMAL(20,2) AS credit, (o.opening + coalesce(mv.d, 0) - coalesce(mv.c, 0))::DECIMAL(20,2) AS closing
FROM once o LEFT JOIN fs USING (xid, account_code) LEFT JOIN mv USING (xid, account_code)
"""

STATEMENT_ROLLUP_SQL = f"""
WITH RECURSIVE tb AS ({TRIAL_BALANCE_SQL}),
t AS (SELECT fscode, tbgrouping FROM statement_templates WHERE pack = 'main'),
up(d, a) AS (SELECT fscode, fscode FROM t UNION SELECT up.d, t.tbgrouping FROM up JOIN t ON t.fscode = up.a WHERE t.tbgrouping <> ''),
own AS (SELECT xid, fscode, sum(opening) AS amt, count(*) AS n FROM tb WHERE level = 1 GROUP BY ALL),
r AS (SELECT own.xid, up.a AS fscode, sum(amt) AS total, sum(n) AS n FROM own JOIN up ON up.d = own.fscode GROUP BY ALL),
sl AS ({STATEMENT_LINES_SQL})
SELECT sl.xid, sl.fscode, coalesce(r.total, 0)::DECIMAL(20,2) AS total, coalesce(r.n, 0) AS accounts
FROM sl LEFT JOIN r USING (xid, fscode)
"""

UNMAPPED_ACCOUNTS_SQL = f"""
WITH acc AS ({_acc_sql()}), m AS ({MAP_BY_ALIAS_SQL}), j AS ({_conformed_sql()}),
u AS (SELECT xid, account_code, min(account_name) AS account_name, sum(opening)::DECIMAL(20,2) AS opening
      FROM acc a WHERE level = 1 AND NOT EXISTS (SELECT 1 FROM m WHERE m.xid = a.xid AND m.account_code = a.account_code)
      GROUP BY ALL)
SELECT u.xid, u.account_code, u.account_name, u.opening,
  (SELECT count(*) FROM j WHERE j.xid = u.xid AND starts_with(j.account_code, u.account_code)) AS lines
FROM u
"""

MULTI_MAPPED_ACCOUNTS_SQL = f"""
SELECT xid, account_code, string_agg(DISTINCT fscode, ';' ORDER BY fscode) AS fscodes, count(*) AS rows
FROM ({TRIAL_BALANCE_SQL}) GROUP BY ALL HAVING count(DISTINCT fscode) >= 2
"""


def _balances_sql() -> str:
    from ledgerforge.operators.dimensions import DIMENSION_BALANCES_SQL
    return DIMENSION_BALANCES_SQL


MAP_DIMENSION_BALANCES_SQL = f"""
WITH b AS ({_balances_sql()}), tb AS ({TRIAL_BALANCE_SQL}),
p AS (SELECT xid, account_code, count(DISTINCT fscode) AS n, min(fscode) AS f,
        arg_min(yefx, fscode) AS y, arg_min(kmsx, fscode) AS k FROM tb GROUP BY ALL)
SELECT b.xid, b.account_code, b.item_code, b.item_name, b.opening,
  CASE WHEN p.n IS NULL THEN '' WHEN p.n = 1 THEN p.f END AS fscode,
  CASE WHEN p.n IS NULL THEN 0 WHEN p.n = 1 THEN p.y END AS yefx,
  CASE WHEN p.n IS NULL THEN '' WHEN p.n = 1 THEN p.k END AS kmsx,
  CASE WHEN p.n IS NULL THEN 'unmatched' WHEN p.n = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM b LEFT JOIN p USING (xid, account_code)
"""

STATEMENT_MOVEMENTS_SQL = f"""
WITH RECURSIVE tb AS (SELECT * FROM ({TRIAL_BALANCE_SQL}) WHERE level = 1 AND fscode <> ''),
fp AS ({_periods_sql()}), j AS ({_conformed_sql()}),
l AS (SELECT j.* FROM j JOIN fp USING (xid) WHERE j.date >= fp.begin_date AND j.date <= fp.end_date),
m AS (SELECT k.xid, k.fscode, sum(l.debit) AS d, sum(l.credit) AS c
      FROM (SELECT DISTINCT xid, fscode, account_code FROM tb) k
      JOIN l ON l.xid = k.xid AND starts_with(l.account_code, k.account_code) GROUP BY ALL),
t AS (SELECT fscode, tbgrouping FROM statement_templates WHERE pack = 'main'),
up(d, a) AS (SELECT fscode, fscode FROM t UNION SELECT up.d, t.tbgrouping FROM up JOIN t ON t.fscode = up.a WHERE t.tbgrouping <> ''),
o AS (SELECT xid, fscode, sum(opening) AS o, count(*) AS n FROM tb GROUP BY ALL),
own AS (SELECT o.xid, o.fscode, o.o, m.d, m.c, o.n FROM o LEFT JOIN m USING (xid, fscode)),
r AS (SELECT own.xid, up.a AS fscode, sum(own.o) AS o, sum(own.d) AS d, sum(own.c) AS c, sum(own.n) AS n
      FROM own JOIN up ON up.d = own.fscode GROUP BY ALL),
sl AS ({STATEMENT_LINES_SQL})
SELECT sl.xid, sl.fscode, coalesce(r.o, 0)::DECIMAL(20,2) AS opening, coalesce(r.d, 0)::DECIMAL(20,2) AS debit,
  coalesce(r.c, 0)::DECIMAL(20,2) AS credit,
  (coalesce(r.o, 0) + coalesce(r.d, 0) - coalesce(r.c, 0))::DECIMAL(20,2) AS closing, coalesce(r.n, 0) AS accounts
FROM sl LEFT JOIN r USING (xid, fscode)
"""

ACCOUNT_ACTIVITY_GAPS_SQL = f"""
SELECT xid, account_code, fscode, opening FROM ({TRIAL_BALANCE_WITH_MOVEMENTS_SQL})
WHERE opening <> 0 AND debit = 0 AND credit = 0
"""
