"""Chart of accounts: canonical accounts, parents, closing classes and dimension use.

A chart is a tree: the parent of an account at level L is the one account
at level L-1 whose code is a proper prefix of its code. Prefix matches are
equi-joins on the exploded prefixes of the child code (see
``ledgerforge.functions.hierarchy``), never nested loops, and ancestors are
found by a breadth-first closure whose depth follows the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.hierarchy import closure, proper_prefixes
from ledgerforge.functions.numeric import half_even_int, money_or_zero
from ledgerforge.functions.text import rtrim_spaces, trim_ws

# Closing-class rules for level-1 account names, in rule order 1 to 12:
# (name prefix, class). Class 1 is income or expense, class 2 a profit
# account; a name matching no rule is class 0. The highest-order matching
# rule wins.
CLOSING_CLASS_RULES: list[tuple[str, int]] = [
    ("主营业务", 1), ("其他业务", 1), ("税金及附加", 1), ("营业税金", 1), ("销售费用", 1),
    ("管理费用", 1), ("财务费用", 1), ("投资收益", 1), ("营业外", 1), ("所得税", 1),
    ("本年利润", 2), ("利润分配", 2),
]

# Name of the prior-year adjustment account, the root of ``account_subtree``.
PRIOR_YEAR_ADJUSTMENT = "以前年度损益调整"


def build_accounts(km: DataFrame, kmye: DataFrame) -> DataFrame:
    """Canonical accounts: each account left-joined to its balance rows.

    Codes match with trailing spaces ignored; the output code is trimmed of
    white space. Amounts round half away from zero to 2 places, quantity
    half to even to an integer, missing values 0. ``is_leaf`` is 1 whenever
    the raw mark is present (0 included), as the source systems record it.
    """
    a = km.select("xid", "kmdm", "kmmc", "kmjb", "ismx", rtrim_spaces("kmdm").alias("_k"))
    b = kmye.select(F.col("xid").alias("_bx"), rtrim_spaces("kmdm").alias("_bk"),
                    "ncye", "jfje1", "dfje1", "ncsl")
    j = a.join(b, (a["xid"] == b["_bx"]) & (a["_k"] == b["_bk"]), "left")
    return j.select(
        "xid",
        trim_ws("kmdm").alias("account_code"),
        F.col("kmmc").alias("account_name"),
        F.col("kmjb").alias("level"),
        F.when(F.col("ismx").isNotNull(), 1).otherwise(0).alias("is_leaf"),
        money_or_zero(F.col("ncye")).alias("opening"),
        money_or_zero(F.col("jfje1")).alias("debit"),
        money_or_zero(F.col("dfje1")).alias("credit"),
        F.coalesce(half_even_int(F.col("ncsl")), F.lit(0)).alias("opening_qty"))


def resolve_parents(accounts: DataFrame) -> DataFrame:
    """Parent of each distinct (xid, account_code, level) with level >= 1.

    Level 1 is ``root``. Above it, the candidates are the distinct codes one
    level up that are a proper prefix of the code: exactly one gives
    ``ok`` with that parent, none ``no_parent``, more ``several_parents``.
    """
    nodes = accounts.filter(F.col("level") >= 1).select("xid", "account_code", "level").distinct()
    probes = nodes.filter(F.col("level") > 1).select(
        "xid", "account_code", "level",
        F.explode(proper_prefixes(F.col("account_code"))).alias("_prefix"))
    cand = nodes.select(F.col("xid").alias("_cx"), F.col("account_code").alias("_cc"),
                        F.col("level").alias("_cl"))
    matched = probes.join(cand, (probes["xid"] == cand["_cx"]) & (probes["_prefix"] == cand["_cc"])
                          & (cand["_cl"] == probes["level"] - 1))
    per_child = matched.groupBy("xid", "account_code", "level").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_cc").alias("_p"))
    j = nodes.join(per_child, ["xid", "account_code", "level"], "left")
    status = (F.when(F.col("level") == 1, "root").when(F.col("_n") == 1, "ok")
              .when(F.col("_n") > 1, "several_parents").otherwise("no_parent"))
    return j.select("xid", "account_code", "level",
                    F.when(status == "ok", F.col("_p")).alias("parent_code"), status.alias("status"))


def closing_class(name: Column, rules: Sequence[tuple[str, int]] = CLOSING_CLASS_RULES) -> Column:
    """Class of the highest-order rule whose prefix starts ``name``; 0 if none."""
    expr = None
    for prefix, cls in reversed(list(rules)):
        cond = name.startswith(prefix)
        expr = F.when(cond, F.lit(cls)) if expr is None else expr.when(cond, F.lit(cls))
    return F.coalesce(expr.otherwise(F.lit(0)), F.lit(0)) if expr is not None else F.lit(0)


def classify_accounts(accounts: DataFrame,
                      rules: Sequence[tuple[str, int]] = CLOSING_CLASS_RULES) -> DataFrame:
    """Closing class (``syjz``) of each distinct level-1 (xid, code, name)."""
    l1 = accounts.filter(F.col("level") == 1).select("xid", "account_code", "account_name").distinct()
    return l1.withColumn("syjz", closing_class(F.col("account_name"), rules).cast("int"))


def _node_closure(parents: DataFrame) -> DataFrame:
    """Closure over (code, level) nodes along ``ok`` parent links.

    Returns xid, descendant code/level, ancestor code/level and distance.
    """
    edges = parents.filter(F.col("status") == "ok").select(
        "xid", F.struct(F.col("account_code").alias("code"), F.col("level").alias("level")).alias("child"),
        F.struct(F.col("parent_code").alias("code"), (F.col("level") - 1).alias("level")).alias("parent"))
    c = closure(edges, ["xid"], "child", "parent")
    return c.select("xid", F.col("descendant.code").alias("desc_code"),
                    F.col("descendant.level").alias("desc_level"),
                    F.col("ancestor.code").alias("anc_code"), F.col("ancestor.level").alias("anc_level"),
                    "distance")


def inherit_classes(parents: DataFrame, classes: DataFrame) -> DataFrame:
    """Closing class of every (xid, account_code, level) taken from its level-1 root.

    Level-1 accounts keep their own class (the highest of their names).
    Deeper accounts follow ``ok`` parent links to a level-1 root; a broken
    chain gives 0.
    """
    root_class = classes.groupBy("xid", "account_code").agg(F.max("syjz").alias("_cls"))
    anc = _node_closure(parents).filter(F.col("anc_level") == 1).select(
        "xid", F.col("desc_code").alias("account_code"), F.col("desc_level").alias("level"),
        F.col("anc_code").alias("_root"))
    nodes = parents.select("xid", "account_code", "level")
    j = nodes.join(anc, ["xid", "account_code", "level"], "left")
    j = j.withColumn("_root", F.when(F.col("level") == 1, F.col("account_code")).otherwise(F.col("_root")))
    rc = root_class.select(F.col("xid").alias("_rx"), F.col("account_code").alias("_rc"), "_cls")
    j = j.join(rc, (j["xid"] == rc["_rx"]) & (j["_root"] == rc["_rc"]), "left")
    return j.select("xid", "account_code", "level", F.coalesce(F.col("_cls"), F.lit(0)).cast("int").alias("syjz"))


def account_closure(parents: DataFrame) -> DataFrame:
    """All (ancestor, descendant) code pairs along ``ok`` links with the shortest distance."""
    c = _node_closure(parents)
    return (c.groupBy("xid", F.col("anc_code").alias("ancestor_code"),
                      F.col("desc_code").alias("descendant_code"))
            .agg(F.min("distance").cast("int").alias("distance")))


def account_subtree(accounts: DataFrame, parents: DataFrame,
                    root_name: str = PRIOR_YEAR_ADJUSTMENT) -> DataFrame:
    """Accounts named ``root_name`` (trimmed) and all their descendants.

    ``depth`` is 0 for a root and the link count below it otherwise.
    """
    roots = (accounts.filter(trim_ws("account_name") == root_name)
             .select("xid", F.col("account_code").alias("root_code")).distinct())
    self_rows = roots.select("xid", F.col("root_code").alias("account_code"), "root_code",
                             F.lit(0).alias("depth"))
    pairs = account_closure(parents)
    below = pairs.join(roots, (pairs["xid"] == roots["xid"]) & (pairs["ancestor_code"] == roots["root_code"]),
                       "inner").select(pairs["xid"], F.col("descendant_code").alias("account_code"),
                                       "root_code", F.col("distance").alias("depth"))
    return (self_rows.unionByName(below).groupBy("xid", "account_code", "root_code")
            .agg(F.min("depth").cast("int").alias("depth")))


def account_dimension_types(accounts: DataFrame, xmye: DataFrame, xm: DataFrame,
                            itemclass: DataFrame) -> DataFrame:
    """Dimension classes used by each account's item balances.

    A class counts for an account when one of its item balance rows names a
    known item whose code begins with the class's type prefix. ``types`` is
    the sorted distinct prefixes joined by ``;`` and ``type_count`` their
    number ('' and 0 when none).
    """
    known = xm.select("xid", trim_ws("xmdm").alias("item")).distinct()
    used = (xmye.select("xid", trim_ws("kmdm").alias("account_code"), trim_ws("xmdm").alias("item"))
            .join(known, ["xid", "item"], "left_semi").distinct())
    n = F.length(F.col("item"))
    probes = used.select("xid", "account_code", F.explode(
        F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(F.col("item"), 1, i))).alias("type_code"))
    classes = itemclass.select("xid", trim_ws("fitemid").alias("type_code")).distinct()
    hits = probes.join(classes, ["xid", "type_code"]).select("xid", "account_code", "type_code").distinct()
    per_acc = hits.groupBy("xid", "account_code").agg(F.sort_array(F.collect_set("type_code")).alias("_t"))
    base = accounts.select("xid", "account_code").distinct()
    j = base.join(per_acc, ["xid", "account_code"], "left")
    return j.select("xid", "account_code",
                    F.coalesce(F.array_join("_t", ";"), F.lit("")).alias("types"),
                    F.coalesce(F.size("_t"), F.lit(0)).cast("int").alias("type_count"))


def finish_accounts(accounts: DataFrame, parents: DataFrame, classes: DataFrame, types: DataFrame) -> DataFrame:
    """Accounts with parent, inherited closing class and dimension types.

    ``parents`` is ``resolve_parents``, ``classes`` is ``inherit_classes`` and
    ``types`` is ``account_dimension_types``. An account without a valid level
    has no parent and class 0.
    """
    nodes = parents.select("xid", "account_code", "level", "parent_code").join(classes, ["xid", "account_code", "level"])
    j = accounts.join(nodes, ["xid", "account_code", "level"], "left").join(types, ["xid", "account_code"], "left")
    return j.select("xid", "account_code", "account_name", "level", "is_leaf", "parent_code",
                    F.coalesce("syjz", F.lit(0)).alias("syjz"), F.coalesce("types", F.lit("")).alias("types"),
                    F.coalesce("type_count", F.lit(0)).alias("type_count"), "opening", "debit", "credit", "opening_qty")


# --------------------------------------------------------------------------- SQL definitions

_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

BUILD_ACCOUNTS_SQL = f"""
SELECT a.xid, {_TRIM.format(c='a.kmdm')} AS account_code, a.kmmc AS account_name, a.kmjb AS level,
  CASE WHEN a.ismx IS NOT NULL THEN 1 ELSE 0 END AS is_leaf,
  coalesce(round(b.ncye, 2), 0)::DECIMAL(20,2) AS opening,
  coalesce(round(b.jfje1, 2), 0)::DECIMAL(20,2) AS debit,
  coalesce(round(b.dfje1, 2), 0)::DECIMAL(20,2) AS credit,
  coalesce(CAST(round_even(b.ncsl, 0) AS INTEGER), 0) AS opening_qty
FROM km a LEFT JOIN kmye b ON a.xid = b.xid AND rtrim(a.kmdm, ' ') = rtrim(b.kmdm, ' ')
"""

RESOLVE_PARENTS_SQL = f"""
WITH acc AS ({BUILD_ACCOUNTS_SQL}),
n AS (SELECT DISTINCT xid, account_code, level FROM acc WHERE level >= 1),
c AS (SELECT n.xid, n.account_code, n.level, count(DISTINCT p.account_code) AS k, min(p.account_code) AS p
      FROM n JOIN n p ON p.xid = n.xid AND p.level = n.level - 1
       AND length(p.account_code) < length(n.account_code) AND starts_with(n.account_code, p.account_code)
      GROUP BY ALL)
SELECT n.xid, n.account_code, n.level,
  CASE WHEN n.level > 1 AND c.k = 1 THEN c.p END AS parent_code,
  CASE WHEN n.level = 1 THEN 'root' WHEN c.k = 1 THEN 'ok' WHEN c.k > 1 THEN 'several_parents'
       ELSE 'no_parent' END AS status
FROM n LEFT JOIN c USING (xid, account_code, level)
"""

_CLASS_CASE = "CASE " + " ".join(
    f"WHEN starts_with(account_name, '{p}') THEN {c}" for p, c in reversed(CLOSING_CLASS_RULES)) + " ELSE 0 END"

CLASSIFY_ACCOUNTS_SQL = f"""
WITH acc AS ({BUILD_ACCOUNTS_SQL})
SELECT DISTINCT xid, account_code, account_name, coalesce({_CLASS_CASE}, 0) AS syjz FROM acc WHERE level = 1
"""

_NODE_CLOSURE_SQL = f"""
WITH RECURSIVE rp AS ({RESOLVE_PARENTS_SQL}),
e AS (SELECT xid, account_code AS c, level AS cl, parent_code AS p, level - 1 AS pl FROM rp WHERE status = 'ok'),
cl(xid, dc, dl, ac, al, d) AS (
  SELECT xid, c, cl, p, pl, 1 FROM e
  UNION ALL
  SELECT cl.xid, cl.dc, cl.dl, e.p, e.pl, cl.d + 1 FROM cl JOIN e ON e.xid = cl.xid AND e.c = cl.ac AND e.cl = cl.al)
"""

INHERIT_CLASSES_SQL = _NODE_CLOSURE_SQL + f""",
cls AS (SELECT xid, account_code, max(syjz) AS s FROM ({CLASSIFY_ACCOUNTS_SQL}) GROUP BY ALL),
rt AS (SELECT xid, dc, dl, ac FROM cl WHERE al = 1)
SELECT rp.xid, rp.account_code, rp.level,
  coalesce(CASE WHEN rp.level = 1 THEN c1.s ELSE c2.s END, 0) AS syjz
FROM rp LEFT JOIN rt ON rt.xid = rp.xid AND rt.dc = rp.account_code AND rt.dl = rp.level
LEFT JOIN cls c1 ON c1.xid = rp.xid AND c1.account_code = rp.account_code
LEFT JOIN cls c2 ON c2.xid = rp.xid AND c2.account_code = rt.ac
"""

ACCOUNT_CLOSURE_SQL = _NODE_CLOSURE_SQL + """
SELECT xid, ac AS ancestor_code, dc AS descendant_code, min(d) AS distance FROM cl GROUP BY ALL
"""

ACCOUNT_SUBTREE_SQL = _NODE_CLOSURE_SQL + f""",
acc AS ({BUILD_ACCOUNTS_SQL}),
roots AS (SELECT DISTINCT xid, account_code AS r FROM acc WHERE {_TRIM.format(c='account_name')} = '{PRIOR_YEAR_ADJUSTMENT}'),
u AS (SELECT xid, r AS account_code, r AS root_code, 0 AS depth FROM roots
      UNION ALL SELECT cl.xid, cl.dc, cl.ac, cl.d FROM cl JOIN roots ON roots.xid = cl.xid AND roots.r = cl.ac)
SELECT xid, account_code, root_code, min(depth) AS depth FROM u GROUP BY ALL
"""

ACCOUNT_DIMENSION_TYPES_SQL = f"""
WITH acc AS (SELECT DISTINCT xid, account_code FROM ({BUILD_ACCOUNTS_SQL})),
known AS (SELECT DISTINCT xid, {_TRIM.format(c='xmdm')} AS item FROM xm),
used AS (SELECT DISTINCT y.xid, {_TRIM.format(c='y.kmdm')} AS account_code, {_TRIM.format(c='y.xmdm')} AS item
         FROM xmye y JOIN known k ON k.xid = y.xid AND k.item = {_TRIM.format(c='y.xmdm')}),
cls AS (SELECT DISTINCT xid, {_TRIM.format(c='fitemid')} AS t FROM t_itemclass),
hits AS (SELECT DISTINCT used.xid, account_code, t FROM used JOIN cls ON cls.xid = used.xid AND starts_with(item, t)),
agg AS (SELECT xid, account_code, string_agg(t, ';' ORDER BY t) AS types, count(*) AS n FROM hits GROUP BY ALL)
SELECT acc.xid, acc.account_code, coalesce(agg.types, '') AS types, coalesce(agg.n, 0)::INTEGER AS type_count
FROM acc LEFT JOIN agg USING (xid, account_code)
"""
