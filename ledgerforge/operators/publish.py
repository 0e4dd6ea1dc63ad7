"""Publishing converted uploads to audit projects: slices, appends and diffs.

An audit project (``projectid``) collects uploads of the same books over
time. Rows are compared by content fingerprint, not by id, because every
upload gets new ids.

"Not yet in the project" means "not held by any upload of the project with
a smaller id". That is computed in one pass: the smallest id holding each
(project, fingerprint) is found by a grouped ``min`` (combined map-side),
and a row is new exactly when its own upload is that smallest id. No upload
is paired with every earlier upload, and a fingerprint repeated many times
is reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import PART_ROWS
from ledgerforge.functions.sequence import number_within
from ledgerforge.functions.text import trim_ws

ROLE_CURRENT, ROLE_SUBSEQUENT, ROLE_PRIOR = 0, 1, -1

DIFF_KINDS = ["pz_new", "pz_old", "fz_new", "fz_old"]
REPORT_COLUMNS = ["pznewmore", "pzoldmore", "fznewmore", "fzoldmore"]


def _projects(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("projectid").isNotNull()).select(
        "xid", "projectid", "periodtype", "clientid", "periodbegindate", "periodenddate")


def _first_holder(rows: DataFrame, group: list[str], key: str = "fingerprint") -> DataFrame:
    """Rows whose upload is the smallest id holding their (group, key)."""
    first = rows.groupBy(*group, key).agg(F.min("xid").alias("_first"))
    return rows.join(first, [*group, key]).filter(F.col("xid") == F.col("_first")).drop("_first")


def new_to_project(rows: DataFrame, order: str, held: DataFrame | None = None) -> DataFrame:
    """Rows whose fingerprint their project does not hold and no row with a smaller ``order`` brings.

    ``held`` are the project's stored fingerprints (projectid, fingerprint).
    The rows are exchanged once, whole: a project's rows are dealt by
    fingerprint into parts of about ``PART_ROWS``, which is also how they are
    to be written, and within a part the stored rows come first.
    """
    parts = rows.groupBy("projectid").agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"))
    known = rows.withColumn("_held", F.lit(False))
    if held is not None:
        known = known.unionByName(held.select("projectid", "fingerprint", F.lit(True).alias("_held")), allowMissingColumns=True)
    dealt = known.join(F.broadcast(parts), "projectid").withColumn("_part", F.pmod(F.xxhash64("fingerprint"), F.col("_parts")))
    first = Window.partitionBy("projectid", "_part", "fingerprint").orderBy(F.col("_held").desc(), order)
    return (dealt.repartition("projectid", "_part").withColumn("_rank", F.rank().over(first))
            .filter((F.col("_rank") == 1) & ~F.col("_held")).select(rows.columns))


def slice_period(journal: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines inside each upload's publish period: begin exclusive (no bound
    when null), end inclusive; uploads without an end give nothing."""
    bounds = catalog.select("xid", "periodbegindate", "periodenddate")
    return journal.join(F.broadcast(bounds), "xid").filter(_in_period()).drop("periodbegindate", "periodenddate")


def _in_period() -> Column:
    begin, end = F.col("periodbegindate"), F.col("periodenddate")
    return F.coalesce((F.col("date") <= end) & (begin.isNull() | (F.col("date") > begin)), F.lit(False))


def latest_current_uploads(catalog: DataFrame) -> DataFrame:
    """The largest current-role upload id of each project, with its client."""
    return (_projects(catalog).filter(F.col("periodtype") == ROLE_CURRENT).groupBy("projectid")
            .agg(F.max(F.struct("xid", "clientid")).alias("_m"))
            .select("projectid", F.col("_m.xid").alias("xid"), F.col("_m.clientid").alias("clientid")))


def replace_project(sliced: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current-period rows that replace each project's journal: the latest
    current-role upload's in-period lines, stamped with project and client."""
    return sliced.join(latest_current_uploads(catalog), "xid")


def _lines_of_role(lines: DataFrame, catalog: DataFrame, role: int) -> DataFrame:
    """The lines of the uploads of one role, with their project, client and period end."""
    uploads = _projects(catalog).filter(F.col("periodtype") == role).select("xid", "projectid", "clientid", "periodenddate")
    return lines.join(F.broadcast(uploads), "xid")


def append_subsequent(journal_fp: DataFrame, catalog: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Subsequent-role lines dated after their upload's period end whose
    fingerprint neither a smaller upload of the project nor ``held`` has."""
    lines = _lines_of_role(journal_fp, catalog, ROLE_SUBSEQUENT).filter(F.col("date") > F.col("periodenddate"))
    return new_to_project(lines.drop("periodenddate"), "xid", held)


def append_prior(journal_fp: DataFrame, catalog: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Prior-role lines (any date) whose fingerprint neither a smaller upload of the project nor ``held`` has."""
    return new_to_project(_lines_of_role(journal_fp, catalog, ROLE_PRIOR).drop("periodenddate"), "xid", held)


def append_current(sliced_fp: DataFrame, catalog: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """In-period lines of current-role uploads whose fingerprint neither a smaller
    current-role upload of the project has in its period nor ``held``."""
    return new_to_project(_lines_of_role(sliced_fp, catalog, ROLE_CURRENT).drop("periodenddate"), "xid", held)


def append_links(links_fp: DataFrame, catalog: DataFrame) -> DataFrame:
    """Links whose fingerprint is new to the project, tagged with the upload's role.

    Prior and subsequent uploads compare with every earlier upload's links;
    current uploads only with earlier current-role links.
    """
    tagged = links_fp.join(_projects(catalog).select("xid", "projectid", "periodtype"), "xid")
    first_any = tagged.groupBy("projectid", "fingerprint").agg(F.min("xid").alias("_fa"))
    first_cur = (tagged.filter(F.col("periodtype") == ROLE_CURRENT).groupBy("projectid", "fingerprint")
                 .agg(F.min("xid").alias("_fc")))
    j = tagged.join(first_any, ["projectid", "fingerprint"]).join(first_cur, ["projectid", "fingerprint"], "left")
    new = F.when(F.col("periodtype") == ROLE_CURRENT, F.col("xid") == F.col("_fc")).otherwise(
        F.col("xid") == F.col("_fa"))
    return j.filter(new).select("xid", "projectid", "account_code", "item_code", "fingerprint",
                                F.col("periodtype").alias("data_type"))


def _earlier_only(rows: DataFrame, present: DataFrame, catalog: DataFrame, item: str) -> DataFrame:
    """For each current-role upload X of a project, the items of ``rows`` held by a
    smaller upload of the project whose fingerprint X does not hold.

    ``present`` are the rows of current-role uploads. A project's current-role
    uploads are numbered, and each fingerprint's holders put in that order: an
    upload lacks it if it lies between two of them or after the last.
    """
    own = Window.partitionBy("projectid")
    is_current = F.coalesce(F.col("periodtype") == ROLE_CURRENT, F.lit(False))
    numbered = _projects(catalog).select(
        "xid", "projectid", is_current.alias("_current"), F.count_if(is_current).over(own.orderBy("xid")).alias("_at"),
        F.count_if(is_current).over(own).alias("_count"))
    place = numbered.select("xid", "_at", "_count")
    key = ["projectid", "fingerprint"]
    first = rows.join(place, "xid").groupBy(*key, "_count").agg(F.min("_at").alias("_at"), F.max(item).alias("_item"))
    later = present.join(place, "xid").select(*key, "_count", "_at", F.lit(None).cast("string").alias("_item")).distinct()
    holders = first.unionByName(later).groupBy(*key, "_count", "_at").agg(F.max("_item").alias("_item"))
    in_order = Window.partitionBy(*key).orderBy("_at")
    # Holders before the first of ``rows`` have no item yet.
    gaps = holders.select("projectid", "_count", "_at", F.max("_item").over(in_order).alias(item),
                          F.lead("_at").over(in_order).alias("_next")).filter(F.col(item).isNotNull())
    start, end = F.col("_at") + 1, F.coalesce("_next", F.col("_count") + 1) - 1
    lacking = gaps.filter(start <= end).select("projectid", item, F.explode(F.sequence(start, end)).alias("_at"))
    return lacking.join(numbered.filter("_current").select("projectid", "_at", "xid"), ["projectid", "_at"]).select("xid", item)


def _line_differences(journal_fp: DataFrame, catalog: DataFrame) -> DataFrame:
    """``pz_new`` and ``pz_old`` of ``diff_ledgers``, each item once.

    A project's current-role uploads are numbered. The holders of each
    fingerprint are put in that order after one exchange: the first that has
    it in its period brings it, and those between two later holders, or after
    the last, lack it.
    """
    own = Window.partitionBy("projectid")
    uploads = _projects(catalog).filter(F.col("periodtype") == ROLE_CURRENT).select(
        "xid", "periodbegindate", "periodenddate", F.min("xid").over(own).alias("_project"),
        F.row_number().over(own.orderBy("xid")).alias("_at"), F.count("*").over(own).cast("int").alias("_count"))
    lines = journal_fp.join(F.broadcast(uploads), "xid").select("_project", "fingerprint", "_at", "_count", _in_period().alias("_in"))
    holders = lines.repartition("_project", "fingerprint").groupBy("_project", "fingerprint", "_at", "_count").agg(F.max("_in").alias("_in"))
    in_order = Window.partitionBy("_project", "fingerprint").orderBy("_at")
    held = holders.withColumn("_first", F.min(F.when(F.col("_in"), F.col("_at"))).over(in_order)).withColumn(
        "_next", F.coalesce(F.lead("_at").over(in_order), F.col("_count") + 1))
    brings = F.when(F.col("_first") == F.col("_at"), F.array("_at")).otherwise(F.array().cast("array<int>"))
    lacking = F.when(F.col("_next") > F.col("_at") + 1, F.sequence(F.col("_at") + 1, F.col("_next") - 1)).otherwise(F.array().cast("array<int>"))
    found = held.filter(F.col("_first").isNotNull()).select(
        "_project", F.col("_at").alias("_holder"), F.col("fingerprint").alias("item"), F.explode(F.concat(brings, lacking)).alias("_at"))
    kind = F.when(F.col("_at") == F.col("_holder"), "pz_new").otherwise("pz_old")
    return found.join(F.broadcast(uploads.select("_project", "_at", "xid")), ["_project", "_at"]).select("xid", kind.alias("kind"), "item")


def diff_ledgers(journal_fp: DataFrame, links_fp: DataFrame, catalog: DataFrame) -> DataFrame:
    """Differences between each current-role upload and its project before the append.

    ``pz_new``: in-period fingerprints no earlier current-role upload holds
    in its period. ``pz_old``: earlier in-period fingerprints absent from the
    whole upload. ``fz_new`` / ``fz_old``: account+item of links on one
    side only, against all earlier uploads' links.
    """
    proj = _projects(catalog)
    cur = proj.filter(F.col("periodtype") == ROLE_CURRENT).select("xid", "projectid")
    lk = (links_fp.join(proj.select("xid", "projectid"), "xid")
          .select("xid", "projectid", "fingerprint", F.concat("account_code", "item_code").alias("_i")))
    fz_new = (_first_holder(lk, ["projectid"]).join(cur, ["xid", "projectid"], "left_semi")
              .select("xid", F.lit("fz_new").alias("kind"), F.col("_i").alias("item")))
    fz_old = _earlier_only(lk, lk.join(cur, ["xid", "projectid"], "left_semi"), catalog, "_i").select(
        "xid", F.lit("fz_old").alias("kind"), F.col("_i").alias("item"))
    return _line_differences(journal_fp, catalog).unionByName(fz_new.unionByName(fz_old).distinct())


def diff_report(diff: DataFrame) -> DataFrame:
    """The four lists side by side: row ``rn`` holds the rn-th item of each
    kind in code-point order (null when that list is shorter)."""
    numbered = number_within(diff, ["xid", "kind"], [F.col("item").asc()], "rn")
    wide = numbered.groupBy("xid", "rn").pivot("kind", DIFF_KINDS).agg(F.first("item"))
    return wide.select("xid", F.col("rn").cast("bigint").alias("rn"),
                       *[F.col(k).alias(c) for k, c in zip(DIFF_KINDS, REPORT_COLUMNS)])


def reupload_changes(journal_fp: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines kept, added and removed by each re-upload against the previous
    upload of the same project, role and fiscal year (multiset comparison)."""
    own = Window.partitionBy("projectid", "periodtype", trim_ws("ztyear"))
    in_order = own.orderBy("xid")
    # Windows over the catalog only: one group is the uploads of one set of books.
    uploads = catalog.filter(F.col("projectid").isNotNull()).select(
        "xid", F.lag("xid").over(in_order).alias("previous_xid"), F.min("xid").over(own).alias("_books"),
        F.row_number().over(in_order).alias("_at"), F.count("*").over(own).alias("_count")).filter("_count > 1")
    # The holders of a fingerprint meet in one exchange, each beside the upload before it.
    lines = journal_fp.join(F.broadcast(uploads.select("xid", "_books", "_at")), "xid").select("_books", "fingerprint", "_at")
    counts = lines.repartition("_books", "fingerprint").groupBy("_books", "fingerprint", "_at").agg(F.count("*").alias("_c"))
    holders = Window.partitionBy("_books", "fingerprint").orderBy("_at")
    kept = F.when(F.lag("_at").over(holders) == F.col("_at") - 1, F.least("_c", F.lag("_c").over(holders)))
    totals = counts.withColumn("_k", kept).groupBy("_books", "_at").agg(F.sum("_c").alias("_n"), F.sum("_k").alias("_k"))
    by_upload = uploads.join(totals, ["_books", "_at"], "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("_n", "_k")})
    previous = by_upload.withColumn("_np", F.lag("_n").over(Window.partitionBy("_books").orderBy("_at")))
    return previous.filter(F.col("previous_xid").isNotNull()).select(
        "xid", "previous_xid", F.col("_k").alias("kept"), (F.col("_n") - F.col("_k")).alias("added"), (F.col("_np") - F.col("_k")).alias("removed"))


def version_journal_lines(journal_fp: DataFrame, catalog: DataFrame) -> DataFrame:
    """From which to which upload of a set of books each line existed.

    The uploads of one project, role and fiscal year are numbered by id. The
    uploads that hold a fingerprint fall into unbroken runs: within one, an
    upload's number and its place among the holders grow alike. All lines with
    a fingerprint meet in one exchange.
    """
    books = Window.partitionBy("projectid", "periodtype", trim_ws("ztyear"))
    uploads = catalog.filter(F.col("projectid").isNotNull()).join(journal_fp.select("xid").distinct(), "xid", "left_semi")
    uploads = uploads.select("xid", "projectid", F.min("xid").over(books).alias("_books"), F.row_number().over(books.orderBy("xid")).alias("_at"),
                             F.lead("xid").over(books.orderBy("xid")).alias("_next"))
    line = ["date", "account_code", "debit", "credit"]
    held = journal_fp.select("xid", "fingerprint", *line).join(F.broadcast(uploads), "xid").repartition("_books", "fingerprint")
    # Copies of a line within an upload share its place.
    place = F.dense_rank().over(Window.partitionBy("_books", "fingerprint").orderBy("_at"))
    # Lines with equal fingerprints are equal, so their fields do not divide a run.
    runs = held.withColumn("_run", F.col("_at") - place).groupBy("_books", "projectid", "fingerprint", "_run", *line).agg(
        F.min("xid").alias("first_xid"), F.max("xid").alias("last_xid"), F.max_by("_next", "_at").alias("gone_xid"))
    return runs.select("projectid", "fingerprint", "first_xid", "last_xid", "gone_xid", *line)


# --------------------------------------------------------------------------- SQL definitions

def _sqls():
    from ledgerforge.operators import catalog, dimensions, journal
    return catalog, dimensions, journal


def _base_sql() -> str:
    c, d, j = _sqls()
    return f"""
cat AS ({c.DEDUPE_UPLOADS_SQL}),
fpj AS (SELECT xid, fingerprint, date, account_code, debit, credit FROM ({j.FINGERPRINTED_LINES_SQL})),
sl AS (SELECT f.* FROM fpj f JOIN cat USING (xid)
       WHERE f.date IS NOT NULL AND cat.periodenddate IS NOT NULL AND f.date <= cat.periodenddate
         AND (cat.periodbegindate IS NULL OR f.date > cat.periodbegindate)),
lk AS ({d.FINGERPRINT_LINKS_SQL})"""


SLICE_PERIOD_LINES_SQL = f"WITH {_base_sql()} SELECT xid, date, account_code, debit, credit FROM sl"

REPLACE_PROJECT_LINES_SQL = f"""WITH {_base_sql()},
lt AS (SELECT projectid, max(xid) AS xid FROM cat WHERE projectid IS NOT NULL AND periodtype = 0 GROUP BY projectid)
SELECT lt.projectid, cat.clientid, sl.xid, sl.date, sl.account_code, sl.debit, sl.credit
FROM sl JOIN lt USING (xid) JOIN cat USING (xid)
"""

APPEND_SUBSEQUENT_SQL = f"""WITH {_base_sql()},
e AS (SELECT f.xid, cat.projectid, f.fingerprint FROM fpj f JOIN cat USING (xid)
      WHERE cat.periodtype = 1 AND cat.projectid IS NOT NULL AND f.date > cat.periodenddate)
SELECT a.xid, a.projectid, a.fingerprint FROM e a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.projectid = a.projectid AND b.xid < a.xid AND b.fingerprint = a.fingerprint)
"""

APPEND_PRIOR_SQL = f"""WITH {_base_sql()},
e AS (SELECT f.xid, cat.projectid, f.fingerprint FROM fpj f JOIN cat USING (xid)
      WHERE cat.periodtype = -1 AND cat.projectid IS NOT NULL)
SELECT a.xid, a.projectid, a.fingerprint FROM e a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.projectid = a.projectid AND b.xid < a.xid AND b.fingerprint = a.fingerprint)
"""

APPEND_CURRENT_SQL = f"""WITH {_base_sql()},
e AS (SELECT s.xid, cat.projectid, s.fingerprint, s.date, s.account_code FROM sl s JOIN cat USING (xid)
      WHERE cat.periodtype = 0 AND cat.projectid IS NOT NULL)
SELECT a.xid, a.projectid, a.fingerprint, a.date, a.account_code FROM e a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.projectid = a.projectid AND b.xid < a.xid AND b.fingerprint = a.fingerprint)
"""

APPEND_LINKS_SQL = f"""WITH {_base_sql()},
t AS (SELECT l.*, cat.projectid, cat.periodtype FROM lk l JOIN cat USING (xid) WHERE cat.projectid IS NOT NULL)
SELECT a.xid, a.projectid, a.account_code, a.item_code, a.fingerprint, a.periodtype AS data_type FROM t a
WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.projectid = a.projectid AND b.xid < a.xid AND b.fingerprint = a.fingerprint
                  AND (a.periodtype <> 0 OR b.periodtype = 0))
"""

DIFF_LEDGERS_SQL = f"""WITH {_base_sql()},
cur AS (SELECT xid, projectid FROM cat WHERE periodtype = 0 AND projectid IS NOT NULL),
s AS (SELECT sl.xid, cur.projectid, sl.fingerprint FROM sl JOIN cur USING (xid)),
l AS (SELECT lk.xid, cat.projectid, lk.fingerprint, lk.account_code || lk.item_code AS item
      FROM lk JOIN cat USING (xid) WHERE cat.projectid IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT x.xid, 'pz_new' AS kind, x.fingerprint AS item FROM s x
  WHERE NOT EXISTS (SELECT 1 FROM s y WHERE y.projectid = x.projectid AND y.xid < x.xid AND y.fingerprint = x.fingerprint)
  UNION ALL
  SELECT cur.xid, 'pz_old', y.fingerprint FROM cur JOIN s y ON y.projectid = cur.projectid AND y.xid < cur.xid
  WHERE NOT EXISTS (SELECT 1 FROM fpj f WHERE f.xid = cur.xid AND f.fingerprint = y.fingerprint)
  UNION ALL
  SELECT x.xid, 'fz_new', x.item FROM l x JOIN cur USING (xid)
  WHERE NOT EXISTS (SELECT 1 FROM l y WHERE y.projectid = x.projectid AND y.xid < x.xid AND y.fingerprint = x.fingerprint)
  UNION ALL
  SELECT cur.xid, 'fz_old', y.item FROM cur JOIN l y ON y.projectid = cur.projectid AND y.xid < cur.xid
  WHERE NOT EXISTS (SELECT 1 FROM l x WHERE x.xid = cur.xid AND x.fingerprint = y.fingerprint))
"""

DIFF_REPORT_SQL = f"""
WITH d AS ({DIFF_LEDGERS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY xid, kind ORDER BY item) AS rn FROM d)
SELECT xid, rn, max(item) FILTER (WHERE kind = 'pz_new') AS pznewmore, max(item) FILTER (WHERE kind = 'pz_old') AS pzoldmore,
  max(item) FILTER (WHERE kind = 'fz_new') AS fznewmore, max(item) FILTER (WHERE kind = 'fz_old') AS fzoldmore
FROM n GROUP BY xid, rn
"""

REUPLOAD_CHANGES_SQL = f"""WITH {_base_sql()},
b AS (SELECT xid, lag(xid) OVER (PARTITION BY projectid, periodtype,
        regexp_replace(ztyear, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') ORDER BY xid) AS previous_xid
      FROM cat WHERE projectid IS NOT NULL),
p AS (SELECT * FROM b WHERE previous_xid IS NOT NULL),
c AS (SELECT xid, fingerprint, count(*) AS n FROM fpj GROUP BY ALL),
t AS (SELECT xid, count(*) AS n FROM fpj GROUP BY xid),
k AS (SELECT p.xid, p.previous_xid, sum(least(cx.n, cy.n)) AS kept FROM p
      JOIN c cx ON cx.xid = p.xid JOIN c cy ON cy.xid = p.previous_xid AND cy.fingerprint = cx.fingerprint GROUP BY ALL)
SELECT p.xid, p.previous_xid, coalesce(k.kept, 0) AS kept, coalesce(tx.n, 0) - coalesce(k.kept, 0) AS added,
  coalesce(ty.n, 0) - coalesce(k.kept, 0) AS removed
FROM p LEFT JOIN k USING (xid, previous_xid) LEFT JOIN t tx ON tx.xid = p.xid LEFT JOIN t ty ON ty.xid = p.previous_xid
"""

VERSION_JOURNAL_LINES_SQL = f"""WITH {_base_sql()},
b AS (SELECT xid, projectid, dense_rank() OVER (ORDER BY projectid, periodtype, regexp_replace(ztyear, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS books
      FROM cat WHERE projectid IS NOT NULL AND xid IN (SELECT xid FROM fpj)),
h AS (SELECT DISTINCT books, projectid, xid, fingerprint, date, account_code, debit, credit FROM fpj JOIN b USING (xid)),
-- A run begins where the upload before lacks the line, and ends before the next that lacks it.
s AS (SELECT * FROM h WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.books = h.books AND p.fingerprint = h.fingerprint
        AND p.xid = (SELECT max(b.xid) FROM b WHERE b.books = h.books AND b.xid < h.xid))),
g AS (SELECT s.*, (SELECT min(b.xid) FROM b WHERE b.books = s.books AND b.xid > s.xid
        AND NOT EXISTS (SELECT 1 FROM h x WHERE x.xid = b.xid AND x.fingerprint = s.fingerprint)) AS gone_xid FROM s)
SELECT projectid, fingerprint, xid AS first_xid,
  (SELECT max(b.xid) FROM b WHERE b.books = g.books AND (g.gone_xid IS NULL OR b.xid < g.gone_xid)) AS last_xid, gone_xid,
  date, account_code, debit, credit FROM g
"""
