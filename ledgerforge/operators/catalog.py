"""Upload catalog: de-duplication, periods, ledger names, queue state and outcomes.

The catalog (``uploads``) holds one or more rows per upload id (``xid``);
``upload_log`` records what happened to each conversion. These operators
answer which uploads wait, which are done, and how the catalog changes
after a run. All of them are aggregations and semi/anti joins keyed by
``xid``; none orders a whole table through one task except where the
order is the result (the pending queue).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.text import ascii_alnum, integer_text, rtrim_spaces, trim_ws

UPLOAD_COLUMNS = [
    "xid", "customid", "customname", "filename", "ztid", "ztname", "ztyear", "beginmonth",
    "endmonth", "pzbegindate", "pzenddate", "mounttype", "mounttime", "currency", "filesize",
    "uploaduser", "uploadtime", "unpackagedate", "datastatus", "periodtype", "periodbegindate",
    "periodenddate", "projectid", "clientid"]

DESCRIPTOR_COLUMNS = UPLOAD_COLUMNS[:12]

# Outcomes in the local log that take an upload out of the queue.
SETTLED_OUTCOMES = ["loaded", "failed", "duplicate"]

# Status codes written to the catalog.
STATUS_PUBLISHED = 999
STATUS_FAILED = 2
STATUS_FAILED_DEFERRED = 998

# Phrase of a login failure in a conversion error message ("login failed").
LOGIN_FAILURE_PHRASE = "登录失"


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


# --------------------------------------------------------------------------- dedupe

def dedupe_uploads(uploads: DataFrame) -> DataFrame:
    """One catalog row per ``xid``.

    Keeps the row with the latest ``unpackagedate`` (null earliest), then the
    greatest ``datastatus``, then the earliest ``uploadtime``; remaining ties
    are broken by the whole row so the choice is deterministic. A grouped
    ``max`` over a struct is a partial aggregation, so an id with many
    copies is reduced map-side instead of landing in one task.
    """
    cols = [c for c in UPLOAD_COLUMNS if c in uploads.columns]
    rank = F.struct(
        F.col("unpackagedate").alias("k1"),
        F.col("datastatus").alias("k2"),
        (F.lit(0) - _micros(F.col("uploadtime"))).alias("k3"),
        F.struct(*cols).alias("row"))
    return (uploads.groupBy("xid").agg(F.max(rank).alias("best"))
            .select(*[F.col(f"best.row.{c}").alias(c) for c in cols]))


DEDUPE_UPLOADS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT u.*, row_number() OVER (
    PARTITION BY xid
    ORDER BY unpackagedate DESC NULLS LAST, datastatus DESC NULLS LAST, uploadtime ASC) AS rn
  FROM uploads u) WHERE rn = 1
"""


# --------------------------------------------------------------------------- periods

def fiscal_periods(catalog: DataFrame) -> DataFrame:
    """Fiscal year and period begin/end dates of each upload.

    ``catalog`` is the de-duplicated catalog. The year is the integer value
    of the trimmed ``ztyear``; begin and end combine it with ``M/d`` text
    whose padding spaces are removed. Text that is not a real date gives
    null, and ``valid`` says whether all three parts exist.
    """
    year = integer_text("ztyear")

    def day(col: str) -> Column:
        return F.try_to_date(
            F.concat(year.cast("string"), F.lit("/"), F.regexp_replace(F.col(col), " ", "")),
            "yyyy/M/d")

    out = catalog.select("xid", year.alias("fiscal_year"), day("pzbegindate").alias("begin_date"),
                         day("pzenddate").alias("end_date"))
    return out.withColumn("valid", F.col("fiscal_year").isNotNull() & F.col("begin_date").isNotNull()
                          & F.col("end_date").isNotNull())


_DUCK_INT_TEXT = ("CASE WHEN regexp_matches(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'),"
                  " '^[+-]?[0-9]{{1,9}}$') THEN CAST(regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS INTEGER) END")

FISCAL_PERIODS_SQL = f"""
WITH d AS ({DEDUPE_UPLOADS_SQL}),
y AS (SELECT xid, {_DUCK_INT_TEXT.format(c='ztyear')} AS fiscal_year, pzbegindate, pzenddate FROM d)
SELECT xid, fiscal_year,
  CAST(try_strptime(CAST(fiscal_year AS VARCHAR) || '/' || replace(pzbegindate, ' ', ''), '%Y/%m/%d') AS DATE) AS begin_date,
  CAST(try_strptime(CAST(fiscal_year AS VARCHAR) || '/' || replace(pzenddate, ' ', ''), '%Y/%m/%d') AS DATE) AS end_date
FROM y
"""
FISCAL_PERIODS_SQL = f"""
SELECT *, (fiscal_year IS NOT NULL AND begin_date IS NOT NULL AND end_date IS NOT NULL) AS valid
FROM ({FISCAL_PERIODS_SQL})
"""


# --------------------------------------------------------------------------- ledger ids

def assign_ledger_ids(catalog: DataFrame, max_length: int = 50) -> DataFrame:
    """Ledger name of each upload built from its descriptor.

    id, client id without ``-``, year, begin and end text are concatenated
    (null parts empty) and reduced to ASCII letters and digits. A name
    longer than ``max_length`` is cut to ``max_length - 1`` characters.
    """
    raw = F.concat(F.col("xid").cast("string"),
                   F.coalesce(F.replace(F.col("customid"), F.lit("-"), F.lit("")), F.lit("")),
                   F.coalesce(F.col("ztyear"), F.lit("")),
                   F.coalesce(F.col("pzbegindate"), F.lit("")),
                   F.coalesce(F.col("pzenddate"), F.lit("")))
    name = ascii_alnum(raw)
    return catalog.select(
        "xid",
        F.when(F.length(name) > max_length, F.substring(name, 1, max_length - 1))
        .otherwise(name).alias("ledger_id"))


ASSIGN_LEDGER_IDS_SQL = f"""
WITH d AS ({DEDUPE_UPLOADS_SQL}),
n AS (SELECT xid, regexp_replace(CAST(xid AS VARCHAR) || coalesce(replace(customid, '-', ''), '')
        || coalesce(ztyear, '') || coalesce(pzbegindate, '') || coalesce(pzenddate, ''),
        '[^A-Za-z0-9]', '', 'g') AS name FROM d)
SELECT xid, CASE WHEN length(name) > 50 THEN substring(name, 1, 49) ELSE name END AS ledger_id FROM n
"""


# --------------------------------------------------------------------------- queue

def _max_loaded_xid(log: DataFrame) -> Column:
    return log.filter(F.col("outcome") == "loaded").select(F.max("xid")).scalar()


def client_key(column: str) -> Column:
    """A client id as it is compared: without case and trailing spaces."""
    return rtrim_spaces(F.lower(column))


def pending_uploads(catalog: DataFrame, log: DataFrame, as_of: dt.date, lookback: int,
                    clients: DataFrame | None = None, where: Column | None = None) -> DataFrame:
    """Uploads waiting for conversion, in ascending ``xid`` order.

    An upload is pending when the log has no loaded, failed or duplicate
    row for it, its client is known (it stands in ``clients`` as
    ``nmclientid``, or any non-null client without such a list), its fiscal year is less than five years before
    ``as_of``, and its id is above the highest loaded id minus ``lookback``
    (no bound while nothing is loaded). ``where`` adds a caller predicate.
    """
    settled = log.filter(F.col("outcome").isin(SETTLED_OUTCOMES)).select("xid")
    out = catalog.join(settled, "xid", "left_anti").filter(F.col("customid").isNotNull())
    if clients is not None:
        known = clients.select(client_key("nmclientid").alias("_known"))
        out = out.join(known, client_key("customid") == F.col("_known"), "left_semi")
    year = integer_text("ztyear")
    out = out.filter(year.isNotNull() & ((F.lit(as_of.year) - year) < 5))
    top = _max_loaded_xid(log)
    out = out.filter(top.isNull() | (F.col("xid") > top - F.lit(lookback)))
    if where is not None:
        out = out.filter(where)
    return out.select("xid", "customid", "ztyear", "pzbegindate", "pzenddate", "mounttype").orderBy("xid")


PENDING_UPLOADS_SQL = f"""
WITH d AS ({DEDUPE_UPLOADS_SQL}),
m AS (SELECT max(xid) AS top FROM upload_log WHERE outcome = 'loaded')
SELECT xid, customid, ztyear, pzbegindate, pzenddate, mounttype FROM d, m
WHERE xid NOT IN (SELECT xid FROM upload_log WHERE outcome IN ('loaded', 'failed', 'duplicate'))
  AND customid IS NOT NULL
  AND {_DUCK_INT_TEXT.format(c='ztyear')} IS NOT NULL
  AND 2025 - {_DUCK_INT_TEXT.format(c='ztyear')} < 5
  AND (m.top IS NULL OR xid > m.top - 200)
ORDER BY xid
"""


QUEUE_KNOWN_UPLOADS_SQL = f"""
SELECT * FROM ({PENDING_UPLOADS_SQL})
WHERE lower(rtrim(customid, ' ')) IN (SELECT lower(rtrim(nmclientid, ' ')) FROM known_companies)
"""


def upload_status(uploads: DataFrame, log: DataFrame) -> DataFrame:
    """State of every catalogued upload; the first matching state wins.

    ``ready`` when loaded; ``duplicate`` with the smallest non-blank group;
    ``failed`` with the latest non-blank message; ``reload`` when a higher
    id is loaded; otherwise ``queued`` with the count of newer ids
    (highest catalogued id minus this one).
    """
    group = trim_ws("xgroup")
    msg_ok = (F.col("outcome") == "failed") & (trim_ws("errmsg") != "")
    per_xid = log.groupBy("xid").agg(
        F.max(F.col("outcome") == "loaded").alias("is_loaded"),
        F.min(F.when((F.col("outcome") == "duplicate") & (group != ""), group)).alias("dup_group"),
        F.min(F.when(msg_ok, F.struct((F.lit(0) - _micros(F.col("logged_at"))).alias("t"),
                                      F.col("errmsg").alias("m")))).alias("fail"))
    top_loaded = _max_loaded_xid(log)
    top_catalog = uploads.select(F.max("xid")).scalar()
    ids = uploads.select("xid").distinct()
    j = ids.join(per_xid, "xid", "left")
    state = (F.when(F.coalesce(F.col("is_loaded"), F.lit(False)), F.lit("ready"))
             .when(F.col("dup_group").isNotNull(), F.lit("duplicate"))
             .when(F.col("fail").isNotNull(), F.lit("failed"))
             .when(F.col("xid") < top_loaded, F.lit("reload"))
             .otherwise(F.lit("queued")))
    return j.select(
        "xid", state.alias("state"),
        F.when(state == "duplicate", F.col("dup_group"))
        .when(state == "failed", F.col("fail.m")).alias("detail"),
        F.when(state == "queued", top_catalog - F.col("xid")).alias("newer_ids"))


_DUCK_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"

UPLOAD_STATUS_SQL = f"""
WITH ids AS (SELECT DISTINCT xid FROM uploads),
lg AS (SELECT *, {_DUCK_TRIM.format(c='xgroup')} AS g, {_DUCK_TRIM.format(c='errmsg')} AS e FROM upload_log),
loaded AS (SELECT DISTINCT xid FROM lg WHERE outcome = 'loaded'),
dup AS (SELECT xid, min(g) AS g FROM lg WHERE outcome = 'duplicate' AND g <> '' GROUP BY xid),
fl AS (SELECT xid, errmsg, row_number() OVER (PARTITION BY xid ORDER BY logged_at DESC, errmsg ASC) AS rn
       FROM lg WHERE outcome = 'failed' AND e <> ''),
tl AS (SELECT max(xid) AS t FROM lg WHERE outcome = 'loaded'),
tc AS (SELECT max(xid) AS t FROM uploads),
s AS (
SELECT ids.xid,
  CASE WHEN loaded.xid IS NOT NULL THEN 'ready' WHEN dup.xid IS NOT NULL THEN 'duplicate'
       WHEN fl.xid IS NOT NULL THEN 'failed' WHEN ids.xid < tl.t THEN 'reload' ELSE 'queued' END AS state,
  dup.g AS dg, fl.errmsg AS fm, tc.t - ids.xid AS nw
FROM ids LEFT JOIN loaded USING (xid) LEFT JOIN dup USING (xid)
  LEFT JOIN (SELECT * FROM fl WHERE rn = 1) fl USING (xid), tl, tc)
SELECT xid, state, CASE state WHEN 'duplicate' THEN dg WHEN 'failed' THEN fm END AS detail,
  CASE WHEN state = 'queued' THEN nw END AS newer_ids FROM s
"""


# --------------------------------------------------------------------------- reconcile

def stored_ledgers(*tables: DataFrame) -> DataFrame:
    """Distinct ids that have rows in any of the given stored tables."""
    ids = None
    for t in tables:
        part = t.select("xid")
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def reconcile_catalog(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare the loaded catalog with stored ledgers.

    ``skip`` when an id is both catalogued as loaded and stored,
    ``uncatalog`` when only catalogued (its catalog row goes), ``convert``
    when only stored (it is converted again).
    """
    cat = log.filter(F.col("outcome") == "loaded").select("xid").distinct().withColumn("c", F.lit(True))
    st = stored.select("xid").distinct().withColumn("s", F.lit(True))
    j = cat.join(st, "xid", "full_outer")
    return j.select("xid", F.when(F.col("c") & F.col("s"), "skip")
                    .when(F.col("c"), "uncatalog").otherwise("convert").alias("action"))


RECONCILE_CATALOG_SQL = """
WITH c AS (SELECT DISTINCT xid FROM upload_log WHERE outcome = 'loaded'),
s AS (SELECT xid FROM km UNION SELECT xid FROM jzpz)
SELECT coalesce(c.xid, s.xid) AS xid,
  CASE WHEN c.xid IS NOT NULL AND s.xid IS NOT NULL THEN 'skip'
       WHEN c.xid IS NOT NULL THEN 'uncatalog' ELSE 'convert' END AS action
FROM c FULL OUTER JOIN s ON c.xid = s.xid
"""


# --------------------------------------------------------------------------- outcomes

def record_outcomes(attempts: DataFrame, errors: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Outcome rows of a conversion run.

    Each attempted id without errors gives one ``loaded`` row; an id with
    errors gives one ``failed`` row per distinct message, with ``'`` and
    ``-`` removed from it. Errors of ids not attempted are ignored.
    """
    ids = attempts.select("xid").distinct()
    errs = errors.join(ids, "xid", "left_semi")
    stamp = F.lit(as_of).cast("timestamp_ntz")
    failed = errs.select("xid", F.lit("failed").alias("outcome"),
                         F.translate(F.col("errmsg"), "'-", "").alias("message")).distinct()
    loaded = ids.join(errs.select("xid"), "xid", "left_anti").select(
        "xid", F.lit("loaded").alias("outcome"), F.lit(None).cast("string").alias("message"))
    return loaded.unionByName(failed).withColumn("recorded_at", stamp)


RECORD_OUTCOMES_SQL = """
WITH ids AS (SELECT DISTINCT xid FROM uploads),
e AS (SELECT * FROM upload_log WHERE outcome = 'failed' AND xid IN (SELECT xid FROM ids))
SELECT xid, 'loaded' AS outcome, CAST(NULL AS VARCHAR) AS message, TIMESTAMP '2025-01-01 00:00:00' AS recorded_at
FROM ids WHERE xid NOT IN (SELECT xid FROM e)
UNION ALL
SELECT DISTINCT xid, 'failed', replace(replace(errmsg, '''', ''), '-', ''), TIMESTAMP '2025-01-01 00:00:00' FROM e
"""


def status_updates_from_log(log: DataFrame) -> DataFrame:
    """Status updates implied by the outcome log: loaded rows carry their
    status and project, failed rows set status 2."""
    loaded = log.filter((F.col("outcome") == "loaded") & F.col("datastatus").isNotNull()).select(
        "xid", F.col("datastatus").alias("status"), "projectid", "logged_at")
    failed = log.filter(F.col("outcome") == "failed").select(
        "xid", F.lit(STATUS_FAILED).alias("status"), F.lit(None).cast("string").alias("projectid"),
        "logged_at")
    return loaded.unionByName(failed)


def set_upload_status(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply status updates to the de-duplicated catalog.

    The latest update per id wins (ties: the greater status). Its status
    replaces the catalog's, its project replaces the catalog's when given,
    and ``referred`` is 1 when a caller's own status (not 2, 998 or 999)
    was applied.
    """
    latest = updates.groupBy("xid").agg(F.max(F.struct(
        F.col("logged_at").alias("t"), F.col("status").alias("s"), F.col("projectid").alias("p")))
        .alias("u"))
    j = catalog.join(latest, "xid", "left")
    applied = F.col("u").isNotNull()
    return j.select(
        "xid",
        F.when(applied, F.col("u.s")).otherwise(F.col("datastatus")).alias("status"),
        F.coalesce(F.col("u.p"), F.col("projectid")).alias("projectid"),
        F.when(applied & ~F.col("u.s").isin(STATUS_FAILED, STATUS_FAILED_DEFERRED, STATUS_PUBLISHED),
               1).otherwise(0).alias("referred"))


SET_UPLOAD_STATUS_SQL = f"""
WITH d AS ({DEDUPE_UPLOADS_SQL}),
u AS (SELECT xid, datastatus AS s, projectid AS p, logged_at FROM upload_log
      WHERE outcome = 'loaded' AND datastatus IS NOT NULL
      UNION ALL SELECT xid, 2, NULL, logged_at FROM upload_log WHERE outcome = 'failed'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY xid ORDER BY logged_at DESC, s DESC, p DESC NULLS LAST) rn FROM u) WHERE rn = 1)
SELECT d.xid, CASE WHEN l.xid IS NOT NULL THEN l.s ELSE d.datastatus END AS status,
  coalesce(l.p, d.projectid) AS projectid,
  CASE WHEN l.xid IS NOT NULL AND l.s NOT IN (2, 998, 999) THEN 1 ELSE 0 END AS referred
FROM d LEFT JOIN l USING (xid)
"""


def lookup_uploads(uploads: DataFrame, ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Catalog rows for a list of ids (a list, or a DataFrame with ``xid``),
    or the whole catalog when ``ids`` is None, projected to the descriptor."""
    out = uploads
    if isinstance(ids, DataFrame):
        out = out.join(ids.select("xid").distinct(), "xid", "left_semi")
    elif ids is not None:
        out = out.filter(F.col("xid").isin(list(ids)))
    return out.select(*DESCRIPTOR_COLUMNS)


LOOKUP_UPLOADS_SQL = "SELECT " + ", ".join(DESCRIPTOR_COLUMNS) + " FROM uploads"


def expire_ledgers(log: DataFrame, as_of: dt.datetime, keep_days: int) -> DataFrame:
    """Loaded ledgers with their creation time and whether they are past retention.

    Creation is the earliest loaded log time; a ledger expires when created
    strictly before ``as_of - keep_days``.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=keep_days)).cast("timestamp_ntz")
    return (log.filter(F.col("outcome") == "loaded").groupBy("xid")
            .agg(F.min("logged_at").alias("created_at"))
            .withColumn("expired", F.col("created_at") < cutoff))


EXPIRE_LEDGERS_SQL = """
SELECT xid, min(logged_at) AS created_at,
  min(logged_at) < TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 365 DAY AS expired
FROM upload_log WHERE outcome = 'loaded' GROUP BY xid
"""


def release_retryable(log: DataFrame, phrase: str = LOGIN_FAILURE_PHRASE) -> DataFrame:
    """The log without failures whose message contains the login-failure phrase."""
    hit = (F.col("outcome") == "failed") & F.coalesce(F.col("errmsg").contains(phrase), F.lit(False))
    return log.filter(~hit)


RELEASE_RETRYABLE_SQL = """
SELECT * FROM upload_log
WHERE NOT (outcome = 'failed' AND coalesce(contains(errmsg, '登录失'), false))
"""


def latest_project_uploads(catalog: DataFrame) -> DataFrame:
    """Newest upload per (project, period role) and how many it supersedes."""
    return (catalog.filter(F.col("projectid").isNotNull())
            .groupBy("projectid", "periodtype")
            .agg(F.max(F.struct("xid", "uploadtime")).alias("top"),
                 (F.countDistinct("xid") - 1).alias("superseded"))
            .select("projectid", "periodtype", F.col("top.xid").alias("xid"),
                    F.col("top.uploadtime").alias("uploadtime"), "superseded"))


LATEST_PROJECT_UPLOADS_SQL = f"""
WITH d AS ({DEDUPE_UPLOADS_SQL})
SELECT projectid, periodtype, max(xid) AS xid, arg_max(uploadtime, xid) AS uploadtime,
  count(DISTINCT xid) - 1 AS superseded
FROM d WHERE projectid IS NOT NULL GROUP BY projectid, periodtype
"""
