"""Catalog jobs: queue state, status and outcome bookkeeping of uploads.

Jobs that change the catalog write it to a ledger store under ``store_path``
(a fresh one under the shared work folder unless given) and return what the
store then holds or what was decided for each upload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.operators import catalog as ops
from ledgerforge.session import work_path
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sinks.project_store import REPLACED_TABLES as LEDGER_TABLES
from ledgerforge.sources.books import Books


def _store(spark: SparkSession, path: str | None) -> LedgerStore:
    return LedgerStore(spark, path or work_path(spark, "catalog"))


def dedupe_uploads(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per upload id (all catalog columns)."""
    return ops.dedupe_uploads(Books(spark, root).uploads)


def fiscal_periods(spark: SparkSession, root: str) -> DataFrame:
    """xid, fiscal_year, begin_date, end_date, valid."""
    return ops.fiscal_periods(ops.dedupe_uploads(Books(spark, root).uploads))


def assign_ledger_ids(spark: SparkSession, root: str) -> DataFrame:
    """xid, ledger_id."""
    return ops.assign_ledger_ids(ops.dedupe_uploads(Books(spark, root).uploads))


def pending_uploads(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30),
                    lookback: int = 200) -> DataFrame:
    """The conversion queue: xid, customid, ztyear, pzbegindate, pzenddate, mounttype."""
    b = Books(spark, root)
    return ops.pending_uploads(ops.dedupe_uploads(b.uploads), b.upload_log, as_of, lookback)


def queue_known_uploads(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 6, 30),
                        lookback: int = 200) -> DataFrame:
    """The conversion queue of clients in the list ``known_companies``, with the columns of ``pending_uploads``."""
    b = Books(spark, root)
    clients = spark.read.parquet(f"{root}/known_companies.parquet")
    return ops.pending_uploads(ops.dedupe_uploads(b.uploads), b.upload_log, as_of, lookback, clients)


def upload_status(spark: SparkSession, root: str) -> DataFrame:
    """xid, state, detail, newer_ids."""
    b = Books(spark, root)
    return ops.upload_status(b.uploads, b.upload_log)


def reconcile_catalog(spark: SparkSession, root: str) -> DataFrame:
    """xid, action (skip, uncatalog, convert) for the stored books under ``root``."""
    b = Books(spark, root)
    return ops.reconcile_catalog(b.upload_log, ops.stored_ledgers(b.km, b.jzpz))


def record_outcomes(spark: SparkSession, root: str,
                    as_of: dt.datetime = dt.datetime(2025, 1, 1), store_path: str | None = None) -> DataFrame:
    """xid, outcome, message, recorded_at for every catalogued upload, with
    the logged failures as the run's errors.

    Successes are appended to the store's loaded catalog and failures to its
    failed list; ledgers of failed uploads are emptied.
    """
    b, store = Books(spark, root), _store(spark, store_path)
    errors = b.upload_log.filter("outcome = 'failed'")
    found = pin(ops.record_outcomes(b.uploads, errors, as_of))
    failed = found.filter("outcome = 'failed'")
    for table in LEDGER_TABLES:
        store.clear_ledgers(table, failed)
    store.append("failed_uploads", failed.select("xid", "message", "recorded_at"))
    store.append("loaded_catalog", found.filter("outcome = 'loaded'").select("xid", F.col("recorded_at").alias("created_at")))
    return found


def set_upload_status(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Write the catalog back with the logged status updates applied; returns xid, status, projectid, referred."""
    b = Books(spark, root)
    catalog = ops.dedupe_uploads(b.uploads)
    status = ops.set_upload_status(catalog, ops.status_updates_from_log(b.upload_log))
    updated = catalog.drop("datastatus", "projectid").join(status.withColumnRenamed("status", "datastatus"), "xid")
    written = _store(spark, store_path).overwrite("uploads", updated)
    return written.select("xid", F.col("datastatus").alias("status"), "projectid", "referred")


def lookup_uploads(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Descriptor columns of the requested uploads (all when ``ids`` is None)."""
    return ops.lookup_uploads(Books(spark, root).uploads, ids)


def expire_ledgers(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 6, 30),
                   keep_days: int = 365, store_path: str | None = None) -> DataFrame:
    """Empty the store's expired ledgers and leave them out of its loaded catalog; returns xid, created_at, expired."""
    log, store = Books(spark, root).upload_log, _store(spark, store_path)
    store.overwrite("loaded_catalog", retire_expired_ledgers(store, log, LEDGER_TABLES, as_of, keep_days))
    return ops.expire_ledgers(log, as_of, keep_days)


def release_retryable(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Write the outcome log without login failures and return it (all log columns)."""
    return _store(spark, store_path).overwrite("outcome_log", ops.release_retryable(Books(spark, root).upload_log))


def latest_project_uploads(spark: SparkSession, root: str) -> DataFrame:
    """projectid, periodtype, xid, uploadtime, superseded."""
    return ops.latest_project_uploads(ops.dedupe_uploads(Books(spark, root).uploads))


def retire_expired_ledgers(store, log: DataFrame, tables: list[str], as_of: dt.datetime,
                           keep_days: int = 365) -> DataFrame:
    """Clear the stored partitions of expired ledgers in ``tables`` of a
    ``LedgerStore`` and return the catalog that remains (xid, created_at)."""
    expiry = ops.expire_ledgers(log, as_of, keep_days)
    gone = expiry.filter("expired").select("xid")
    for table in tables:
        store.clear_ledgers(table, gone)
    return expiry.filter("NOT expired").select("xid", "created_at")


def release_retryable_in_store(store, table: str = "outcome_log") -> DataFrame:
    """Rewrite a stored outcome log without its login failures, making those
    uploads pending again; returns the rewritten log."""
    return store.rewrite(table, ops.release_retryable)
