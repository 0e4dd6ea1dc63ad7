"""Catalog jobs agree with their SQL definitions on the small and odd tables."""

from __future__ import annotations

import pytest

from ledgerforge.operators import catalog as C
from ledgerforge.plans import catalog as P
from ledgerforge.session import work_path
from ledgerforge.sinks.ledger_store import LedgerStore
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (P.dedupe_uploads, C.DEDUPE_UPLOADS_SQL),
    (P.fiscal_periods, C.FISCAL_PERIODS_SQL),
    (P.assign_ledger_ids, C.ASSIGN_LEDGER_IDS_SQL),
    (P.pending_uploads, C.PENDING_UPLOADS_SQL),
    (P.queue_known_uploads, C.QUEUE_KNOWN_UPLOADS_SQL),
    (P.upload_status, C.UPLOAD_STATUS_SQL),
    (P.reconcile_catalog, C.RECONCILE_CATALOG_SQL),
    (P.record_outcomes, C.RECORD_OUTCOMES_SQL),
    (P.set_upload_status, C.SET_UPLOAD_STATUS_SQL),
    (P.lookup_uploads, C.LOOKUP_UPLOADS_SQL),
    (P.expire_ledgers, C.EXPIRE_LEDGERS_SQL),
    (P.release_retryable, C.RELEASE_RETRYABLE_SQL),
    (P.latest_project_uploads, C.LATEST_PROJECT_UPLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_catalog_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_dedupe_is_idempotent(spark, odd_dir):
    from ledgerforge.sources.books import Books
    once = C.dedupe_uploads(Books(spark, odd_dir).uploads)
    twice = C.dedupe_uploads(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_catalog_changes_are_stored(spark, small_dir):
    store = LedgerStore(spark, work_path(spark, "catalog-test"))
    status = P.set_upload_status(spark, small_dir, store.base)
    stored = store.read("uploads").select("xid", "datastatus", "projectid", "referred")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, status.collect()), key=str)
    found = P.record_outcomes(spark, small_dir, store_path=store.base)
    failed = {r.xid for r in found.filter("outcome = 'failed'").collect()}
    assert failed and {r.xid for r in store.read("failed_uploads").collect()} == failed
    kept = P.expire_ledgers(spark, small_dir, store_path=store.base).filter("not expired")
    assert {r.xid for r in store.read("loaded_catalog").collect()} == {r.xid for r in kept.collect()}


def test_known_clients_ignore_case_and_trailing_spaces(spark):
    """Made-up clients: one is listed twice, others differ in case, in trailing or in leading spaces."""
    import datetime as dt
    catalog = spark.createDataFrame(
        [(1, "AbC"), (2, "abc  "), (3, " abc"), (4, "a bc"), (5, None), (6, "xyz")], "xid long, customid string").selectExpr(
        "*", "'2024' AS ztyear", "'1/1' AS pzbegindate", "'12/31' AS pzenddate", "'m' AS mounttype")
    log = spark.createDataFrame([], "xid long, outcome string")
    clients = spark.createDataFrame([("ABC ",), ("abc",), (None,), ("other",)], "nmclientid string")
    found = C.pending_uploads(catalog, log, dt.date(2025, 6, 30), 200, clients).collect()
    assert [(r.xid, r.customid) for r in found] == [(1, "AbC"), (2, "abc  ")]
    assert C.pending_uploads(catalog, log, dt.date(2025, 6, 30), 200, clients.limit(0)).count() == 0
