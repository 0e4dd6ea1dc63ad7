"""Quality jobs and the conversion outcome agree with their SQL definitions;
approximate jobs agree with exact brute-force answers."""

from __future__ import annotations

import itertools

import pytest

from ledgerforge.operators import journal as J
from ledgerforge.operators import quality as Q
from ledgerforge.plans import convert as PC
from ledgerforge.plans import quality as PQ
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (PQ.check_balance_only, Q.CHECK_BALANCE_ONLY_SQL),
    (PQ.check_constraints, Q.CHECK_CONSTRAINTS_SQL),
    (PQ.check_all_constraints, Q.CHECK_ALL_CONSTRAINTS_SQL),
    (PQ.profile_layouts, Q.PROFILE_LAYOUTS_SQL),
    (PQ.coerce_raw_types, Q.COERCE_RAW_TYPES_SQL),
    (lambda s, r: PC.Conversion(PC.Books(s, r)).outcomes(), PC.CONVERT_UPLOADS_SQL),
    (PC.verify_uploads, PC.VERIFY_UPLOADS_SQL),
    (PC.ledger_summary, PC.LEDGER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def _fingerprint_sets(root):
    rows = duck(root).sql(f"SELECT xid, fingerprint FROM ({J.FINGERPRINTED_LINES_SQL})").fetchall()
    multi, sets = {}, {}
    for x, f in rows:
        multi.setdefault(x, []).append(f)
        sets.setdefault(x, set()).add(f)
    return multi, sets


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_duplicates_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    multi, _ = _fingerprint_sets(root)
    groups = {}
    for x, fps in multi.items():
        groups.setdefault(tuple(sorted(fps)), []).append(x)
    want = {(x, min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    got = {tuple(r) for r in PQ.duplicate_uploads(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_near_duplicates_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    _, sets = _fingerprint_sets(root)
    exact = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r.xid_a, r.xid_b): r.similarity for r in PQ.near_duplicate_uploads(spark, root).collect()}
    for pair, j in exact.items():
        if j >= 0.85:
            assert pair in got
        if j < 0.75:
            assert pair not in got
    for pair, s in got.items():
        assert abs(s - exact[pair]) <= 0.05


def test_near_duplicates_among_equal_uploads(spark):
    """Every pair between two groups of equal uploads, as well as within each."""
    held = {1: range(100), 5: range(100), 3: range(100), 2: range(10, 100), 4: range(10, 100), 9: range(50)}
    rows = spark.createDataFrame([(x, str(i)) for x, own in held.items() for i in own], "xid long, fingerprint string")
    want = {(a, b, len(set(held[a]) & set(held[b])) / len(set(held[a]) | set(held[b]))) for a, b in itertools.combinations(sorted(held), 2)}
    assert sorted(map(tuple, Q.near_duplicate_uploads(rows).collect())) == sorted(x for x in want if x[2] >= 0.8)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_counts_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    want = {x: (e, f) for x, e, f in con.sql(
        f"SELECT xid, count(DISTINCT (coalesce(CAST(date AS VARCHAR), 'N'), lower(rtrim(voucher_no, ' ')))),"
        f" count(DISTINCT fingerprint) FROM ({J.FINGERPRINTED_LINES_SQL}) GROUP BY xid").fetchall()}
    got = {r.xid: (r.entries, r.fingerprints) for r in PQ.approx_entry_counts(spark, root).collect()}
    assert set(got) == set(want)
    for x, (e, f) in want.items():
        for est, true in ((got[x][0], e), (got[x][1], f)):
            if true < 1000:
                assert est == true
            else:
                assert abs(est - true) <= 0.03 * true


def test_rerun_skips_stored_and_failures_leave_nothing(spark, small_dir):
    import tempfile

    from pyspark.sql import functions as F

    from ledgerforge.sinks.ledger_store import LedgerStore
    from ledgerforge.sources.books import Books
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-convert-test-"))
    first = PC.run_conversion(Books(spark, small_dir), store)
    loaded = {r.xid for r in first.filter("status = 'loaded'").collect()}
    failed = {r.xid for r in first.filter("status = 'failed'").collect()}
    stored = {r.xid for r in store.read("accounts").select("xid").distinct().collect()}
    assert {int(x) for x in stored} == loaded
    again = PC.run_conversion(Books(spark, small_dir), store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    stored_again = {int(r.xid) for r in store.read("journal").select(F.col("xid")).distinct().collect()}
    assert not (stored_again & failed)
