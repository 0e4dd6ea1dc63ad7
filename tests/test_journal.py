"""Journal jobs agree with their SQL definitions."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerforge.operators import journal as J
from ledgerforge.plans import journal as P
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (P.union_journals, J.UNION_JOURNALS_SQL),
    (P.derive_posting_dates, J.DERIVE_POSTING_DATES_SQL),
    (P.split_debit_credit, J.SPLIT_DEBIT_CREDIT_SQL),
    (P.sign_amounts, J.SIGN_AMOUNTS_SQL),
    (P.number_entries, J.NUMBER_ENTRIES_SQL),
    (P.classify_entries, J.CLASSIFY_ENTRIES_SQL),
    (P.entry_summary, J.ENTRY_SUMMARY_SQL),
    (P.monthly_turnover, J.MONTHLY_TURNOVER_SQL),
    (P.account_turnover, J.ACCOUNT_TURNOVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_journal_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_conformed_lines_and_ids(spark, request, which):
    root = request.getfixturevalue(which)
    df = P.conform_journal(spark, root)
    ids = df.agg(F.count("line_id").alias("n"), F.countDistinct("line_id").alias("d"),
                 F.count(F.lit(1)).alias("rows")).first()
    assert ids.n == ids.d == ids.rows
    cols = [c for c in df.columns if c != "line_id"]
    assert_same(df.select(*cols), duck(root), J.CONFORMED_LINES_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fingerprints_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.fingerprint_lines(spark, root).select("xid", "fingerprint"), duck(root),
                f"SELECT xid, fingerprint FROM ({J.FINGERPRINTED_LINES_SQL})")


def test_fingerprint_null_differs_from_empty(spark):
    from ledgerforge.functions.fingerprint import fingerprint
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("a", None), ("a", "")], "x string, y string")
    fps = [r[0] for r in df.select(fingerprint(F.col("x"), F.col("y"))).collect()]
    assert len(set(fps)) == 4


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_entry_type_summary_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(P.entry_type_summary(spark, root), duck(root), J.ENTRY_TYPE_SUMMARY_SQL)


def test_finished_lines_keep_their_raw_values(spark):
    # Made up for the test: texts with quotes, control characters and blanks, and the largest amounts.
    texts = [None, "", " ", 'a "b" \\ \n\x01', "借款\u3000", "x" * 5000]
    amounts = [None, Decimal("9999999999999999.999"), Decimal("-0.005"), Decimal("0.000"), Decimal("1.100"), Decimal("7.000")]
    rows = [(1, f"1-{i}", "记-1", i or None, t, t, "借", a, a, t, t, t, a, a, i, datetime.date(2021, 1, 2), 202101, True)
            for i, (t, a) in enumerate(zip(texts, amounts))]
    lines = spark.createDataFrame(rows, "xid long, line_id string, pzh string, fjzs int, kmdm string, zy string, jd string, rmb decimal(19,3), "
                                  "sl decimal(19,3), sr string, dfkm string, wbdm string, wbje decimal(19,3), hl decimal(19,3), fdetailid long, "
                                  "date date, period int, has_detail boolean")
    entries = spark.createDataFrame([(1, datetime.date(2021, 1, 2), "记-1", 4, 2)], "xid long, date date, voucher_key string, entry_no int, entry_type int")
    finished = J.finish_journal(lines, entries)
    # A line crosses to its entry as one value.
    assert "to_variant_object" in finished._jdf.queryExecution().optimizedPlan().toString()
    want = J.with_fingerprint(J.conform_lines(lines)).drop("entry_type")
    assert sorted(map(tuple, finished.select(want.columns).collect()), key=lambda r: r[1]) == sorted(map(tuple, want.collect()), key=lambda r: r[1])
    assert {(r.entry_no, r.entry_type) for r in finished.collect()} == {(4, 2)}
