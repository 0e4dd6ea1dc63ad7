"""Physical plans stay JVM-side and use equi-joins for prefix relations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.sequence import number_within
from ledgerforge.operators import journal as journal_ops
from ledgerforge.operators import quality as quality_ops
from ledgerforge.plans import accounts, convert, journal
from ledgerforge.sources.books import Books

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
LOOP_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journal_scan_is_pruned_and_filtered(spark, small_dir):
    df = journal.monthly_turnover(spark, small_dir).filter(F.col("xid") == 1)
    scans = [line for line in _plan(df).split("\n") if "FileScan" in line and "jzpz" in line]
    assert scans
    for line in scans:
        assert "EqualTo(xid,1)" in line
        assert "zy:" not in line and "sr:" not in line


def _joins_by_sorting(spark, root, job) -> list[str]:
    """The joins of the job's plan that exchange and sort both sides, where table sizes say nothing."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return [line for line in _plan(job(spark, root)).split("\n") if "SortMergeJoin" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("job", [journal.conform_journal, journal.fingerprint_lines, journal.derive_posting_dates], ids=lambda j: j.__name__)
def test_conformed_lines_stay_where_they_are_read(spark, small_dir, job):
    # What remains is the join of the uploads' own facts.
    assert len(_joins_by_sorting(spark, small_dir, job)) <= 1


def test_lines_of_chosen_uploads_stay_where_they_are_read(spark, small_dir):
    chosen = spark.createDataFrame([(1,), (1,)], "xid long")
    assert not _joins_by_sorting(spark, small_dir, lambda s, root: Books(s, root).only(chosen).jzpz)


def _grouped_where_read(df) -> bool:
    """Whether journal lines are grouped before their first exchange."""
    plan = _plan(df).split("\n")
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "pzh#" in line]
    assert scans
    for i in scans:
        while "Exchange" not in plan[i]:
            if "Aggregate" in plan[i]:
                return True
            i -= 1
    return False


def test_lines_of_entries_are_exchanged_before_they_are_grouped(spark, small_dir):
    assert not _grouped_where_read(journal.classify_entries(spark, small_dir))


def test_verification_writes_entries_and_not_lines(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(quality_ops, "pin", lambda df: written.append(df) or df)
    convert.verify_uploads(spark, small_dir)
    assert "account_code" not in written[0].columns


def test_finished_lines_need_no_join_of_lines(spark, small_dir):
    joins = _joins_by_sorting(spark, small_dir, lambda s, root: convert.Conversion(Books(s, root)).finished_journal())
    assert not [j for j in joins if "pzh" in j]


def test_numbered_groups_stay_where_they_were_sorted(spark, small_dir):
    def numbered(spark, root):
        return number_within(Books(spark, root).km.select("xid", "kmdm"), ["xid"], [F.col("kmdm").asc()], "n")

    assert not [j for j in _joins_by_sorting(spark, small_dir, numbered) if "_seq_pk" in j]


def test_entries_are_formed_in_one_exchange_of_lines(spark, small_dir):
    def votes(spark, root):
        books = Books(spark, root)
        return journal_ops._entry_votes(journal.journal_of(books), journal.account_classes_of(books))

    joins = _joins_by_sorting(spark, small_dir, votes)
    assert not [j for j in joins if "voucher_key" in j or "syjz" in j or "_v#" in j]
    exchanges = [line for line in _plan(votes(spark, small_dir)).split("\n") if "Exchange hashpartitioning" in line]
    assert sum("_part#" in line for line in exchanges) == 1
    assert not [line for line in exchanges if "voucher_key#" in line]
