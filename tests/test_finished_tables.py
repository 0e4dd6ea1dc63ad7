"""Stored journals and accounts, restarts, and values that have no fixed bound."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerforge.functions.text import integer_text
from ledgerforge.operators.dimensions import unpivot_dimensions
from ledgerforge.plans import convert, journal
from ledgerforge.sinks.ledger_store import LedgerStore
from ledgerforge.sources.books import Books


def test_stored_journal_and_accounts(spark, small_dir):
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-finish-test-"))
    convert.run_conversion(Books(spark, small_dir), store)
    lines = store.read("journal")
    entries = journal.entry_summary(spark, small_dir).join(lines.select("xid").distinct(), "xid", "left_semi")
    key = ["xid", "date", F.lower(F.rtrim("voucher_no")).alias("voucher_key"), "entry_no", "entry_type"]
    want = entries.select("xid", "date", "voucher_key", "entry_no", "entry_type", "lines")
    got = lines.groupBy(*key).agg(F.count("*").alias("lines"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert lines.filter("entry_type = 2").count() > 0
    rows = store.read("accounts")
    up = rows.select("xid", F.col("account_code").alias("parent_code"), (F.col("level") + 1).alias("level"), "syjz").distinct()
    children = rows.filter("parent_code is not null")
    assert children.count() > 0 and children.join(up, up.columns, "left_anti").count() == 0


def test_run_that_stops_before_outcomes_is_repeated(spark, small_dir, monkeypatch):
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-stop-test-"))
    books = Books(spark, small_dir)

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m:
        m.setattr(LedgerStore, "append", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            convert.run_conversion(books, store, verify=True)
    assert not store.exists("outcomes")
    found = convert.run_conversion(books, store, verify=True)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, convert.conversion_outcomes(books).collect()))
    want = convert.verify_uploads(spark, small_dir)
    assert sorted(map(tuple, store.read("findings").select(want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_text_keys_survive_storage(spark):
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-key-test-"), "projectid", "string")
    rows = spark.createDataFrame([("0012", 1), ("a:b%c", 2)], "projectid string, v int")
    store.replace_ledgers("t", rows, rows)
    assert sorted(r.projectid for r in store.read("t").collect()) == ["0012", "a:b%c"]
    store.clear_ledgers("t", rows.filter("v = 2").select("projectid"))
    assert [tuple(r) for r in store.read("t").select("projectid", "v").collect()] == [("0012", 1)]


def test_long_numbers_and_many_classes(spark):
    one = spark.createDataFrame([("0000002021", " 2147483648 ")], "a string, b string")
    assert tuple(one.select(integer_text("a"), integer_text("b")).first()) == (2021, None)
    detail = spark.createDataFrame([(1, 5, None, "A"), (1, 6, "B", " ")], "xid long, fdetailid long, f1 string, f1234 string")
    balances = spark.createDataFrame([(1, 5, "1001", 1), (1, 6, "1002", 2)], "xid long, fdetailid long, kmdm string, ncye int")
    balances = balances.withColumns({"jfje1": F.lit(0), "dfje1": F.lit(0)})
    classes = spark.createDataFrame([(1, 1), (1, 1234)], "xid long, fitemclassid int")
    periods = spark.createDataFrame([(1, 2021)], "xid long, fiscal_year int")
    found = unpivot_dimensions(detail, balances, classes, periods).collect()
    assert sorted((r.account_code, r.item_code, r.class_id) for r in found) == [("1001", "A", 1234), ("1002", "B", 1)]


def _lines_finished(monkeypatch) -> list:
    """Collects the lines that are passed on to be finished."""
    seen, finish = [], convert.jnl_ops.finish_journal
    monkeypatch.setattr(convert.jnl_ops, "finish_journal", lambda lines, entries: seen.append(lines) or finish(lines, entries))
    return seen


def test_only_lines_that_are_stored_are_finished(spark, small_dir, monkeypatch):
    seen, books = _lines_finished(monkeypatch), Books(spark, small_dir)
    # An upload that the catalog lacks has no fiscal period and fails.
    missing = books.jzpz.select("xid").first().xid
    books = books.with_tables(uploads=books.uploads.filter(F.col("xid") != missing))
    found = convert.run_conversion(books, LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-lines-test-")))
    failed = found.filter("status = 'failed'").select("xid")
    assert missing in [row.xid for row in failed.collect()]
    assert seen[0].join(failed, "xid", "left_semi").isEmpty()
