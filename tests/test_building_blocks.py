"""Building blocks checked against brute force on small rows built here."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerforge.functions.hierarchy import closure
from ledgerforge.functions.sequence import number_within
from ledgerforge.functions.text import is_blank_spaces, trim_ws
from ledgerforge.sinks.ledger_store import LedgerStore


def test_number_within_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # One hot group holds most rows; keys repeat across groups and nulls sort last.
    rows = [(1, f"k{rnd.randint(0, 999):03d}", rnd.choice([None, 1, 2, 3])) for _ in range(3000)]
    rows += [(g, f"k{rnd.randint(0, 50):03d}", rnd.choice([None, 5])) for g in range(2, 40) for _ in range(5)]
    df = spark.createDataFrame(rows, "g long, k string, d int").distinct()
    got = number_within(df, ["g"], [F.col("k").asc(), F.col("d").asc_nulls_last()], "n")
    want = df.withColumn("n", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("k").asc(), F.col("d").asc_nulls_last())))
    from collections import Counter
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_closure_matches_brute_force(spark):
    edges = [(1, "b", "a"), (1, "c", "b"), (1, "d", "c"), (1, "e", "b"), (2, "b", "a"), (2, "x", "y")]
    df = spark.createDataFrame(edges, "t long, c string, p string")
    got = {(r.t, r.descendant, r.ancestor, r.distance) for r in closure(df, ["t"], "c", "p").collect()}
    want = set()
    parent = {(t, c): p for t, c, p in edges}
    for (t, c), p in parent.items():
        d, node = 1, p
        while True:
            want.add((t, c, node, d))
            if (t, node) not in parent:
                break
            node, d = parent[(t, node)], d + 1
    assert got == want


def test_replace_ledgers_clears_emptied_partitions(spark):
    base = tempfile.mkdtemp(prefix="ledgerforge-store-test-")
    store = LedgerStore(spark, base)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "xid long, v string")
    store.replace_ledgers("t", first, first.select("xid"))
    again = spark.createDataFrame([(2, "b2"), (2, "b3")], "xid long, v string")
    ledgers = spark.createDataFrame([(2,), (3,)], "xid long")
    store.replace_ledgers("t", again, ledgers)
    got = sorted((r.xid, r.v) for r in store.read("t").collect())
    assert got == [(1, "a"), (2, "b2"), (2, "b3")]


def test_trim_and_blank_rules(spark):
    # made-up names: ideographic, no-break and tab spaces around text
    df = spark.createDataFrame([("　名称　",), (" x\t",), ("  ",), ("\t",), (None,)], "s string")
    rows = df.select(trim_ws("s").alias("t"), is_blank_spaces("s").alias("b")).collect()
    assert [r.t for r in rows] == ["名称", "x", "", "", None]
    assert [r.b for r in rows] == [False, False, True, False, True]


def test_retire_expired_ledgers_clears_only_expired(spark):
    import datetime as dt

    from ledgerforge.plans.catalog import retire_expired_ledgers
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-retire-test-"))
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "xid long, v string")
    store.replace_ledgers("accounts", rows, rows.select("xid"))
    # made-up outcome log: ledger 1 loaded long ago, 2 recently, 3 never loaded
    log = spark.createDataFrame(
        [(1, "loaded", dt.datetime(2020, 1, 1)), (2, "loaded", dt.datetime(2024, 6, 1)),
         (3, "failed", dt.datetime(2020, 1, 1))], "xid long, outcome string, logged_at timestamp_ntz")
    kept = retire_expired_ledgers(store, log, ["accounts"], dt.datetime(2024, 6, 30))
    assert [r.xid for r in kept.collect()] == [2]
    assert sorted((r.xid, r.v) for r in store.read("accounts").collect()) == [(2, "b"), (3, "c")]


def test_release_retryable_rewrites_stored_log(spark):
    import datetime as dt

    from ledgerforge.plans.catalog import release_retryable_in_store
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="ledgerforge-release-test-"))
    # made-up log rows: a login failure, another failure and a success
    t = dt.datetime(2024, 1, 1)
    log = spark.createDataFrame([(1, "failed", "数据库登录失败", t), (2, "failed", "login failed", t),
                                 (3, "loaded", None, t)],
                                "xid long, outcome string, errmsg string, logged_at timestamp_ntz")
    store.append("outcome_log", log)
    kept = release_retryable_in_store(store)
    assert sorted(r.xid for r in kept.collect()) == [2, 3]


def test_load_raw_tables_unions_csv_layouts(spark):
    from ledgerforge.sources.files import load_raw_tables
    base = tempfile.mkdtemp(prefix="ledgerforge-csv-test-")
    # made-up journal extracts: one ledger with full dates, one with compact day codes
    full = spark.createDataFrame([("1", "jzpz", "2021-01-05"), ("2", "jzpz", "2021-02-01")],
                                 "incno string, volume string, PZ_DATE string")
    compact = spark.createDataFrame([("7", "jzpz", "21 105")], "incno string, volume string, pzrq string")
    full.coalesce(1).write.option("header", "true").csv(os.path.join(base, "full", "L1"))
    compact.coalesce(1).write.option("header", "true").csv(os.path.join(base, "compact", "L2"))
    df = load_raw_tables(spark, [os.path.join(base, "full", "*"), os.path.join(base, "compact", "*")], fmt="csv")
    got = sorted((r.ledger, r.incno, r.pz_date, r.pzrq) for r in df.collect())
    assert got == [("L1", "1", "2021-01-05", None), ("L1", "2", "2021-02-01", None), ("L2", "7", None, "21 105")]
