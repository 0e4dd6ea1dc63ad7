"""A small ledger worked out by hand, from raw tables to accounts, journal, dimensions and trial balance."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerforge.operators.dimensions import map_dimension_balances
from ledgerforge.plans.convert import Conversion
from ledgerforge.schemas import columns_of, schema_of
from ledgerforge.sources.books import ROW_REF, Books

CHART = [("1002", "银行存款", 1), ("100201", "Bank A", 2), ("1122", "应收账款", 1), ("4103", "本年利润", 1), ("6001", "主营业务收入", 1),
         ("600101", "Goods", 2), ("60010101", "Export", 3), ("9999", "Suspense", 1)]
#: Day, voucher, account, side, amount.
LINES = [("2019-01-05", "1", "1122", "借", 100), ("2019-01-05", "1", "60010101", "贷", 100), ("2019-02-05", "1", "1122", "借", -20),
         ("2019-02-05", "1", "60010101", "贷", -20), ("2019-06-30", "10", "60010101", "借", 80), ("2019-06-30", "10", "4103", "贷", 80),
         ("2019-03-01", "2", "100201", "借", 15), ("2019-03-01", "2", "100201", "借", 15), ("2019-03-01", "2", "1122", "贷", 30)]
#: Code, name, leaf mark, side, aliases.
TEMPLATE = [("51100", "货币资金", 1, 1, ["银行存款"]), ("53200", "应收账款", 0, 1, []), ("53200YZ", "应收账款", 1, 1, []),
            ("74100", "未分配利润", 1, -1, ["本年利润"]), ("81100", "营业收入", 1, -1, ["主营业务收入"])]


@pytest.fixture(scope="module")
def ledger(spark):
    def table(name, rows, more=""):
        """Rows given as dicts; all other columns are null."""
        columns = columns_of(name) + [ROW_REF] * bool(more)
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in ({"xid": 1} | r for r in rows)], schema_of(name) + more)

    openings = [("1002", 500), ("100201", 500), ("1122", 300), ("4103", -800)]
    frames = {
        "uploads": table("uploads", [dict(ztyear="2019", pzbegindate="1/ 1", pzenddate="12/31", uploadtime=dt.datetime(2020, 1, 1))]),
        "km": table("km", [dict(kmdm=c, kmmc=n, kmjb=level, ismx=1) for c, n, level in CHART]),
        "kmye": table("kmye", [dict(kmdm=c, ncye=Decimal(v)) for c, v in openings]),
        "jzpz": table("jzpz", [{"volume": "jzpz", "kjqj": "1", "pz_date": day, "pzh": v, "kmdm": a, "jd": side, "rmb": Decimal(amount), ROW_REF: str(i)}
                               for i, (day, v, a, side, amount) in enumerate(LINES)], f", {ROW_REF} string"),
        "pzk": table("pzk", []),
        "xm": table("xm", [dict(xmdm=c, xmmc="Name", xmjb=1) for c in ("C.01", "C.02", "D.01")]),
        "xmye": table("xmye", [dict(kmdm="1122", xmdm=c, ncye=Decimal(v)) for c, v in (("C.01", 200), ("C.02", 100), ("D.01", 200))]),
        "t_itemclass": table("t_itemclass", [dict(fitemclassid=1, fitemid="C."), dict(fitemclassid=2, fitemid="D.")]),
        "t_itemdetail": table("t_itemdetail", [dict(fdetailid=1, f1="C.01", f2="D.01"), dict(fdetailid=2, f1="C.02", f2=" ")]),
        "t_fzye": table("t_fzye", [dict(fdetailid=1, kmdm="1122", ncye=Decimal(200)), dict(fdetailid=2, kmdm="1122", ncye=Decimal(100))]),
        "statement_templates": table("statement_templates", [
            dict(pack="main", fscode=c, fsname=n, fstype=1, tbtype=1, ismx=leaf, kmsx="1", yefx=side, tbgrouping="", aliases=a)
            for c, n, leaf, side, a in TEMPLATE]),
    }
    return Conversion(Books(spark, frames=frames))


def test_it_converts(ledger):
    assert [tuple(r) for r in ledger.outcomes().collect()] == [(1, "loaded", None, 8, 9, 3)]


def test_accounts(ledger):
    found = {r.account_code: (int(r.opening), r.parent_code, r.syjz, r.types) for r in ledger.finished_accounts().collect()}
    assert found == {"1002": (500, None, 0, ""), "100201": (500, "1002", 0, ""), "1122": (300, None, 0, "C.;D."), "4103": (-800, None, 2, ""),
                     "6001": (0, None, 1, ""), "600101": (0, "6001", 1, ""), "60010101": (0, "600101", 1, ""), "9999": (0, None, 0, "")}


def test_journal(ledger):
    rows = sorted(ledger.finished_journal().collect(), key=lambda r: r.line_id)
    assert [(int(r.debit), int(r.credit), r.direction, int(r.signed_amount), r.entry_no, r.entry_type) for r in rows] == [
        (100, 0, 1, 100, 1, 1), (0, 100, -1, -100, 1, 1), (-20, 0, -1, 20, 2, 1), (0, -20, -1, 20, 2, 1),
        (80, 0, 1, 80, 3, 2), (0, 80, -1, -80, 3, 2), (15, 0, 1, 15, 4, 1), (15, 0, 1, 15, 4, 1), (0, 30, -1, -30, 4, 1)]
    assert [r.date.isoformat() for r in rows] == [line[0] for line in LINES]
    # The two equal lines share a fingerprint, no others do.
    assert rows[6].fingerprint == rows[7].fingerprint and len({r.fingerprint for r in rows}) == 8


def test_trial_balance_and_dimensions(ledger):
    balance = ledger.trial_balance()
    assert {r.account_code: (r.fscode, r.yefx, r.grouping) for r in balance.collect()} == {
        "1002": ("51100", 1, "51100"), "100201": ("51100", 1, "1002"), "1122": ("53200YZ", 1, "53200YZ"), "4103": ("74100", -1, "74100"),
        "6001": ("81100", -1, "81100"), "600101": ("81100", -1, "6001"), "60010101": ("81100", -1, "600101"), "9999": ("", 1, "")}
    assert ledger.links.count() == 3
    found = map_dimension_balances(ledger.balances, balance).collect()
    assert {(r.item_code, int(r.opening), r.fscode) for r in found} == {("C.01", 200, "53200YZ"), ("C.02", 100, "53200YZ"), ("D.01", 200, "53200YZ")}
