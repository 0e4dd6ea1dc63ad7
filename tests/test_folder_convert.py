"""Conversion of upload folders: outcomes, and the journal of each layout."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerforge.plans import folder_convert
from tests.conftest import duck
from tests.helpers import assert_same

FILES = "file_id long, xid long, path string, fields array<string>, types array<string>"
RECORDS = "file_id long, row_no int, cells array<string>"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_outcomes_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(folder_convert.convert_folders(spark, root), duck(root), folder_convert.CONVERT_FOLDERS_SQL)


def made_up_folders(spark, root):
    """Made-up folders: full layout with a listed volume (1), compact layout (2), and one failure of each kind (3 to 7)."""
    full = ["KJQJ", "pz_date", "pzh", "kmdm", "jd", "rmb", "FDetailID", "Zy"]
    compact = ["rmb", "jd", "kmdm", "pzh", "pzrq"]
    chart, chart_types = ["kmdm", "kmmc", "kmjb"], ["Alpha", "Alpha", "Short"]
    tables = [
        (1, "km.db", chart, chart_types, [["1001", "Cash", "1"], ["5001", "主营业务收入", "1"]]),
        (1, "jzpz.db", full, ["Alpha", "Date", "Alpha", "Alpha", "Alpha", "BCD", "Long", "Memo"],
         [["1", "2023-01-31 00:00:00", "b1 ", "1001", "借", "12.345", "7", "sale"], ["1", "2023-01-31", "B1", "5001 ", "贷", "12.345", None, None],
          ["2", "2023-02-30", None, "1001", "借", "-1", "1.5", ""]]),
        (1, "Jzpz9.db", ["rmb", "jd", "kmdm", "pz_date", "pzh"], ["BCD", "Alpha", "Alpha", "Date", "Alpha"], [["5", "借", "1001", "2023-03-01", "a1"]]),
        (1, "jzpz8.db", full[:2], ["Alpha", "Date"], [["not", "listed"]]),
        (1, "pzk.db", ["pzk_TableName"], ["Alpha"], [["JzpZ9"], ["Jzpz9"], ["Jzpz9"], ["jzpz8"], ["Jzpz"]]),
        (2, "km.db", chart[::-1], chart_types[::-1], [["1", "Cash", "1001"]]),
        (2, "jzpz.db", compact, ["Currency", "Alpha", "Alpha", "Alpha", "Alpha"], [["3", "贷", "1001", "1", "23 7 5"], ["4", "贷", "1001", "1", "231340"]]),
        (4, "km.db", chart, chart_types, [["1001", "Cash", "1"]]),
        (4, "kmye.db", ["kmdm", "ncye"], ["Alpha", "BCD"], [["1001", "0"], ["1001", None]]),
        (5, "km.db", chart, chart_types, [[None, "Cash", "1"]]),
        (5, "kmye.db", ["kmdm", "ncye"], ["Alpha", "BCD"], [["1001", "-2"]]),
        (6, "km.db", chart, chart_types, [["1001", "Cash", "1"], ["200101", "Lone", "2"]]),
        (6, "jzpz.db", compact, ["BCD"], [["3"]]),
        (7, "jzpz.db", compact, ["BCD"], [["3"]]),
        (7, "xm.db", ["xmdm"], ["Alpha"], [["C.1"]]),
        (7, "t_itemclass.db", ["fitemclassid", "fitemid"], ["Long", "Alpha"], [["1", "C."]]),
        (8, "km.db", chart, chart_types, [["1001", "Cash", "1"]])]
    files = [(100 + x, x, f"up/{x}/ztsjbf.ini", [], []) for x in (1, 2, 3, 4, 5, 6, 7)]
    files += [(i, x, f"up/{x}/{name}", fields, types) for i, (x, name, fields, types, _) in enumerate(tables)]
    records = [(i, n + 1, cells) for i, table in enumerate(tables) for n, cells in enumerate(table[4])]
    spark.createDataFrame(files, FILES).write.parquet(f"{root}/upload_files.parquet")
    spark.createDataFrame(records, RECORDS).write.parquet(f"{root}/upload_records.parquet")


def test_journals_of_both_layouts(spark, tmp_path):
    made_up_folders(spark, str(tmp_path))
    store = str(tmp_path / "store")
    outcomes = {r.xid: r for r in folder_convert.convert_folders(spark, str(tmp_path), store).collect()}
    assert {x: r.stage for x, r in outcomes.items()} == {
        1: None, 2: None, 3: "folder", 4: "balance", 5: "accounts", 6: "accounts", 7: "dimensions", 8: "folder"}
    assert tuple(outcomes[1])[3:] == (2, 4, 0, Decimal("16.35"), Decimal("12.35"))
    assert tuple(outcomes[4])[3:] == (0, 0, 0, 0, 0)

    rows = folder_convert.finish_folder_journal(spark, str(tmp_path)).collect()
    assert len({r.line_id for r in rows}) == len(rows) == 6
    found = {(r.xid, r.date, r.voucher_no, r.account_code, r.debit, r.credit, r.direction, r.fdetailid, r.memo, r.entry_no, r.entry_type) for r in rows}
    day, d = dt.date, Decimal
    assert found == {
        (1, day(2023, 1, 31), "b1 ", "1001", d("12.35"), 0, 1, 7, "sale", 3, 1),
        (1, day(2023, 1, 31), "B1", "5001", 0, d("12.35"), -1, None, None, 3, 1),
        (1, None, None, "1001", -1, 0, -1, None, "", 1, 1),
        (1, day(2023, 3, 1), "a1", "1001", 5, 0, 1, None, None, 2, 1),
        (2, day(2023, 7, 5), "1", "1001", 0, 3, -1, -1, None, 1, 1),
        (2, None, "1", "1001", 0, 4, -1, -1, None, 2, 1)}


def test_a_second_run_replaces_nothing_else(spark, tmp_path):
    made_up_folders(spark, str(tmp_path))
    store = str(tmp_path / "store")
    first = folder_convert.convert_folders(spark, str(tmp_path), store).collect()
    again = folder_convert.convert_folders(spark, str(tmp_path), store).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    assert spark.read.parquet(f"{store}/journal").filter("_written is null").count() == 6
