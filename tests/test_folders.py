"""Staging of upload folders and their dimension links."""

from __future__ import annotations

import pytest

from ledgerforge.operators import folders as ops
from ledgerforge.plans import folders
from ledgerforge.sources.files import discover_tables
from tests.conftest import duck
from tests.helpers import assert_same

FILES = "file_id long, xid long, path string, fields array<string>, types array<string>"
RECORDS = "file_id long, row_no int, cells array<string>"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(folders.stage_upload_folders, folders.STAGE_UPLOAD_FOLDERS_SQL),
                                     (folders.link_folder_dimensions, folders.LINK_FOLDER_DIMENSIONS_SQL)],
                         ids=["columns", "links"])
def test_folder_jobs_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_staging_keeps_the_newest_copy_and_the_first_of_equal_fields(spark):
    files = spark.createDataFrame([
        (1, 7, "u7/ZTSJBF.ini", ["line"], ["Memo"]),
        (2, 7, "u7/km.db", ["kmdm"], ["Alpha"]),
        (3, 7, "u7/KM.db", ["Kmdm", "KMDM", "Kmjb", "extra"], ["Alpha", "Alpha", "Short"]),
        (4, 7, "u7/xm.DB", ["xmdm"], ["Alpha"]),
        (5, 7, "u7/xm.db", ["xmdm"], ["Alpha"]),
        (6, 8, "u8/km.db", ["kmdm"], ["Alpha"])], FILES)
    records = spark.createDataFrame([
        (2, 1, ["old"]), (3, 1, ["", "second", "1"]), (3, 2, [None, None, "one", "x"]), (4, 1, ["a"]), (6, 1, ["b"])], RECORDS)
    found = {r.column_name: tuple(r)[3:] for r in ops.staged_columns(ops.stage_records(files, records)).collect()}
    assert found == {"kmdm": ("text", 2, 1, None), "kmjb": ("decimal(19,3)", 2, 1, 1), "extra": ("text", 2, 1, None)}
    assert [r.xid for r in ops.rejected_folders(files).collect()] == [8]


def test_links_take_any_dimension_class(spark):
    files = spark.createDataFrame([
        (1, 7, "ztsjbf.ini", ["line"], ["Memo"]), (2, 7, "t_itemclass.db", ["FItemClassID", "FItemID"], ["Long", "Alpha"]),
        (3, 7, "t_itemdetail.db", ["F14", "FDetailID", "F2"], ["Alpha", "Long", "Alpha"]),
        (4, 7, "t_fzye.db", ["FDetailID", "Kmdm", "Ncye"], ["Long", "Alpha", "BCD"])], FILES)
    records = spark.createDataFrame([
        (2, 1, ["14", " P. "]), (3, 1, ["0", "5", "unlisted class"]), (3, 2, [" ", "6", None]),
        (4, 1, ["5", "1001 ", "2.5"]), (4, 2, ["5", "1002", None]), (4, 3, ["6", "1003", "1"])], RECORDS)
    found = ops.folder_links(ops.stage_records(files, records)).collect()
    assert sorted((r.fdetailid, r.class_id, r.type_code, r.account_code, r.item_code, float(r.opening)) for r in found) == [
        (5, 14, "P.", "1001", "0", 2.5), (5, 14, "P.", "1002", "0", 0.0)]


def test_discovery_reports_kept_files_and_rejected_ledgers(spark):
    """Made-up folders: a good one, one whose manifest is empty, one without a manifest, one without a known table."""
    listed = [("a", "ZtSjbf.INI", 5), ("a", "Km.db", 3), ("a", "bak_JZPZ2.db", 0), ("a", "xm.DB", 4), ("a", "readme.txt", 9), ("a", "users.db", 1),
              ("b", "ztsjbf.ini", 0), ("b", "km.db", 3), ("c", "km.db", 3), ("d", "ztsjbf.ini", 5), ("d", "users.db", 2), ("", "km.db", 1)]
    files = spark.createDataFrame([(ledger, f"up/{ledger}/{name}", name, size) for ledger, name, size in listed],
                                  "ledger string, path string, file_name string, length long")
    assert sorted(map(tuple, discover_tables(files).collect()), key=str) == sorted([
        ("a", "km", "up/a/Km.db", True, None), ("a", "bak_jzpz2", "up/a/bak_JZPZ2.db", True, None), ("b", None, None, False, "no manifest"),
        ("c", None, None, False, "no manifest"), ("d", None, None, False, "no table files")], key=str)


def test_discovery_of_staged_folders(spark, small_dir):
    found = folders.discover_tables(spark, small_dir).collect()
    without = duck(small_dir).sql("""
        SELECT CAST(xid AS VARCHAR) FROM upload_files GROUP BY xid
        HAVING NOT bool_or(lower(path) LIKE '%ztsjbf.ini' AND file_id IN (SELECT file_id FROM upload_records))""")
    assert {x for (x,) in without.fetchall()} == {r.ledger for r in found if r.reason == "no manifest"}
