"""Declared schemas of the raw upload tables.

Raw books keep their source column names. Money and quantities are
decimal(19,3); other raw fields are text unless typed here.
"""

from __future__ import annotations

RAW_SCHEMAS: dict[str, str] = {
    "uploads": (
        "xid bigint, customid string, customname string, filename string, ztid string, "
        "ztname string, ztyear string, beginmonth string, endmonth string, pzbegindate string, "
        "pzenddate string, mounttype string, mounttime string, currency string, filesize bigint, "
        "uploaduser string, uploadtime timestamp_ntz, unpackagedate timestamp_ntz, datastatus int, "
        "periodtype int, periodbegindate date, periodenddate date, projectid string, clientid string"),
    "upload_log": (
        "xid bigint, outcome string, errmsg string, xgroup string, logged_at timestamp_ntz, "
        "datastatus int, projectid string"),
    "km": "xid bigint, kmdm string, kmmc string, kmjb int, ismx int, xmhs string",
    "kmye": ("xid bigint, kmdm string, ncye decimal(19,3), jfje1 decimal(19,3), "
             "dfje1 decimal(19,3), ncsl decimal(19,3)"),
    "jzpz": (
        "xid bigint, volume string, incno int, pzh string, fjzs int, kmdm string, zy string, "
        "jd string, rmb decimal(19,3), sl decimal(19,3), sr string, dfkm string, wbdm string, "
        "wbje decimal(19,3), hl decimal(19,3), fdetailid bigint, kjqj string, pz_date string, "
        "pzrq string"),
    "pzk": "xid bigint, pzk_tablename string",
    "xm": "xid bigint, xmdm string, xmmc string, xmjb int, xmmx int",
    "xmye": "xid bigint, kmdm string, xmdm string, ncye decimal(19,3)",
    "t_itemclass": "xid bigint, fitemclassid int, fitemid string, fname string",
    "t_itemdetail": ("xid bigint, fdetailid bigint, f1 string, f2 string, f3 string, f4 string, "
                     "f5 string, f6 string"),
    "t_fzye": ("xid bigint, fdetailid bigint, kmdm string, ncye decimal(19,3), "
               "jfje1 decimal(19,3), dfje1 decimal(19,3)"),
    "statement_templates": (
        "pack string, fscode string, fsname string, fstype int, tbtype int, ismx int, "
        "kmsx string, yefx int, tbgrouping string, aliases array<string>"),
}


def _fields(table: str) -> dict[str, str]:
    """Column names and types of a raw table, in declared order."""
    found, depth, start, ddl = {}, 0, 0, RAW_SCHEMAS[table]
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            name, kind = ddl[start:i].strip().split(" ", 1)
            found[name] = kind
            start = i + 1
    return found


def columns_of(table: str) -> list[str]:
    """Column names of a raw table, in declared order."""
    return list(_fields(table))


def type_of(table: str, column: str) -> str:
    return _fields(table)[column]


def schema_of(table: str) -> str:
    """DDL schema string of a raw table, accepted by ``DataFrameReader.schema``."""
    return RAW_SCHEMAS[table]


JOURNAL_COLUMNS = columns_of("jzpz")
