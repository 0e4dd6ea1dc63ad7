"""Publishing jobs agree with their SQL definitions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerforge.operators import publish as O
from ledgerforge.operators.catalog import DEDUPE_UPLOADS_SQL, dedupe_uploads
from ledgerforge.operators.dimensions import FINGERPRINT_LINKS_SQL
from ledgerforge.operators.journal import FINGERPRINTED_LINES_SQL
from ledgerforge.plans.convert import CONVERT_UPLOADS_SQL, conversion_outcomes
from ledgerforge.sources.books import Books


def _drop(cols):
    return lambda s, r, job: job(s, r).drop(*cols)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def publish_one_by_one(con):
    """Rows (xid, debit, credit) by (project, table) after applying each request in turn."""
    def rows_by_upload(sql):
        found = defaultdict(list)
        for xid, *row in con.sql(sql).fetchall():
            found[xid].append(row)
        return found

    lines = rows_by_upload(f"SELECT xid, fingerprint, date, debit, credit FROM ({FINGERPRINTED_LINES_SQL})")
    links = rows_by_upload(f"SELECT xid, fingerprint, NULL, NULL, NULL FROM ({FINGERPRINT_LINKS_SQL})")
    bounds = rows_by_upload(f"SELECT xid, periodbegindate, periodenddate FROM ({DEDUPE_UPLOADS_SQL})")
    loaded = {x for (x,) in con.sql(f"SELECT xid FROM ({CONVERT_UPLOADS_SQL}) WHERE status = 'loaded'").fetchall()}
    requests = con.sql("SELECT DISTINCT requested_at, request_id, xid, projectid, coalesce(periodtype, 0) FROM publish_requests ORDER BY 1, 2")
    held = defaultdict(list)
    for _, _, xid, project, role in requests.fetchall():
        if project is None or xid not in loaded or role not in (0, 1, -1):
            continue
        begin, end = bounds[xid][0]
        dated = [r for r in lines[xid] if r[1] and end]
        if role == 0:
            held[project, "journal"] = [(xid, *r) for r in dated if r[1] <= end and (begin is None or r[1] > begin)]
            held[project, "links"] = [(xid, *r) for r in links[xid]]
            continue
        chosen = [r for r in dated if r[1] > end] if role == 1 else lines[xid]
        for table, rows in (("journal_subsequent" if role == 1 else "journal_prior", chosen), ("links", links[xid])):
            known = {r[1] for r in held[project, table]}
            held[project, table] += [(xid, *r) for r in rows if r[0] not in known]
    return held


def test_versions_of_a_line_that_goes_and_returns(spark):
    """Made-up uploads of one set of books: a line is missing from the third of four; an upload without lines doesn't count."""
    catalog = spark.createDataFrame([(x, "p", 0, "2024 ") for x in (1, 2, 3, 4, 5)] + [(9, "p", -1, "2024")],
                                    "xid long, projectid string, periodtype int, ztyear string")
    held = {"stays": [1, 2, 4, 5], "returns": [1, 2, 5], "new": [5], "gone": [2], "other books": [9]}
    lines = spark.createDataFrame([(x, f, None, "1", 1, 0) for f, xids in held.items() for x in xids + xids[:1]],
                                  "xid long, fingerprint string, date date, account_code string, debit int, credit int")
    found = sorted((r.fingerprint, r.first_xid, r.last_xid, r.gone_xid) for r in O.version_journal_lines(lines, catalog).collect())
    assert found == [("gone", 2, 2, 4), ("new", 5, 5, None), ("other books", 9, 9, None), ("returns", 1, 2, 4), ("returns", 5, 5, None),
                     ("stays", 1, 5, None)]
