"""Dimension and statement jobs agree with their SQL definitions."""

from __future__ import annotations

import pytest

from ledgerforge.operators import dimensions as D
from ledgerforge.operators import statements as S
from ledgerforge.plans import dimensions as PD
from ledgerforge.plans import statements as PS
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (PD.dimension_types, D.DIMENSION_TYPES_SQL),
    (PD.dimension_items, D.DIMENSION_ITEMS_SQL),
    (PD.dimension_parents, D.DIMENSION_PARENTS_SQL),
    (PD.unpivot_dimensions, D.UNPIVOT_DIMENSIONS_SQL),
    (PD.fingerprint_links, D.FINGERPRINT_LINKS_SQL),
    (PD.dimension_balances, D.DIMENSION_BALANCES_SQL),
    (PD.fill_blanks, D.FILL_BLANKS_SQL),
    (PD.unknown_item_balances, D.UNKNOWN_ITEM_BALANCES_SQL),
    (PD.orphan_detail_lines, D.ORPHAN_DETAIL_LINES_SQL),
    (PD.map_dimension_balances, S.MAP_DIMENSION_BALANCES_SQL),
    (PS.statement_lines, S.STATEMENT_LINES_SQL),
    (PS.map_by_name, S.MAP_BY_NAME_SQL),
    (PS.map_by_alias, S.MAP_BY_ALIAS_SQL),
    (PS.trial_balance, S.TRIAL_BALANCE_SQL),
    (PS.trial_balance_with_movements, S.TRIAL_BALANCE_WITH_MOVEMENTS_SQL),
    (PS.statement_rollup, S.STATEMENT_ROLLUP_SQL),
    (PS.unmapped_accounts, S.UNMAPPED_ACCOUNTS_SQL),
    (PS.multi_mapped_accounts, S.MULTI_MAPPED_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_statement_movements_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(PS.statement_movements(spark, root), duck(root), S.STATEMENT_MOVEMENTS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_account_activity_gaps_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(PS.account_activity_gaps(spark, root), duck(root), S.ACCOUNT_ACTIVITY_GAPS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_movement_openings_equal_the_rollup(spark, request, which):
    root = request.getfixturevalue(which)
    moved = PS.statement_movements(spark, root).select("xid", "fscode", "opening", "accounts")
    rolled = PS.statement_rollup(spark, root)
    assert sorted(map(tuple, moved.collect())) == sorted(map(tuple, rolled.collect()))
