"""Chart-of-accounts jobs agree with their SQL definitions."""

from __future__ import annotations

import pytest

from ledgerforge.operators import accounts as A
from ledgerforge.plans import accounts as P
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    (P.build_accounts, A.BUILD_ACCOUNTS_SQL),
    (P.resolve_parents, A.RESOLVE_PARENTS_SQL),
    (P.classify_accounts, A.CLASSIFY_ACCOUNTS_SQL),
    (P.inherit_classes, A.INHERIT_CLASSES_SQL),
    (P.account_closure, A.ACCOUNT_CLOSURE_SQL),
    (P.account_subtree, A.ACCOUNT_SUBTREE_SQL),
    (P.account_dimension_types, A.ACCOUNT_DIMENSION_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_accounts_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_closing_class_last_rule_wins(spark):
    # made-up names for the test
    df = spark.createDataFrame([(1, "A", "本年利润分配", 1), (1, "B", "销售费用-运费", 1),
                                (1, "C", "现金", 1), (1, "D", None, 1)],
                               "xid long, account_code string, account_name string, level int")
    got = {r.account_code: r.syjz for r in A.classify_accounts(df).collect()}
    assert got == {"A": 2, "B": 1, "C": 0, "D": 0}
