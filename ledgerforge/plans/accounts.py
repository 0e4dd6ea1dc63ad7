"""Chart-of-accounts jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.operators import accounts as ops
from ledgerforge.sources.books import Books


def accounts_of(books: Books) -> DataFrame:
    return ops.build_accounts(books.km, books.kmye)


def build_accounts(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, account_name, level, is_leaf, opening, debit, credit, opening_qty."""
    return accounts_of(Books(spark, root))


def resolve_parents(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, level, parent_code, status."""
    return ops.resolve_parents(accounts_of(Books(spark, root)))


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, account_name, syjz for level-1 accounts."""
    return ops.classify_accounts(accounts_of(Books(spark, root)))


def inherit_classes(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, level, syjz for every account."""
    acc = accounts_of(Books(spark, root))
    return ops.inherit_classes(ops.resolve_parents(acc), ops.classify_accounts(acc))


def account_closure(spark: SparkSession, root: str) -> DataFrame:
    """xid, ancestor_code, descendant_code, distance."""
    return ops.account_closure(ops.resolve_parents(accounts_of(Books(spark, root))))


def account_subtree(spark: SparkSession, root: str, root_name: str = ops.PRIOR_YEAR_ADJUSTMENT) -> DataFrame:
    """xid, account_code, root_code, depth below each prior-year adjustment account."""
    acc = accounts_of(Books(spark, root))
    return ops.account_subtree(acc, ops.resolve_parents(acc), root_name)


def account_dimension_types(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, types, type_count."""
    b = Books(spark, root)
    return ops.account_dimension_types(accounts_of(b), b.xmye, b.xm, b.t_itemclass)
