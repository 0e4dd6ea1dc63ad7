"""Statement mapping and trial-balance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.operators import accounts as acc_ops
from ledgerforge.operators import statements as ops
from ledgerforge.plans.journal import journal_of, periods_of
from ledgerforge.sources.books import Books


def mapping_of(books: Books) -> DataFrame:
    return ops.map_by_alias(acc_ops.build_accounts(books.km, books.kmye), books.statement_templates)


def trial_balance_of(books: Books) -> DataFrame:
    acc = acc_ops.build_accounts(books.km, books.kmye)
    return ops.trial_balance(acc, ops.map_by_alias(acc, books.statement_templates),
                             acc_ops.resolve_parents(acc))


def statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """xid and the template columns of pack 'main' for every upload with accounts."""
    b = Books(spark, root)
    return ops.statement_lines(b.statement_templates, b.km)


def map_by_name(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, account_name, fscode, yefx, kmsx."""
    b = Books(spark, root)
    return ops.map_by_name(acc_ops.build_accounts(b.km, b.kmye), b.statement_templates)


def map_by_alias(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, account_name, fscode, yefx, kmsx, source."""
    return mapping_of(Books(spark, root))


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """The opening trial balance (``ops.TRIAL_BALANCE_COLUMNS``)."""
    return trial_balance_of(Books(spark, root))


def trial_balance_with_movements(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, fscode, opening, debit, credit, closing."""
    b = Books(spark, root)
    acc = acc_ops.build_accounts(b.km, b.kmye)
    return ops.trial_balance_with_movements(acc, trial_balance_of(b), journal_of(b), periods_of(b))


def statement_rollup(spark: SparkSession, root: str) -> DataFrame:
    """xid, fscode, total, accounts."""
    b = Books(spark, root)
    lines = ops.statement_lines(b.statement_templates, b.km)
    return ops.statement_rollup(lines, trial_balance_of(b), b.statement_templates)


def unmapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, account_name, opening, lines."""
    b = Books(spark, root)
    acc = acc_ops.build_accounts(b.km, b.kmye)
    return ops.unmapped_accounts(acc, ops.map_by_alias(acc, b.statement_templates), journal_of(b))


def multi_mapped_accounts(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, fscodes, rows."""
    return ops.multi_mapped_accounts(trial_balance_of(Books(spark, root)))


def statement_movements(spark: SparkSession, root: str) -> DataFrame:
    """xid, fscode, opening, debit, credit, closing, accounts per statement line."""
    b = Books(spark, root)
    lines = ops.statement_lines(b.statement_templates, b.km)
    return ops.statement_movements(lines, trial_balance_of(b), journal_of(b), periods_of(b), b.statement_templates)


def account_activity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, fscode, opening of accounts with a balance and no movement."""
    return ops.account_activity_gaps(trial_balance_with_movements(spark, root))
