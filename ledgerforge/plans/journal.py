"""Journal jobs: volumes, dates, amounts, fingerprints, entries and turnovers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.operators import accounts as acc_ops
from ledgerforge.operators import catalog as cat_ops
from ledgerforge.operators import journal as ops
from ledgerforge.schemas import JOURNAL_COLUMNS
from ledgerforge.sources.books import Books


def periods_of(books: Books) -> DataFrame:
    return cat_ops.fiscal_periods(cat_ops.dedupe_uploads(books.uploads))


def journal_of(books: Books) -> DataFrame:
    """Canonical journal lines of every upload in ``books``."""
    return ops.conform_journal(books.jzpz, books.pzk, periods_of(books))


def account_classes_of(books: Books) -> DataFrame:
    acc = acc_ops.build_accounts(books.km, books.kmye)
    return acc_ops.inherit_classes(acc_ops.resolve_parents(acc), acc_ops.classify_accounts(acc))


def _dated(books: Books) -> DataFrame:
    lines = ops.union_journals(books.jzpz, books.pzk)
    return ops.derive_posting_dates(lines, ops.journal_layouts(books.jzpz), periods_of(books))


def union_journals(spark: SparkSession, root: str) -> DataFrame:
    """The kept raw journal lines, with the raw journal columns."""
    b = Books(spark, root)
    return ops.union_journals(b.jzpz, b.pzk).select(*JOURNAL_COLUMNS)


def derive_posting_dates(spark: SparkSession, root: str) -> DataFrame:
    """xid, volume, incno, pzh, kmdm, date, period."""
    return _dated(Books(spark, root)).select(*ops.LINE_KEY, "date", "period")


def split_debit_credit(spark: SparkSession, root: str) -> DataFrame:
    """xid, volume, incno, pzh, kmdm, debit, credit, debit_qty, credit_qty."""
    b = Books(spark, root)
    return ops.split_debit_credit(ops.union_journals(b.jzpz, b.pzk)).select(
        *ops.LINE_KEY, "debit", "credit", "debit_qty", "credit_qty")


def sign_amounts(spark: SparkSession, root: str) -> DataFrame:
    """xid, volume, incno, pzh, kmdm, direction, signed_amount."""
    b = Books(spark, root)
    return ops.sign_amounts(ops.union_journals(b.jzpz, b.pzk)).select(*ops.LINE_KEY, "direction",
                                                                       "signed_amount")


def conform_journal(spark: SparkSession, root: str) -> DataFrame:
    """The canonical journal (columns of ``ops.CONFORMED_COLUMNS``)."""
    return journal_of(Books(spark, root)).select(*ops.CONFORMED_COLUMNS)


def fingerprint_lines(spark: SparkSession, root: str) -> DataFrame:
    """xid, line_id, fingerprint."""
    return ops.with_fingerprint(journal_of(Books(spark, root))).select("xid", "line_id", "fingerprint")


def number_entries(spark: SparkSession, root: str) -> DataFrame:
    """xid, date, voucher_key, entry_no, lines."""
    return ops.number_entries(journal_of(Books(spark, root)))


def classify_entries(spark: SparkSession, root: str) -> DataFrame:
    """xid, date, voucher_key, entry_type."""
    b = Books(spark, root)
    return ops.classify_entries(journal_of(b), account_classes_of(b))


def entry_summary(spark: SparkSession, root: str) -> DataFrame:
    """xid, date, voucher_key, entry_no, entry_type, lines, debit, credit, balanced."""
    b = Books(spark, root)
    return ops.entry_summary(journal_of(b), account_classes_of(b))


def monthly_turnover(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, period, debit, credit, net, lines."""
    return ops.monthly_turnover(journal_of(Books(spark, root)))


def account_turnover(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, debit, credit for known accounts up to the period end."""
    b = Books(spark, root)
    return ops.account_turnover(journal_of(b), acc_ops.build_accounts(b.km, b.kmye), periods_of(b))


def entry_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """xid, period, entry_type, entries, lines, debit, credit, unbalanced."""
    b = Books(spark, root)
    return ops.entry_type_summary(ops.entry_summary(journal_of(b), account_classes_of(b)))
