"""Sub-ledger dimension jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.operators import dimensions as ops
from ledgerforge.operators import journal as jnl
from ledgerforge.plans.journal import periods_of
from ledgerforge.plans.statements import trial_balance_of
from ledgerforge.sources.books import Books


def links_of(books: Books) -> DataFrame:
    return ops.unpivot_dimensions(books.t_itemdetail, books.t_fzye, books.t_itemclass, periods_of(books))


def balances_of(books: Books) -> DataFrame:
    return ops.dimension_balances(links_of(books), books.xm, books.xmye)


def dimension_types(spark: SparkSession, root: str) -> DataFrame:
    """xid, class_id, type_code, type_name."""
    return ops.dimension_types(Books(spark, root).t_itemclass)


def dimension_items(spark: SparkSession, root: str) -> DataFrame:
    """xid, type_code, item_code, item_name, level, is_leaf, parent_code."""
    return ops.dimension_items(Books(spark, root).xm)


def dimension_parents(spark: SparkSession, root: str) -> DataFrame:
    """xid, type_code, item_code, level, parent_code."""
    return ops.dimension_parents(ops.dimension_items(Books(spark, root).xm))


def unpivot_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Dimension links: xid, account_code, item_code, opening, debit, credit, fdetailid,
    class_id, data_type, data_year."""
    return links_of(Books(spark, root))


def fingerprint_links(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, item_code, fdetailid, data_year, fingerprint."""
    return ops.with_link_fingerprint(links_of(Books(spark, root))).select(
        "xid", "account_code", "item_code", "fdetailid", "data_year", "fingerprint")


def dimension_balances(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, item_code, item_name, opening, grouping."""
    return balances_of(Books(spark, root))


def map_dimension_balances(spark: SparkSession, root: str) -> DataFrame:
    """Dimension balances with fscode, yefx, kmsx and status."""
    b = Books(spark, root)
    return ops.map_dimension_balances(balances_of(b), trial_balance_of(b))


def fill_blanks(spark: SparkSession, root: str) -> DataFrame:
    """xid, item_code, item_name with blank names replaced by the code."""
    return ops.item_names_filled(Books(spark, root).xm)


def unknown_item_balances(spark: SparkSession, root: str) -> DataFrame:
    """xid, account_code, item_code, problem, rows, opening."""
    b = Books(spark, root)
    return ops.unknown_item_balances(b.xmye, b.xm, b.km)


def orphan_detail_lines(spark: SparkSession, root: str) -> DataFrame:
    """xid, fdetailid, lines, amount."""
    b = Books(spark, root)
    return ops.orphan_detail_lines(jnl.union_journals(b.jzpz, b.pzk), b.t_itemdetail)
