"""Quality, profiling and upload-comparison jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.operators import dimensions as dim_ops
from ledgerforge.operators import journal as jnl_ops
from ledgerforge.operators import quality as ops
from ledgerforge.plans.dimensions import links_of
from ledgerforge.plans.journal import journal_of, periods_of
from ledgerforge.sources.books import Books


def fingerprints_of(books: Books) -> DataFrame:
    return jnl_ops.with_fingerprint(journal_of(books))


def check_balance_only(spark: SparkSession, root: str) -> DataFrame:
    """xid, accepted for uploads without a main journal."""
    b = Books(spark, root)
    return ops.check_balance_only(b.jzpz, b.km, b.kmye)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """xid, table_name, rule, subject, rows."""
    b = Books(spark, root)
    dated = jnl_ops.derive_posting_dates(jnl_ops.union_journals(b.jzpz, b.pzk),
                                         jnl_ops.journal_layouts(b.jzpz), periods_of(b))
    return ops.check_constraints(b.km, dated)


def check_all_constraints(spark: SparkSession, root: str) -> DataFrame:
    """xid, table_name, rule, subject (a list), rows, for all canonical tables."""
    b = Books(spark, root)
    links = links_of(b)
    tables = {"dimension_types": dim_ops.dimension_types(b.t_itemclass), "dimension_items": dim_ops.dimension_items(b.xm),
              "links": links, "dimension_balances": dim_ops.dimension_balances(links, b.xm, b.xmye)}
    found = check_constraints(spark, root).withColumn("subject", F.array("subject"))
    for name, (key, required) in ops.TABLE_RULES.items():
        found = found.unionByName(ops.check_rules(name, tables[name], key, required))
    return found


def profile_layouts(spark: SparkSession, root: str) -> DataFrame:
    """xid, has_journal, full_dates, has_detail, has_items, has_dimensions."""
    b = Books(spark, root)
    return ops.profile_layouts(b.jzpz, b.xm, b.xmye, b.t_itemclass, b.km, b.kmye)


def coerce_raw_types(spark: SparkSession, root: str) -> DataFrame:
    """The raw journal with staging types."""
    return ops.coerce_raw_types(Books(spark, root).jzpz)


def duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """xid, group_id, size for uploads with identical journals."""
    return ops.duplicate_uploads(fingerprints_of(Books(spark, root)).select("xid", "fingerprint"))


def near_duplicate_uploads(spark: SparkSession, root: str) -> DataFrame:
    """xid_a, xid_b, similarity for highly similar journals."""
    return ops.near_duplicate_uploads(fingerprints_of(Books(spark, root)).select("xid", "fingerprint"))


def approx_entry_counts(spark: SparkSession, root: str) -> DataFrame:
    """xid, entries, fingerprints (estimates)."""
    return ops.approx_entry_counts(fingerprints_of(Books(spark, root)))
