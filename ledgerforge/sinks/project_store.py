"""Audit-project target tables, partitioned by project.

Publishing replaces projects' partitions (current period) or appends rows
whose fingerprint the project does not hold yet (prior and subsequent
periods, re-uploads). Only the written projects' partitions change, and any
number of projects is written at once. Plain Parquet gives no multi-table
transaction: each write is repeatable, one writer per project is assumed,
and the catalog status is written last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.sinks.ledger_store import LedgerStore

# Tables a current-period publish replaces, in publishing order.
REPLACED_TABLES = ["fiscal_periods", "dimension_types", "dimension_items", "accounts", "journal",
                   "links", "dimension_balances", "trial_balance"]


class ProjectStore(LedgerStore):
    """Target tables keyed by ``projectid``."""

    #: Appended lines and links lack some columns of those that a current-period publish writes.
    mixed_columns = True

    def __init__(self, spark: SparkSession, base: str):
        super().__init__(spark, base, key="projectid", key_type="string")

    def project_rows(self, table: str, project: str) -> DataFrame | None:
        if not self.exists(table):
            return None
        return self.read(table).filter(F.col("projectid") == project)

    def fingerprints(self, table: str, project: str, where=None) -> DataFrame:
        """Distinct fingerprints a project's table holds (empty when none)."""
        rows = self.project_rows(table, project)
        if rows is None:
            return self.spark.createDataFrame([], "fingerprint string")
        if where is not None:
            rows = rows.filter(where)
        return rows.select("fingerprint").distinct()

    def replace_project(self, table: str, df: DataFrame, project: str) -> None:
        ledgers = self.spark.createDataFrame([(project,)], "projectid string")
        self.replace_ledgers(table, df.withColumn("projectid", F.lit(project)), ledgers)

    def append_rows(self, table: str, df: DataFrame, project: str) -> None:
        self.add_rows(table, df.withColumn("projectid", F.lit(project)))

    def rows_of(self, table: str, projects: DataFrame) -> DataFrame:
        """The rows of ``projects`` in a table; Spark skips the partitions of all others."""
        # Only a side that is filtered by a comparison prunes partitions.
        chosen = projects.select("projectid").distinct().filter("projectid >= ''")
        return self.read(table).join(chosen, "projectid", "left_semi")

    def held_by(self, table: str, projects: DataFrame) -> DataFrame | None:
        """projectid and fingerprint of the rows that ``projects`` hold in a table; None when there is no table."""
        return self.rows_of(table, projects).select("projectid", "fingerprint") if self.exists(table) else None

    def append_unknown(self, table: str, rows: DataFrame, compared: Column | None = None,
                       compared_columns: Sequence[str] = ()) -> DataFrame:
        """Append the rows of any projects whose fingerprint their project's
        table does not hold, and return them.

        ``compared`` restricts which stored rows count, as a condition on the
        stored row (``held``, of which it may use ``compared_columns``) and
        the new one (``new``). The rows are fixed
        before the write, so a repeated call appends nothing.
        """
        if self.exists(table):
            on = ((F.col("new.projectid") == F.col("held.projectid"))
                  & (F.col("new.fingerprint") == F.col("held.fingerprint")))
            on = on if compared is None else on & compared
            rows = pin(rows)
            held = self.rows_of(table, rows).select("projectid", "fingerprint", *compared_columns)
            rows = rows.alias("new").join(held.alias("held"), on, "left_anti")
        rows = pin(rows)
        self.add_rows(table, rows)
        return rows
