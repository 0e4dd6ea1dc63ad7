"""Export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerforge.plans.convert import verify_uploads
from ledgerforge.session import work_path
from ledgerforge.sinks.json_export import read_json_lines, to_json_records, write_json_lines


def export_json(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Verification findings written as JSON lines (nulls kept) and read back:
    xid, json."""
    path = out_path or work_path(spark, "findings-json")
    findings = verify_uploads(spark, root).select("xid", "rule", "subject", "lines", "difference")
    write_json_lines(to_json_records(findings), path)
    return read_json_lines(spark, path, "xid")
