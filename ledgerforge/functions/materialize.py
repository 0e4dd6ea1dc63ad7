"""Materialising an intermediate that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerforge.session import ensure_checkpoint_dir, work_path

# Rows of one project or upload that a task compares and writes to one file.
PART_ROWS = 200_000


def pin(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one expensive intermediate (fingerprinted lines, per-upload
    fingerprint counts) feeds several joins of the same job: without it each
    branch recomputes the whole lineage from the raw scan. A reliable
    checkpoint also survives lost executors, unlike a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it from there.

    For intermediates as long as the journal: a checkpoint keeps rows as they
    are in memory, several times the size of their compressed columns.
    """
    path = work_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
