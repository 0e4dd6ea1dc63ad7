"""Content fingerprints of rows.

Each field is written as text and framed as ``N`` for null or
``<length>:<text>`` otherwise, the frames are concatenated and hashed with
SHA-1. The framing keeps null apart from empty text and stops two
different rows from concatenating to the same string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def framed(text: Column) -> Column:
    """``N`` for null, else ``<length>:<text>`` of a text column."""
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def fingerprint(*cols: Column) -> Column:
    """Lower-case hex SHA-1 of the framed fields, in the given order.

    For wide rows prefer ``with_fingerprint_column``, which renders each
    field as text once before framing.
    """
    return F.sha1(F.concat(*[framed(c.cast("string")) for c in cols]).cast("binary"))


def with_fingerprint_column(df: DataFrame, fields: list[str], name: str = "fingerprint") -> DataFrame:
    """Add ``name``: the fingerprint of ``fields``.

    One expression with no intermediate aliases: repeated casts are shared
    by code generation, and the optimizer's constraint inference stays
    small (aliasing every field as text makes it grow combinatorially).
    """
    return df.withColumn(name, fingerprint(*[F.col(c) for c in fields]))
