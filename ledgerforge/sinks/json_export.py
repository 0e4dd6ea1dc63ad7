"""JSON records with every field present, nulls included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON object of all its columns in order, null fields
    written as null and non-ASCII text kept; ``key`` is carried alongside."""
    js = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    cols = [F.col(key)] if key else []
    return df.select(*cols, js.alias("json"))


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write the ``json`` column as JSON-lines text files."""
    records.select(F.col("json").alias("value")).write.mode("overwrite").text(path)


def read_json_lines(spark, path: str, key: str, key_type: str = "bigint") -> DataFrame:
    """Read JSON-lines files back as (key, json)."""
    text = spark.read.text(path)
    return text.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key),
                       F.col("value").alias("json"))
