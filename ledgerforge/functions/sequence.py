"""Ordered numbering within groups that does not put a whole group in one task.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of
a group to a single task. One upload can hold a third of all journal rows,
so instead the rows are range-partitioned on ``(g, o)`` by a global sort,
numbered by position (partition offset plus index within the partition),
and each group's first position is subtracted. Range partitioning splits a
hot group over many tasks; only small per-partition and per-group tables
are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import store

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33
_ROW_MASK = (1 << _PART_SHIFT) - 1


def number_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                  name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given order.

    Rows that tie on ``group_cols + order_cols`` get distinct numbers in an
    unspecified order, as ``row_number`` would give them; callers number
    distinct keys when they need a dense rank.
    """
    ordered = (df.orderBy(*[F.col(g).asc_nulls_last() for g in group_cols], *order_cols)
               .withColumn("_seq_mid", F.monotonically_increasing_id()))
    # Materialise the positions once: a recomputed sort could place ties or
    # partition bounds differently in the two branches below.
    ordered = store(ordered)
    ordered = ordered.withColumn("_seq_p", F.shiftright("_seq_mid", _PART_SHIFT))
    per_part = ordered.groupBy("_seq_p").agg(F.count(F.lit(1)).alias("_seq_n"))
    # One row per partition: a global window over it is bounded by the partition count.
    offsets = per_part.select(
        "_seq_p",
        F.coalesce(F.sum("_seq_n").over(
            Window.orderBy("_seq_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_seq_off"))
    pos = (ordered.join(F.broadcast(offsets), "_seq_p")
           .withColumn("_seq_g", F.col("_seq_off") + F.col("_seq_mid").bitwiseAND(F.lit(_ROW_MASK))))
    # First position of each group inside each partition, then of the group.
    keys = [f"_seq_k{i}" for i in range(len(group_cols))]
    starts_pg = (pos.groupBy("_seq_p", *[F.col(g).alias(k) for g, k in zip(group_cols, keys)])
                 .agg(F.min("_seq_g").alias("_seq_gmin")))
    group_start = (starts_pg.groupBy(*[F.col(k).alias(k + "g") for k in keys])
                   .agg(F.min("_seq_gmin").alias("_seq_g0")))
    starts = starts_pg.join(group_start, [F.col(k).eqNullSafe(F.col(k + "g")) for k in keys])
    starts = starts.select(F.col("_seq_p").alias("_seq_pk"), *keys, "_seq_g0")
    cond = [F.col("_seq_p") == F.col("_seq_pk")] + [F.col(g).eqNullSafe(F.col(k))
                                                    for g, k in zip(group_cols, keys)]
    out = pos.join(F.broadcast(starts), cond).select(
        *[F.col(c) for c in df.columns],
        (F.col("_seq_g") - F.col("_seq_g0") + 1).alias(name))
    return out
