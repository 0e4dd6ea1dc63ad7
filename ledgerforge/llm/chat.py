"""Chat logs as training text, without the snapshots that a later log contains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and the rendered text of every conversation that no other one contains from its start on.

    A chat that is logged after each answer leaves a row of snapshots, each a
    prefix of the next. A rolling hash of the turns so far (role, text and
    place) marks every prefix; a conversation whose own hash is a proper prefix
    of another is dropped by an anti-join. Of equal conversations the smallest
    conv_id stays.

    Turns are taken by ``turn``, then role and text; a turn that is logged
    twice counts once. A null role is rendered as ``unknown``, a null text as
    empty; rows without a conv_id form one conversation.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.withColumn("place", F.row_number().over(so_far))
    marks = [F.xxhash64(F.lit(seed), "place", "role", "text") for seed in (1, 2)]
    rolling = turns.select("conv_id", "place", *[F.bit_xor(m).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"mark{i}")
                                                 for i, m in enumerate(marks)],
                           F.lead("place").over(so_far).isNull().alias("is_last"))
    same = ["place", "mark0", "mark1"]
    longer = rolling.filter(~F.col("is_last")).select(*same).distinct()
    whole = rolling.filter("is_last").groupBy(*same).agg(F.min("conv_id").alias("kept"))
    kept = whole.join(longer, same, "left_anti").select("kept")
    found = turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")
    return found.groupBy("conv_id").agg(F.count("*").alias("n_turns"),
                                        rendered(F.array_sort(F.collect_list(F.struct("place", "role", "text")))).alias("text"))


def rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")
