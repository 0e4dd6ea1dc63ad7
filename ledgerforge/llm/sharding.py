"""Shards of near equal size by histogram sort.

Every document gets a key, and a shard is a range of keys. The borders are
found by counting: each round takes the exact bytes and rows below a set of
candidate borders, over all partitions at once, and the next round puts its
candidates only where a border is still not close enough. Only then are the
rows exchanged, once. What the driver sees is a few hundred counts for each
border, however large the corpus is.
"""

from __future__ import annotations

import math
from bisect import bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin

#: Hexadecimal digits of a key, and by how many of them each round refines the candidates.
KEY_DIGITS, STEP = 48, 2
#: Rows that one task numbers.
PART_ROWS = 1_000_000


def with_keys(docs: DataFrame, keep: list[str]) -> DataFrame:
    """doc_id, the columns to ``keep``, size, text_crc32 and the key: hashes of the text, of the doc_id and of the row's place.

    Equal texts are neighbours in key order, so a group of copies stays
    together unless a border falls into it; even rows that are equal in all
    columns can be parted. Written once, so that every round counts the same
    keys.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(text), F.xxhash64("doc_id"), F.xxhash64(F.monotonically_increasing_id())]
    return pin(docs.select(
        "doc_id", *keep, (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.concat(*[F.lpad(F.hex(h), 16, "0") for h in hashes]).alias("key")))


def find_borders(keyed: DataFrame, measure: Column, count: int, tolerance: float) -> list[str]:
    """``count`` - 1 keys that cut the rows, in key order, into parts with near equal sums of ``measure``.

    Each sum of a border and of what lies below it is within ``tolerance`` of
    an equal share, or else no border is nearer.
    """
    if count < 2:
        return []
    total = keyed.agg(F.sum(measure)).first()[0] or 0
    goals = {i: total * i / count for i in range(1, count)}
    done, digits = {}, STEP
    #: The prefixes in which borders lie, with what is below them.
    inside = {"": 0}
    while goals and total:
        prefix = F.substring("key", 1, digits)
        rows = keyed if "" in inside else keyed.filter(F.substring("key", 1, digits - STEP).isin(list(inside)))
        counted = sorted(map(tuple, rows.groupBy(prefix).agg(F.sum(measure)).collect()))
        starts, below, parent = [], 0, None
        for name, amount in counted:
            if name[:digits - STEP] != parent:
                parent = name[:digits - STEP]
                below = inside[parent]
            starts.append((below, name, amount))
            below += amount
        open_prefixes = {}
        for i, goal in list(goals.items()):
            below, name, amount = starts[bisect_right(starts, goal, key=lambda s: s[0]) - 1]
            over = below + amount - goal
            if min(goal - below, over) <= tolerance * total / count or digits == KEY_DIGITS:
                # The border is the first key of a part: this prefix, or whatever follows all its keys.
                done[i] = name if goal - below <= over else name + "g"
                del goals[i]
            else:
                open_prefixes[name] = below
        inside, digits = open_prefixes, digits + STEP
    return [done[i] for i in sorted(done)]


def place(key: Column, borders: list[str]) -> Column:
    """How many of the sorted ``borders`` are at or below the key, by halving."""
    def between(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(key < borders[middle], between(low, middle)).otherwise(between(middle + 1, high))
    return between(0, len(borders))


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.001, keep: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with its shard (from 0) and its slot (from 0, without gaps) in that shard.

    Columns: doc_id, those to ``keep`` (all others of ``docs`` unless given,
    without any that share a name with the following), size, text_crc32, shard,
    slot. Size is the text's bytes in UTF-8 plus 16. Each border between shards
    is within ``tolerance`` of an equal share from its ideal place, or as near
    as one document allows. Null texts count as empty; rows with null or
    repeated ids, repeated rows and empty texts are dealt like all others. With
    fewer documents than shards some shards stay empty.
    """
    added = ["doc_id", "size", "text_crc32", "key", "shard", "part", "slot"]
    keyed = with_keys(docs, [c for c in (docs.columns if keep is None else keep) if c.lower() not in added])
    keyed = keyed.withColumn("shard", place(F.col("key"), find_borders(keyed, F.col("size"), shards, tolerance)))
    # The last hash spreads a shard evenly over parts that one task can number.
    digits = math.ceil(math.log(max(1, keyed.count() / shards / PART_ROWS), 16))
    keyed = keyed.withColumn("part", F.substring("key", KEY_DIGITS - 15, digits))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = keyed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    first = first.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    numbered = keyed.withColumn("row", F.row_number().over(Window.partitionBy("shard", "part").orderBy("key")))
    placed = numbered.join(first, ["shard", "part"]).withColumn("slot", F.col("first") + F.col("row") - 1)
    return placed.select(*[c for c in keyed.columns if c not in ("key", "shard", "part")], "shard", "slot")
