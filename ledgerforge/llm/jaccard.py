"""Exact similarity join of documents on their sets of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.llm.blocks import COUNT_SHIFT, OTHER, Blocks, leading_bits, shorten
from ledgerforge.llm.components import components
from ledgerforge.llm.vectors import (U64, flat_bytes, lower_ascii, prefix_sums, ranges, rolling_hashes, scramble,
                                     span_hashes, word_bounds, word_hashes)
from ledgerforge.session import work_path

#: Share of the hash order whose shingles are asked for; the rest follow them in the global order.
ASKED = 0.4
#: Parts of a set whose overlaps are counted one after another, which bounds the memory.
FRAGMENTS = 16
#: Sets that one task compares, besides those that all tasks of a family share.
FAMILY = 2_000
SETS = "doc_id long, n_shingles long, set_id long, prefix array<long>, shingles binary"
SETS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                         ("prefix", pa.list_(pa.int64())), ("shingles", pa.binary())])


def link_similar(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Words are lower-cased in A-Z; a set holds the distinct runs of ``size``
    words, or the whole text as one where it is shorter. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that can be reached over
    links. Null and empty texts have an empty set and link with nothing;
    repeated ids keep their rows; a null doc_id gets the smallest other id of
    its component, or null.

    The global order of shingles goes from rare to frequent, so a document that
    resembles no other shows it in the part of its set that any similar one
    would have to share (its prefix). What shares a prefix shingle forms
    families, within which overlaps are counted for each pair. Pairs that are connected
    already are not counted, so a family of n near copies costs about n
    comparisons, not n squared.
    """
    spark = docs.sparkSession
    blocks = Blocks(docs)
    width = min(8, -(-(blocks.total_bytes.bit_length() + 8) // 8))
    bits = blocks.bits

    def ask(rows: pa.Table) -> list:
        found = distinct_sets(rows, size)
        low = np.unique(found.shingles[found.shingles < LOW])
        return [("shingle", leading_bits(low, bits), shorten(low, width), None)]

    def sets(rows: pa.Table, given: dict) -> tuple:
        return rows, distinct_sets(rows, size), given

    def wrap(block: int, found: tuple | None) -> pa.Table:
        return with_prefixes(*found, percent) if found else SETS_SCHEMA.empty_table()

    path = work_path(spark, "shingle_sets")
    blocks.each(sets, wrap, SETS, blocks.ask(ask)).write.parquet(path)
    found = spark.read.schema(SETS).parquet(path)
    linked = link_families(found.filter("prefix is not null"), percent)
    own = found.select("doc_id", "n_shingles", "set_id")
    tied = own.join(linked, "set_id", "left").withColumn("linked", F.coalesce("linked", "set_id"))
    least = tied.filter("n_shingles > 0").groupBy("linked").agg(F.min("doc_id").alias("least"))
    return tied.join(least, "linked", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def link_families(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``linked``, the smallest set id that it reaches over links, for sets with a shared prefix.

    A family of more than ``FAMILY`` sets is dealt to several tasks. Some of
    its sets, the same for all, go to each of them and tie together what links
    to them. Sets that are not tied to the largest part after that are compared
    with the whole family, again in parts, so no link is lost.
    """
    shared = sets.select("set_id", F.explode("prefix").alias("shingle"))
    first = shared.groupBy("shingle").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b"))
    first = first.filter("a <> b").select("shingle", "a")
    families = pin(components(shared.join(first, "shingle").select("a", F.col("set_id").alias("b"))))
    parts = families.groupBy("component").agg(F.ceil(F.count("*") / FAMILY).cast("int").alias("parts"))
    families = families.join(parts, "component")
    members = pin(sets.select("set_id", "n_shingles", "shingles").join(families, F.col("set_id") == F.col("node"))
                  .dropDuplicates(["set_id"]).drop("node"))

    def link(family: pa.Table) -> pa.Table:
        return link_family(family, percent)

    def linked_within(rows: DataFrame, *group: str) -> DataFrame:
        rows = rows.select(*group, "set_id", "n_shingles", "shingles")
        return pin(rows.groupBy(*group).applyInArrow(link, "a long, b long"))

    own = F.pmod(F.xxhash64("set_id"), "parts").cast("int")
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    to_all = F.pmod(F.xxhash64("set_id", F.lit(1)), 10 * F.col("parts")) == 0
    dealt = members.withColumn("part", F.explode(F.when((F.col("parts") > 1) & to_all, all_parts).otherwise(F.array(own))))
    links = linked_within(dealt, "component", "part")
    large = members.filter("parts > 1")
    if large.isEmpty():
        return links.select(F.col("a").alias("set_id"), F.col("b").alias("linked"))

    def labelled(links: DataFrame) -> DataFrame:
        tied = components(links).select("node", F.col("component").alias("label"))
        return pin(members.select("component", "set_id").join(tied, F.col("set_id") == F.col("node"), "left")
                   .select("component", "set_id", F.coalesce("label", "set_id").alias("linked")))

    labels = labelled(links)
    counts = labels.groupBy("component", "linked").count()
    largest = counts.groupBy("component").agg(F.max_by("linked", F.struct("count", "linked")).alias("largest"))
    strays = labels.join(largest, "component").filter("linked <> largest").select("component", "set_id")
    strays = pin(large.select("set_id").join(strays, "set_id"))
    slices = strays.groupBy("component").agg(F.ceil(F.count("*") / FAMILY).cast("int").alias("slices"))
    rows = large.join(slices, "component")
    ordinary = rows.withColumn("part", own).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    apart = rows.join(strays.select("set_id"), "set_id", "left_semi").withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices").cast("int"))
    apart = apart.withColumn("part", F.explode(all_parts)).select(ordinary.columns)
    more = linked_within(ordinary.unionAll(apart), "component", "part", "slice")
    return labelled(links.unionAll(more)).select("set_id", "linked")


LOW = U64(int(ASKED * (1 << 64)))


class Sets:
    """Distinct shingles of each row, ascending; ``bounds`` parts the rows."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray):
        self.shingles, self.bounds = shingles, bounds
        self.sizes = np.diff(bounds)
        sums = np.concatenate([[U64(0)], np.cumsum(scramble(shingles ^ U64(0x5851F42D4C957F2D)))])
        self.ids = scramble(sums[bounds[1:]] - sums[bounds[:-1]] + self.sizes.astype(U64)).view(np.int64)


def distinct_sets(rows: pa.Table, size: int) -> Sets:
    flat, offsets = flat_bytes(rows["text"])
    flat = lower_ascii(flat)
    starts, ends, bounds = word_bounds(flat, offsets)
    sums = prefix_sums(word_hashes(flat, starts, ends))
    counts = np.diff(bounds)
    grams = np.maximum(counts - size + 1, 0)
    long = ranges(bounds[:-1], grams)
    short = np.flatnonzero((counts > 0) & (counts < size))
    hashes = np.concatenate([rolling_hashes(sums, size)[long],
                             span_hashes(sums, bounds[short], bounds[short] + counts[short])])
    owner = np.concatenate([np.repeat(np.arange(len(counts)), grams), short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return Sets(hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(counts) + 1)))


def with_prefixes(rows: pa.Table, found: Sets, given: dict, percent: int) -> pa.Table:
    """A row for each document; the first of each set carries its shingles if its prefix is shared."""
    _, leads = np.unique(found.ids, return_index=True)
    lead = np.zeros(len(found.ids), bool)
    lead[leads] = True
    owner = np.repeat(np.arange(len(found.sizes)), found.sizes)
    low = found.shingles < LOW
    values, which = np.unique(found.shingles[low], return_inverse=True)
    rank = np.full(len(found.shingles), 99, np.int8)
    if len(values):
        flags = given["shingle"]
        elsewhere = (flags & OTHER > 0) | (np.bincount(which, lead[owner[low]], len(values)) > 1)
        rank[low] = (elsewhere + (flags >> COUNT_SHIFT))[which]
    order = np.lexsort((found.shingles, rank, owner))
    place = np.arange(len(order)) - found.bounds[:-1][owner]
    prefix = found.sizes - (-(-percent * found.sizes // 100)) + 1
    chosen = order[(place < prefix[owner]) & (rank[order] > 0) & lead[owner]]
    tokens = found.shingles[chosen].view(np.int64)
    cuts = np.searchsorted(owner[chosen], np.arange(len(found.sizes) + 1))
    out = []
    for i, doc_id in enumerate(rows["doc_id"].to_pylist()):
        a, b = cuts[i], cuts[i + 1]
        out.append({"doc_id": doc_id, "n_shingles": int(found.sizes[i]), "set_id": int(found.ids[i]),
                    "prefix": tokens[a:b] if b > a else None,
                    "shingles": found.shingles[found.bounds[i]:found.bounds[i + 1]].tobytes() if b > a else None})
    return pa.Table.from_pylist(out, schema=SETS_SCHEMA)


def link_family(family: pa.Table, percent: int) -> pa.Table:
    """The smallest set id that each set of a family can reach over links.

    Walks from set to set; each is compared with those that no walk has reached
    yet.
    """
    ids = family["set_id"].to_numpy()
    sizes = family["n_shingles"].to_numpy()
    sets = [np.frombuffer(s, U64) for s in family["shingles"].to_pylist()]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    n_codes = int(codes.max()) + 1
    del codes
    linked = ids.copy()
    open_ = np.arange(len(ids))
    index = Postings(sets, open_, n_codes)
    waiting: list[int] = []
    while len(open_) or waiting:
        if not waiting:
            waiting, open_ = [int(open_[0])], open_[1:]
            linked[waiting[0]] = ids[waiting[0]]
            group = [waiting[0]]
        while waiting and len(open_):
            if len(open_) * 2 < len(index.members):
                index = Postings(sets, open_, n_codes)
            here = waiting.pop()
            overlap = index.overlaps(sets[here])[np.searchsorted(index.members, open_)]
            near = 100 * overlap >= percent * (sizes[here] + sizes[open_] - overlap)
            reached = open_[near].tolist()
            open_ = open_[~near]
            waiting += reached
            group += reached
        waiting = []
        linked[group] = ids[group].min()
    return pa.table({"a": ids, "b": linked})


class Postings:
    """Which of the open members hold each shingle."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, n_codes: int):
        self.members = members
        codes = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(members)), [len(sets[i]) for i in members]) if len(members) else codes
        order = np.argsort(codes, kind="stable")
        self.owner = owner[order].astype(np.int32)
        self.first = np.searchsorted(codes[order], np.arange(n_codes + 1))

    def overlaps(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.members), np.int64)
        for part in np.array_split(codes, FRAGMENTS):
            rows = ranges(self.first[part], self.first[part + 1] - self.first[part])
            total += np.bincount(self.owner[rows], minlength=len(total))
        return total
