"""Benchmark items that stand in documents, whole or nearly so."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin

WORDS = 5
#: Fingerprints of alike windows differ in fewer bits than this, so at least one of as many blocks is equal.
BLOCKS = 20


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it within a lambda."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words (letters and digits, lower-cased), in order."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(words, lambda w: F.when(F.size(w) >= WORDS, F.transform(
        F.sequence(F.lit(1), F.size(w) - (WORDS - 1)), lambda i: F.xxhash64(F.slice(w, i, F.lit(WORDS)))))
        .otherwise(F.array().cast("array<long>")))


def simhash(found: Column) -> Column:
    """64 bits; each is that of most shingles, repeated ones counted as often as they stand."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(found, F.lit(0).cast("long"), lambda n, h: n + F.call_function("getbit", h, b))
        return F.when(ones * 2 > F.size(found), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda out, b: out.bitwiseOR(bit(b)))


def blocks(fingerprint: Column) -> Column:
    """The fingerprint cut into numbered blocks of three or four bits."""
    cuts = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) * BLOCKS + i
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))])


def surroundings(found: Column, hits: Column) -> Column:
    """The shingles that share a window of an item's length with a hit, once for each item.

    ``hits`` are structs of item, length and place. In their order each hit
    takes the shingles from the one before it up to those that the next takes.
    """
    def around(hit: Column, i: Column) -> Column:
        def beside(step: int) -> Column:
            other = F.get(hits, i + step)
            return F.when(other["item_key"] == hit["item_key"], other["place"])
        place, length = hit["place"], hit["length"]
        first = F.greatest(place - length + 1, beside(-1) + 1, F.lit(0))
        last = F.when(beside(1).isNull(), place + length - 1).otherwise(
            F.least(place + length - 1, F.greatest(beside(1) - length, place)))
        return F.transform(F.sequence(first, F.least(last, F.size(found) - 1)), lambda at: F.struct(
            hit["item_key"].alias("item_key"), length.alias("length"), at.alias("place"), F.get(found, at).alias("shingle"),
            (at == place).cast("int").alias("hit")))
    return F.flatten(F.transform(hits, around))


def slide(near: DataFrame) -> DataFrame:
    """The SimHash ``mark`` of every window with a hit, for shingles of (key, item_key, length, place, shingle, hit).

    A shingle enters the window that starts a length before it and leaves after
    the one that starts with it, so running sums give each window's counts
    whatever its length. A sum holds the counts of two bits, 32 apart.
    """
    enters = F.struct(F.greatest(F.col("place") - F.col("length") + 1, F.lit(0)).alias("start"), F.lit(1).cast("long").alias("sign"))
    leaves = F.struct((F.col("place") + 1).alias("start"), F.lit(-1).cast("long").alias("sign"))
    steps = near.select("key", "item_key", "shingle", "hit", F.explode(F.array(enters, leaves)).alias("step"))
    steps = steps.select("key", "item_key", "shingle", "hit", "step.*")
    order = Window.partitionBy("key", "item_key").orderBy("start")
    two_bits = [F.shiftrightunsigned("shingle", b).bitwiseAND(F.lit(1 << 32 | 1)) for b in range(32)]
    sums = steps.select("key", "item_key", "start", F.lead("start").over(order).alias("next"),
                        F.sum(F.col("sign") * F.col("hit")).over(order).alias("hits"), F.sum("sign").over(order).alias("size"),
                        *[F.sum(F.col("sign") * bits).over(order).alias(f"sum_{b}") for b, bits in enumerate(two_bits)])
    sums = sums.filter("hits > 0 and (next is null or next > start)")
    mark = F.lit(0).cast("long")
    for b in range(32):
        for count, place in ((F.col(f"sum_{b}").bitwiseAND(F.lit((1 << 32) - 1)), b), (F.shiftrightunsigned(f"sum_{b}", 32), b + 32)):
            one = F.shiftleft(F.lit(1).cast("long"), place)
            mark = mark.bitwiseOR(F.when(count * 2 > F.col("size"), one).otherwise(F.lit(0).cast("long")))
    return sums.select("key", "item_key", "start", mark.alias("mark"))


def overlaps(near: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """The exact weighted Jaccard ``similarity`` of the windows at ``starts`` for rows of (key, item_key, starts).

    If an item holds a shingle m times, a place of it in the text counts for
    the windows that hold the place, but not the m-th one before it. Running
    sums over where places begin and cease to count give each window's overlap.
    """
    wanted = items.select("item_key", F.size("item").alias("length"), F.explode("item").alias("shingle"))
    wanted = wanted.groupBy("item_key", "length", "shingle").agg(F.count("*").cast("int").alias("times"))
    rows = near.join(items.select("item_key", F.size("item").alias("length")), "item_key").join(texts.select("key", "found"), "key")
    last = F.least(F.array_max("starts") + F.col("length"), F.size("found")) - 1
    places = rows.select("key", "item_key", F.explode(F.transform(F.sequence(F.array_min("starts"), last), lambda at: F.struct(
        at.alias("place"), F.get("found", at).alias("shingle")))).alias("at")).select("key", "item_key", "at.*")
    places = places.join(wanted, ["item_key", "shingle"]).groupBy("key", "item_key", "length", "shingle", "times").agg(
        F.array_sort(F.collect_list("place")).alias("places"))
    steps = F.flatten(F.transform("places", lambda place, i: F.array(
        F.struct(F.greatest(place - F.col("length") + 1, F.get("places", i - F.col("times")) + 1, F.lit(0)).alias("start"), F.lit(1).alias("sign")),
        F.struct((place + 1).alias("start"), F.lit(-1).alias("sign")))))
    steps = places.select("key", "item_key", F.explode(steps).alias("step")).select("key", "item_key", "step.*", F.lit(None).cast("int").alias("sizes"))
    asked = rows.select("key", "item_key", F.explode("starts").alias("start"), F.lit(0).alias("sign"), "length", F.size("found").alias("n"))
    asked = asked.withColumn("sizes", F.col("length") + F.least("length", F.col("n") - F.col("start"))).drop("length", "n")
    both = F.sum("sign").over(Window.partitionBy("key", "item_key").orderBy("start"))
    found = steps.unionByName(asked).withColumn("both", both).filter("sizes is not null")
    return found.select("key", "item_key", "start", (F.col("both") / (F.col("sizes") - F.col("both"))).alias("similarity"))


def find_leaks(docs: DataFrame, items: DataFrame, likeness: float = 0.8) -> DataFrame:
    """doc_id, item_id, start (in shingles, from 0) and similarity of the best window for each item in a document.

    A window is as long as the item. One that is alike enough must hold one of
    any fifth of the item's shingles, in whatever order its parts stand. So a
    few shingles of each item are joined with those of all documents, and every
    window that holds one of them is fingerprinted by SimHash; equal blocks find
    the windows within the Hamming radius of the item, and the exact weighted
    similarity decides.

    Null, empty and shorter texts than five words match nothing. Repeated rows
    give one result.
    """
    items = items.select("item_id", shingles(F.col("text")).alias("item")).filter(F.size("item") > 0)
    items = items.withColumn("item_key", F.xxhash64("item_id", "item")).dropDuplicates(["item_key"])
    few = F.slice(F.array_sort(F.array_distinct("item")), F.lit(1), F.floor((1 - likeness) * F.size("item") + 1e-9).cast("int") + 1)
    probes = items.select("item_key", F.size("item").alias("length"), F.explode(few).alias("shingle"))

    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    places = docs.select("key", F.posexplode(shingles(F.col("text"))).alias("place", "shingle")).join(probes, "shingle")
    hits = places.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("item_key", "length", "place"))).alias("hits"))
    hit = docs.join(hits, "key").dropDuplicates(["key"])
    hit = pin(hit.select("key", "doc_id", "hits", shingles(F.col("text")).alias("found")))

    windows = slide(hit.select("key", F.explode(surroundings(F.col("found"), F.col("hits"))).alias("near")).select("key", "near.*"))
    known = items.select("item_key", simhash(F.col("item")).alias("item_mark"))
    known = known.select("item_key", "item_mark", F.explode(blocks(F.col("item_mark"))).alias("block"))
    near = windows.withColumn("block", F.explode(blocks(F.col("mark")))).join(known, ["item_key", "block"])
    near = near.filter(F.bit_count(F.col("mark").bitwiseXOR(F.col("item_mark"))) < BLOCKS)
    near = pin(near.groupBy("key", "item_key").agg(F.collect_set("start").alias("starts")))
    found = overlaps(near, hit, items).filter(F.col("similarity") >= likeness)
    found = found.groupBy("key", "item_key").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best"))
    found = found.join(hit.select("key", "doc_id"), "key").join(items.select("item_key", "item_id"), "item_key")
    found = found.groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
    return found.select("doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.similarity")
