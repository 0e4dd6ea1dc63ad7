"""Spelling variants: words one edit away from a much more frequent word, over the vocabulary of a whole corpus.

Two words at one edit share their first half or their last half. Words meet in
groups that share a half; in a group they stand sorted, so that neighbours have
long prefixes in common. A banded row of the edit matrix is worked out once for
each prefix and serves the whole range of words that begin with it; where
all its values are over one edit, the range is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.llm.terms import count_terms, separated

#: Letters in ISO 8859-1, whose bytes are the first 256 code points.
LETTER_BYTES = separated(bytes([*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
#: Groups with more words are split by further letters.
GROUP_WORDS = 20_000
#: Words that one task compares at a time.
BUCKET_WORDS = 20_000
ROWS = 50_000
#: What the words of a group have in common: ``head`` first and ``tail`` last letters. ``short`` is the
#: length of the shorter word of a pair, so a word is in groups for its own length and for one less.
GROUP = ["short", "head", "tail", "first", "last"]
FOUND = "word string, n_near long, form string, form_n long"


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id, word, n: how often each run of letters (A-Z, a-z, U+00C0 to U+00FF) occurs in a text, A-Z lower-cased."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, counts = [], [], []

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "word": pa.array(words, pa.string()), "n": pa.array(counts, pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                # Characters beyond the first 256 become question marks, which are no letters.
                found = count_terms((text.as_py() or "").encode("latin-1", "replace"), LETTER_BYTES)
                ids += [doc_id.as_py()] * len(found)
                words += [w.decode("latin-1") for w in found]
                counts += found.values()
                if len(ids) > ROWS:
                    yield rows()
                    ids, words, counts = [], [], []
        yield rows()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id long, word string, n long")


def next_band(band: np.ndarray, letter: np.ndarray, around: np.ndarray) -> np.ndarray:
    """The edit-matrix row after ``letter``, at the diagonal and one column to both sides.

    ``around`` has the three letters of the other word that belong to these columns.
    """
    change = band + (around != letter[:, None])
    left = np.minimum(change[:, 0], band[:, 1] + 1)
    middle = np.minimum(np.minimum(change[:, 1], band[:, 2] + 1), left + 1)
    return np.stack([left, middle, np.minimum(change[:, 2], middle + 1)], axis=1)


def near_words(words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), i < j, of words of one group at exactly one edit; sorted by group, then by letters."""
    count, width = len(words), words.dtype.itemsize // 4
    letters = padded(words)
    length = np.char.str_len(words)
    differs = letters[1:, 1:] != letters[:-1, 1:]
    common = np.where(group[1:] == group[:-1], np.argmax(differs, axis=1), -1)
    common = np.concatenate([[-1], common])
    first = np.flatnonzero(common < 0)
    size = np.diff(np.append(first, count))
    # Each word j starts with the whole group as the range (start, end) of words that may be near.
    start, end, other = np.repeat(first, size), np.repeat(first + size, size), np.arange(count)
    band = np.tile(np.array([9, 0, 1], np.int8), (count, 1))
    found = [(start[:0], start[:0])]
    for depth in range(width + 1):
        alive = (start < other) & (band.min(axis=1) <= 1)
        start, end, other, band = start[alive], end[alive], other[alive], band[alive]
        if not len(start):
            break
        column = length[other] - depth + 1
        whole = np.flatnonzero((length[start] == depth) & (column >= 0) & (column <= 2))
        whole = whole[band[whole, column[whole]] == 1]
        found.append((start[whole], other[whole]))
        # A range's words fall into one range for each next letter.
        cuts = np.flatnonzero(common <= depth)
        ends = np.append(cuts[1:], count)
        longer = length[cuts] > depth
        cuts, ends = cuts[longer], ends[longer]
        low = np.searchsorted(cuts, start)
        parts = np.searchsorted(cuts, end) - low
        rows = np.repeat(np.arange(len(start)), parts)
        child = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts) + low[rows]
        ahead = cuts[child] < other[rows]
        rows, child = rows[ahead], child[ahead]
        start, end, other = cuts[child], ends[child], other[rows]
        around = np.stack([letters[other, depth + k] for k in range(3)], axis=1)
        band = next_band(band[rows], letters[start, depth + 1], around)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def padded(words: np.ndarray) -> np.ndarray:
    """Code points, one row for each word, with a zero before and two after the longest."""
    count, width = len(words), words.dtype.itemsize // 4
    letters = np.zeros((count, width + 3), np.uint32)
    letters[:, 1:width + 1] = words.view(np.uint32).reshape(count, width)
    return letters


def compare(rows: pa.Table) -> pa.Table:
    """For each word of the groups in ``rows``: how many near words it has there, and the most frequent of them."""
    found = []
    # Words of similar length make a matrix without much padding.
    for size in pc.unique(rows["size"]).to_pylist():
        own = rows.filter(pc.equal(rows["size"], size))
        turned, group = np.array(own["turned"].to_pylist()), own["group"].to_numpy()
        order = np.lexsort((turned, group))
        own, turned = own.take(pa.array(order)), turned[order]
        a, b = near_words(turned, group[order])
        words, n, short, below = np.array(own["word"].to_pylist()), own["n"].to_numpy(), own["short"].to_numpy(), own["below"].to_numpy()
        length, letters = np.char.str_len(words), padded(words)
        # A pair may meet in several groups; it counts in that of its shorter word's length that comes first.
        equal = letters[a, 1:] == letters[b, 1:]
        kept = (np.minimum(length[a], length[b]) == short[a]) & (np.argmin(equal, axis=1) < below[a])
        a, b = np.concatenate([a[kept], b[kept]]), np.concatenate([b[kept], a[kept]])
        order = np.lexsort((words[b], -n[b], a))
        a, b = a[order], b[order]
        one, first, counts = np.unique(a, return_index=True, return_counts=True)
        found.append(pa.table({"word": pa.array(words[one].tolist(), pa.string()), "n_near": pa.array(counts, pa.int64()),
                               "form": pa.array(words[b[first]].tolist(), pa.string()), "form_n": pa.array(n[b[first]], pa.int64())}))
    return pa.concat_tables(found)


def halve(rows: DataFrame) -> DataFrame:
    """Each word in two groups: one edit leaves the first or the last half of what is not yet common unchanged.

    ``below`` is set for the second, where only pairs count that do not share the first half.
    """
    free = F.col("short") - F.col("head") - F.col("tail")
    head = (F.col("head") + F.ceil(free / 2)).cast("int")
    one = F.struct(head.alias("head"), "tail", "below")
    two = F.struct("head", (F.col("tail") + F.floor(free / 2)).cast("int").alias("tail"), head.alias("below"))
    rows = rows.select("word", "n", "short", F.inline(F.array(one, two)))
    return rows.withColumns({"first": F.substring("word", F.lit(1), F.col("head")), "last": F.right("word", F.col("tail"))})


def find_near(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, form, form_n for each word of ``vocabulary`` (word, n) that has others at one edit.

    Groups of more than ``GROUP_WORDS`` words are halved again, until they are
    small or leave only one letter open, so that no task gets an unbounded one.
    """
    length = F.length("word")
    rows = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"), F.lit(0).alias("head"),
                             F.lit(0).alias("tail"), F.lit((1 << 31) - 1).alias("below")).filter("short > 0")
    rows, dealt = halve(rows), None
    while True:
        large = pin(rows.groupBy(GROUP).count().filter((F.col("count") > GROUP_WORDS) & (F.col("short") - F.col("head") - F.col("tail") > 1)))
        small = rows.join(large, GROUP, "left_anti")
        dealt = small if dealt is None else dealt.unionByName(small)
        if large.isEmpty():
            break
        rows = halve(rows.join(large, GROUP, "left_semi"))
    buckets = 1 + 4 * vocabulary.count() // BUCKET_WORDS
    group = F.xxhash64(*GROUP)
    turned = F.when(F.col("tail") > F.col("head"), F.reverse("word")).otherwise(F.col("word"))
    dealt = dealt.select(F.pmod(group, F.lit(buckets)).alias("bucket"), group.alias("group"), "word", turned.alias("turned"), "n", "short", "below",
                         F.floor(F.log2("short")).cast("int").alias("size"))
    found = dealt.groupBy("bucket").applyInArrow(compare, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("least"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.least")).alias("form_n"))


def follow(links: DataFrame) -> DataFrame:
    """word and root: the last word reached by following ``form``; each round doubles the steps taken."""
    links = pin(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = pin(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if links.filter("further is not null").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def group_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near, form_n for every distinct word of ``words`` (word, n).

    Counts of equal words are added up; words with fewer than ``min_length``
    letters or ``min_count`` occurrences are left out. Two words are near if
    they differ by one inserted, deleted or replaced letter. A word's form is
    its most frequent near word, of equals the first in code-point order, if
    that is at least ``ratio`` times as frequent; root follows forms to the
    last, and is the word itself where there is none. Null words are left out.
    """
    vocabulary = words.groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = pin(vocabulary.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    near = vocabulary.join(find_near(vocabulary), "word", "left")
    leads = F.col("form_n") >= ratio * F.col("n")
    found = pin(near.select("word", F.when(leads, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                            F.when(leads, F.col("form_n")).alias("form_n")))
    roots = follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
