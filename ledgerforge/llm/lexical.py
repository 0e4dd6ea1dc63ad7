"""Ranked lexical search: the best documents of a whole corpus for each of a set of items.

Scores are sums of weight times impact over the terms of an item. The terms of
all items form a small vocabulary; a tile of it and a tile of documents make a
dense matrix of impacts, which one BLAS call multiplies with the items' weights.
All values are whole numbers, and no sum within a tile reaches 2**53, so the
products in float64 are exact; tiles are added up as 64-bit integers. Ties are
therefore real ties, and the smaller doc_id wins them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerforge.functions.materialize import pin
from ledgerforge.llm.terms import count_terms, separated

#: Digits, letters and all that is not ASCII make up terms.
TERM_BYTES = separated(bytes(b for b in range(256) if b > 127 or chr(b).isalnum()))
#: Weights stay below 50,000 and impacts below 1,000,000: 2**53 leaves room for 180,000 terms in a tile.
TILE_TERMS = 1024
TILE_DOCS = 256
#: What is searched for in one pass over the documents: so many items, with so many terms in all.
BLOCK_ITEMS, BLOCK_TERMS = 1024, 1 << 18
#: Keys of the number of documents and of the length of the corpus among the counts by term.
DOCUMENTS, LENGTH = -1, -2


def item_terms(items: DataFrame) -> DataFrame:
    """item_id and each distinct term; the rows of one item_id form one item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [list(count_terms(text or b"", TERM_BYTES)) for text in batch["text"].to_pylist()]
            rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
            yield pa.record_batch({"item_id": batch["item_id"].take(pa.array(rows)),
                                   "term": pa.array([t for own in terms for t in own], pa.binary())})

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", F.col("text").cast("binary")).mapInArrow(split, f"item_id {kind}, term binary").distinct()


def count_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """In how many documents each term occurs, with the totals of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                terms = count_terms(text.as_py() or b"", TERM_BYTES)
                held[[vocabulary[t] for t in terms.keys() & vocabulary.keys()]] += 1
                documents += bool(terms)
                length += terms.total()
        some = np.flatnonzero(held)
        yield pa.record_batch({"term": pa.array([DOCUMENTS, LENGTH, *some.tolist()], pa.int64()),
                               "n": pa.array([documents, length, *held[some].tolist()], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return dict(map(tuple, counted.collect()))


class Best:
    """The ``top`` highest scores of each item so far, ties by ascending doc_id, null last."""

    def __init__(self, items: int, top: int):
        self.top = top
        self.scores, self.ids = np.zeros((items, top), np.int64), np.zeros((items, top), np.int64)
        self.unnamed = np.zeros((items, top), bool)

    def add(self, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each document."""
        most = scores.max(axis=1)
        rows = np.flatnonzero((most > 0) & (most >= self.scores[:, -1]))
        if not len(rows):
            return
        wide = (len(rows), len(ids))
        all_scores = np.hstack([self.scores[rows], scores[rows]])
        all_ids = np.hstack([self.ids[rows], np.broadcast_to(ids, wide)])
        all_unnamed = np.hstack([self.unnamed[rows], np.broadcast_to(unnamed, wide)])
        order = np.lexsort((all_ids, all_unnamed, -all_scores), axis=1)[:, :self.top]
        for kept, now in ((self.scores, all_scores), (self.ids, all_ids), (self.unnamed, all_unnamed)):
            kept[rows] = np.take_along_axis(now, order, axis=1)


def score_tile(terms: np.ndarray, columns: np.ndarray, impacts: np.ndarray, width: int, tiles: list, items: int) -> np.ndarray:
    """The score of every item in each of ``width`` documents, whose impacts come as (term, document, impact) by term.

    ``tiles`` has the range of terms, the items, their terms from the start of the range and the weights of each tile.
    """
    total = np.zeros((items, width), np.int64)
    for (start, end), of_item, of_term, weights in tiles:
        a, b = np.searchsorted(terms, [start, end])
        present, rows = np.unique(terms[a:b] - start, return_inverse=True)
        if not len(present):
            continue
        dense = np.zeros((len(present), width))
        dense[rows, columns[a:b]] = impacts[a:b]
        weight = np.zeros((items, end - start))
        weight[of_item, of_term] = weights
        total += (weight[:, present] @ dense).astype(np.int64)
    return total


def search_block(docs: DataFrame, pairs: list, kind: str, top: int) -> DataFrame:
    """item_id, doc_id, score of the best documents that each task finds for the items of ``pairs`` (item_id, term)."""
    vocabulary = {t: i for i, t in enumerate(sorted({bytes(term) for _, term in pairs}))}
    names = list(dict.fromkeys(item for item, _ in pairs))
    counts, number = count_documents(docs, vocabulary), {item: i for i, item in enumerate(names)}
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    links = np.array([(number[item], vocabulary[bytes(term)]) for item, term in pairs])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))])
    tiles = []
    for start in range(0, len(vocabulary), TILE_TERMS):
        own = links[(links[:, 1] >= start) & (links[:, 1] < start + TILE_TERMS)]
        tiles.append(((start, start + TILE_TERMS), own[:, 0], own[:, 1] - start, weights[own[:, 1]]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(names), top)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                found = []
                for column, text in enumerate(tile["text"]):
                    terms = count_terms(text.as_py() or b"", TERM_BYTES)
                    if terms:
                        norm = 20 * (50 + 50 * terms.total() * documents // length)
                        found += [(vocabulary[t], column, terms[t], norm) for t in terms.keys() & vocabulary.keys()]
                if found:
                    found = np.array(found, np.int64)
                    term, column, often, norm = found[np.argsort(found[:, 0], kind="stable")].T
                    impact = 1_000_000_000 * often // (1000 * often + norm)
                    best.add(score_tile(term, column, impact, tile.num_rows, tiles, len(names)),
                             tile["doc_id"].fill_null(0).to_numpy(), tile["doc_id"].is_null().to_numpy(zero_copy_only=False))
        rows, columns = np.nonzero(best.scores)
        yield pa.record_batch({
            "item_id": pa.array([names[i] for i in rows], batch_type), "score": pa.array(best.scores[rows, columns]),
            "doc_id": pa.array(best.ids[rows, columns], mask=best.unnamed[rows, columns])})

    batch_type = pa.int64() if kind == "bigint" else pa.string()
    return docs.mapInArrow(search, f"item_id {kind}, score long, doc_id long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents of each item with a score above 0.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. Every document is scored for every item. Items are taken in
    blocks of bounded size, each with two passes over the documents: one for
    the statistics, one for the scores. Repeated rows are documents of their
    own. Rows with the same item_id form one item; texts that are null or have
    no terms find nothing and are found by nothing. A null doc_id ranks last
    among equal scores. item_id is a whole number or text.
    """
    kind = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "bigint"
    terms = pin(item_terms(items.select(F.col("item_id").cast(kind), "text")))
    sizes = terms.agg(F.count("*"), F.approx_count_distinct("item_id")).first()
    blocks = max(1, math.ceil(sizes[0] / BLOCK_TERMS), math.ceil(sizes[1] / BLOCK_ITEMS))
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    found = docs.sparkSession.createDataFrame([], f"item_id {kind}, score long, doc_id long")
    for block in range(blocks):
        pairs = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if pairs:
            found = found.unionAll(search_block(docs, pairs, kind, top))
    best_first = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Each task brings its own best; they meet in many small groups first, so that no item's all go to one task.
    for group in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(1000))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).filter(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
