"""Toxicity scores from a chain of linear classifiers over the words of a document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerforge.llm.vectors import U64, flat_bytes, lower_ascii, pieces, word_bounds, word_hashes

BITS = 18
SURE = 5
#: Everything in ASCII that isn't a letter parts words.
NOT_LETTERS = [b for b in range(128) if not chr(b).isalpha()]


@dataclass
class Chain:
    """For each category the weight of each word bucket, of each earlier category, and the bias."""

    categories: list[str]
    words: list[np.ndarray]
    earlier: list[np.ndarray]
    bias: list[float]

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """A probability for each document and category; later categories see the earlier ones' probabilities."""
        out = np.zeros((len(bounds) - 1, len(self.categories)))
        for k in range(len(self.categories)):
            out[:, k] = sigmoid(sums(self.words[k][buckets], bounds) + out[:, :k] @ self.earlier[k] + self.bias[k])
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_buckets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hash buckets of each text's words, and where each text's begin."""
    flat, offsets = flat_bytes(text)
    flat = lower_ascii(flat)
    starts, ends, bounds = word_bounds(flat, offsets, NOT_LETTERS)
    bucket = word_hashes(flat, starts, ends) >> U64(64 - BITS)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=U64), np.diff(bounds))
    found = np.unique((owner << U64(BITS)) | bucket)
    first = np.searchsorted(found, np.arange(len(bounds), dtype=U64) << U64(BITS))
    return (found & U64((1 << BITS) - 1)).astype(np.int32), first


def fit_linear(buckets: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, label: np.ndarray,
               steps: int = 80, ridge: float = 0.1) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on the presence of words and on earlier probabilities, by adaptive gradient steps.

    Only words whose share among positive rows differs by ``SURE`` standard
    errors from that among the others get a weight: a document has hundreds of
    words, most of them rare, and would be learnt by heart otherwise.
    """
    sizes, n = np.diff(bounds), max(1, len(label))
    weights, more = np.zeros(1 << BITS), np.zeros(earlier.shape[1])
    share = np.clip(label.mean() if len(label) else 0.5, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    told = telling(buckets, sizes, label)
    seen_w, seen_m, seen_b = np.full(len(weights), 1e-8), np.full(len(more), 1e-8), 1e-8
    for _ in range(steps):
        error = sigmoid(sums(weights[buckets], bounds) + earlier @ more + bias) - label
        slope = told * np.bincount(buckets, np.repeat(error, sizes), len(weights)) + ridge * weights
        slope_m, slope_b = earlier.T @ error + ridge * more, error.sum()
        seen_w += slope ** 2
        seen_m += slope_m ** 2
        seen_b += slope_b ** 2
        weights -= 0.3 * slope / np.sqrt(seen_w)
        more -= 0.3 * slope_m / np.sqrt(seen_m)
        bias -= 0.3 * slope_b / np.sqrt(seen_b) * min(1.0, n)
    return weights, more, bias


def telling(buckets: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Which word buckets are clearly more, or less, frequent in positive rows."""
    n, positive = max(1, len(label)), max(1.0, label.sum())
    other = max(1.0, n - positive)
    count = np.bincount(buckets, minlength=1 << BITS)
    within = np.bincount(buckets, np.repeat(label, sizes), 1 << BITS)
    share = count / n
    error = np.sqrt(share * (1 - share) * (1 / positive + 1 / other)) + 1e-9
    return np.abs(within / positive - (count - within) / other) > SURE * error


def fit_chain(buckets: np.ndarray, bounds: np.ndarray, labels: dict[str, np.ndarray], folds: int = 3,
              least: int = 3) -> Chain:
    """Fit the categories in order, each on out-of-fold probabilities of the earlier ones.

    A model's probabilities for its own training rows are too good; a later
    model trained on them would trust them too much. So each row's earlier
    probabilities come from models that haven't seen it. Words in fewer than
    ``least`` rows are left out.
    """
    common = np.bincount(buckets, minlength=1 << BITS)[buckets] >= least
    kept = np.concatenate([[0], np.cumsum(common)])
    buckets, bounds = buckets[common], kept[bounds]
    n = len(bounds) - 1
    fold = np.arange(n) % folds
    earlier = np.zeros((n, 0))
    chain = Chain(list(labels), [], [], [])
    for name, label in labels.items():
        weights, more, bias = fit_linear(buckets, bounds, earlier, label)
        chain.words.append(weights.astype(np.float32))
        chain.earlier.append(more)
        chain.bias.append(bias)
        if name == chain.categories[-1]:
            break
        unseen = np.zeros(n)
        for k in range(folds):
            for_fit, own = pick(buckets, bounds, fold != k), pick(buckets, bounds, fold == k)
            w, m, b = fit_linear(*for_fit, earlier[fold != k], label[fold != k])
            unseen[fold == k] = sigmoid(sums(w[own[0]], own[1]) + earlier[fold == k] @ m + b)
        earlier = np.column_stack([earlier, unseen])
    return chain


def pick(buckets: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    return buckets[np.repeat(rows, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])])


def train(docs: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = 10_000) -> Chain:
    """Train the chain on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Only the sample's word buckets come to the driver, about 1 kB a document. Of
    documents that share an id, the one with the smallest text counts, and of
    several labels for one id, the largest of each category.
    Rows with a null label or id are not used.
    """
    wanted = labels.select("doc_id", *[F.col(c).cast("double").alias(f"is_{c}") for c in categories])
    wanted = wanted.dropna().groupBy("doc_id").agg(*[F.max(f"is_{c}").alias(f"is_{c}") for c in categories])
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # at most sample_rows ids and labels, so their broadcast has a fixed bound
    rows = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id")
    rows = rows.groupBy(wanted.columns).agg(F.min("text").alias("text"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            buckets, bounds = word_buckets(batch["text"])
            parts = [buckets[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(parts, pa.binary()), *[batch[f"is_{c}"] for c in categories]],
                ["doc_id", "words", *[f"is_{c}" for c in categories]])

    schema = "doc_id long, words binary, " + ", ".join(f"`is_{c}` double" for c in categories)
    found = rows.mapInArrow(features, schema).toArrow().sort_by("doc_id")
    words = [np.frombuffer(w, np.int32) for w in found["words"].to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
    return fit_chain(np.concatenate([*words, np.zeros(0, np.int32)]), bounds,
                     {c: found[f"is_{c}"].to_numpy() for c in categories})


def score(docs: DataFrame, chain: Chain, keep: list[str] | None = None) -> DataFrame:
    """Add a probability ``p_<category>`` for each category, from all words of every document.

    ``keep`` names the columns to return besides, all by default; one that has
    the name of a score is replaced. Null and empty texts have no words and get
    the score of the bias alone.
    """
    names = [f"p_{c}" for c in chain.categories]
    keep = [c for c in keep or docs.columns if c not in names]
    schema = StructType([*docs.select(*keep).schema, *[StructField(n, DoubleType()) for n in names]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = chain.scores(*word_buckets(batch["text"]))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], *map(pa.array, found.T)], [*keep, *names])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(judge, schema)
