"""Held-out accuracy of the classifier chain."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerforge.llm import toxicity


def test_finds_toxic_documents_it_has_not_seen(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.withColumn("poor", 1 - F.col("quality"))
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    chain = toxicity.train(docs, labels.filter(~held), ["poor", "toxic"])
    found = toxicity.score(docs, chain).join(labels.filter(held), "doc_id").toPandas()
    hit, toxic = found.p_toxic >= 0.5, found.toxic == 1
    print("precision", (hit & toxic).sum() / hit.sum(), "recall", (hit & toxic).sum() / toxic.sum())
    # about a third of the toxic labels are on documents without a single toxic word
    assert (hit & toxic).sum() / hit.sum() > 0.95
    assert (hit & toxic).sum() / toxic.sum() > 0.6


def test_later_category_uses_earlier_one():
    rng = np.random.default_rng(0)
    first = rng.integers(0, 2, 900).astype(float)
    buckets = np.where(first > 0, 5, 6).astype(np.int32)
    chain = toxicity.fit_chain(buckets, np.arange(901), {"a": first, "b": first})
    assert chain.earlier[1][0] > 0.5
    assert ((chain.scores(buckets, np.arange(901)) > 0.5) == first[:, None].astype(bool)).all()


def test_repeated_ids_give_one_training_row(spark, monkeypatch):
    rows = [(1, f"text {i}") for i in range(50)] + [(2, None), (2, "other words"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    sizes = []
    monkeypatch.setattr(toxicity, "fit_chain", lambda buckets, bounds, labels: sizes.append(len(bounds) - 1))
    toxicity.train(docs, labels, ["toxic"])
    assert sizes == [3]


def test_largest_of_conflicting_labels_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "some text") for i in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (1, 0), (2, 0), (2, 1), (3, None), (3, 0)], "doc_id long, toxic int")
    given = []
    monkeypatch.setattr(toxicity, "fit_chain", lambda buckets, bounds, labels: given.append(labels["toxic"].tolist()))
    toxicity.train(docs, labels, ["toxic"])
    assert given == [[0, 1, 1, 0]]


@pytest.mark.parametrize("rows", [[], [(1, None, 7), (None, "", 8), (2, "You idiot", 9), (2, "You idiot", 9)]])
def test_odd_rows(spark, rows):
    """Made-up rows: blanks, a null id, repeated rows, a column that clashes, and labels for none or one class."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, p_toxic int")
    labels = spark.createDataFrame([(2, 1), (3, None), (None, 0)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, labels, ["toxic"])).collect()
    assert len(found) == len(rows) and all(0 <= r.p_toxic <= 1 for r in found)
