"""Fingerprints of equal, edited, shifted and unrelated texts."""

import random

import pyarrow as pa

from ledgerforge.llm.fingerprints import add_fingerprints, fingerprints, likeness


def near(a, b):
    x, y = fingerprints(pa.array([a, b]))
    return sum(x[i:i + 4] == y[i:i + 4] for i in range(0, 256, 4)) / 64


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 9))) for _ in range(n))


def test_likeness_follows_shared_text():
    text, other = prose(1, 800), prose(2, 800)
    assert near(text, text) == 1
    assert near(text, other) < 0.1
    assert near(text, "Some words before. " + text) > 0.85
    cut = len(text) * 3 // 4
    assert 0.4 < near(text, text[:cut] + other[:len(text) - cut]) < 0.8


def test_equal_substrings_share_names_at_any_offset():
    text = prose(3, 3000)
    assert near(text, text[1:]) > 0.9 and near(text, text[777:]) > 0.8


def test_rows(spark):
    texts = ["", None, "a", "aaaa" * 999, prose(4, 9000), "kurz", "kurz", "é" * 7]
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)] + [(None, "x", None)], "doc_id long, text string, more string")
    found = add_fingerprints(rows, {"text": "own", "more": "theirs"}).withColumn("near", likeness("own", "theirs"))
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == 9 and all(found[i].near == 1 for i in range(8)) and found[None].near == 0
    assert found[0].own == found[1].own != found[2].own and found[5].own == found[6].own
    assert add_fingerprints(rows.limit(0), {"text": "own"}).count() == 0
    assert fingerprints(pa.array(texts)) == [found[i].own for i in range(8)] == [fingerprints(pa.array([t], pa.string()))[0] for t in texts]
