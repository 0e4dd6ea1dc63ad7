"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from ledgerforge.llm.lexical import TERM_BYTES, rank_documents
from ledgerforge.llm.terms import count_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top):
    split = [(doc_id, terms_of(text)) for doc_id, text in docs]
    documents, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    found, wanted = [], {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    for item, terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(t in own for _, own in split) + 1))) for t in terms}
        scores = []
        for doc_id, own in split:
            m = 50 + 50 * len(own) * documents // max(length, 1)
            score = sum(weight[t] * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t in terms)
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        found += [(item, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


def made_up_tables():
    """Made-up documents over a small vocabulary, with copies, a long one, blanks and a null id."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Été", "中文", "ÀB", "x_y", "it's", "7"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(150)]
    docs += [(1000 - i, docs[3][1]) for i in range(30)] + [(500, None), (501, ""), (502, " .\x00"), (None, docs[3][1]), (7, docs[7][1])]
    docs.append((503, "w1 W2, " * 3000))
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(9)] + [(20, None), (21, "?"), (22, "unknown"), (3, "w5 w5"), (None, "w9")]
    return docs, items


@pytest.mark.parametrize("tile_terms, tile_docs, block_items", [(1024, 256, 1024), (7, 5, 4)])
def test_ranks_match_loop(spark, monkeypatch, tile_terms, tile_docs, block_items):
    for name, value in (("TILE_TERMS", tile_terms), ("TILE_DOCS", tile_docs), ("BLOCK_ITEMS", block_items)):
        monkeypatch.setattr(f"ledgerforge.llm.lexical.{name}", value)
    docs, items = made_up_tables()
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, score int").repartition(5)
    got = rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, items, 20)


@pytest.mark.parametrize("piece", [1, 5, 64])
def test_pieces_of_a_text(piece):
    text = "  One two2  " + "long" * 30 + " é.É one " * 9
    assert count_terms(text.encode(), TERM_BYTES, piece) == Counter(t.encode() for t in terms_of(text))


def test_items_named_by_text_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id int, text string")
    items = spark.createDataFrame([("x", "c")], "item_id string, text string")
    assert [r[:3] for r in rank_documents(docs, items).collect()] == [("x", 1, 2)]
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
