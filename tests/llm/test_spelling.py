"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from ledgerforge.llm.spelling import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(counts, min_length=5, min_count=3):
    n = {w: c for w, c in counts.items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def made_up_counts():
    """Made-up words: families around common stems, over few letters, so that many are near one another."""
    rng = random.Random(3)
    found = Counter({"abcde": 50, "abcd": 90, "éclair": 9, "eclair": 40, "Ωmega": 5, "omega": 11, "rare": 2, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12})
    for _ in range(60):
        stem = "".join(rng.choice("abcé") for _ in range(rng.randint(4, 12)))
        for _ in range(rng.randint(1, 12)):
            word, at = stem, rng.randrange(len(stem))
            word = word[:at] + rng.choice(["", "a", "bc", "é"]) + word[at + rng.randint(0, 1):]
            found[word] += rng.choice([1, 3, 3, 7, 20])
    found["x" * 3000] += 4
    found["x" * 3001] += 8
    return found


@pytest.mark.parametrize("group_words, bucket_words", [(20_000, 20_000), (20_000, 40), (5, 60)])
def test_variants_match_all_pairs(spark, monkeypatch, group_words, bucket_words):
    monkeypatch.setattr("ledgerforge.llm.spelling.GROUP_WORDS", group_words)
    monkeypatch.setattr("ledgerforge.llm.spelling.BUCKET_WORDS", bucket_words)
    counts = made_up_counts()
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [(None, 7)]
    got = group_variants(spark.createDataFrame(rows, "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == brute(counts)


def test_words_of_texts(spark):
    texts = [(1, "Één two-TWO Ünder\x00x×y ÷ āb 中文abc"), (1, "two"), (None, "Lone"), (3, None), (4, ""), (5, "word " * 40_000)]
    got = count_words(spark.createDataFrame([(*t, "extra") for t in texts], "doc_id long, text string, word string")).collect()
    want = []
    for doc_id, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        want += [(doc_id, w, n) for w, n in Counter(re.findall("[A-Za-zÀ-ÿ]+", lowered)).items()]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_words(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
