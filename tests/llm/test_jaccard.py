"""Similarity components against all pairs."""

import random
import re

import pytest

from ledgerforge.llm.jaccard import link_similar

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((r[0], len(s), least.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets))), key=str)


def made_up_rows():
    """Made-up texts: near copies at all distances from their source, short ones, blanks and repeated rows."""
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one TWO"), (905, "one"), (None, "lone null id"),
            (906, "a b c d"), (906, "a b c d"), (907, "É b c d"), (908, "é b c d")]
    for k in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([5, 30, 90, 300]))]
        for j in range(rng.choice([1, 4, 12])):
            words = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 18))):
                words[rng.randrange(len(words))] = "x" + str(rng.random())
            rows.append((k * 50 + 49 - j, " ".join(words)))
    return rows


@pytest.mark.parametrize("block_bytes", [900, 1 << 20])
@pytest.mark.parametrize("percent, family", [(85, 2000), (85, 3), (60, 4)])
def test_components_match_all_pairs(spark, monkeypatch, block_bytes, percent, family):
    monkeypatch.setattr("ledgerforge.llm.jaccard.FAMILY", family)
    monkeypatch.setattr("ledgerforge.llm.blocks.Blocks.__init__.__defaults__", (block_bytes,))
    rows = made_up_rows()
    got = link_similar(spark.createDataFrame(rows, "doc_id long, text string"), 4, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 4, percent)


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0
