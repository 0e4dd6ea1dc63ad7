"""Repeated words and bytes against brute force."""

import re

import pytest

from ledgerforge.llm.substring_dedup import remove_repeated_words
from ledgerforge.llm.suffix_dedup import remove_repeated_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_words(rows, width):
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                gone.update(range(i, i + width))
            seen.add(window)
        out.setdefault(doc_id, []).append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return {k: sorted(v) for k, v in out.items()}


def brute_bytes(rows, width):
    count, out = {}, {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, t in texts:
        for i in range(len(t) - width + 1):
            count[t[i:i + width]] = count.get(t[i:i + width], 0) + 1
    for doc_id, t in texts:
        gone = set()
        for i in range(len(t) - width + 1):
            if count[t[i:i + width]] > 1:
                gone.update(range(i, i + width))
        out.setdefault(doc_id, []).append((len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    return {k: sorted(v) for k, v in out.items()}


def odd_rows():
    """Made-up texts with repeats across, within and at the ends of documents."""
    base = [f"w{i * 7919 % 997}" for i in range(400)]
    passage = " ".join(base[:60])
    return [(5, passage), (1, "x " + passage + " y"), (2, None), (3, ""), (4, " \t\n"), (6, "a " * 90),
            (7, " ".join(base[30:200])), (8, " ".join(base[100:150] + ["z"] + base[150:260])), (9, "é ü " * 50),
            (10, "é ü " * 49 + "ende"), (11, "kurz"), (11, "kurz"), (11, passage), (None, passage[5:300]),
            (12, "ab" * 300), (13, " ".join(base[255:400]))]


@pytest.mark.parametrize("width", [5, 20])
@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_words_match_brute_force(spark, monkeypatch, width, block_bytes):
    monkeypatch.setattr("ledgerforge.llm.blocks.Blocks.__init__.__defaults__", (block_bytes,))
    rows = odd_rows()
    got = {}
    for r in remove_repeated_words(spark.createDataFrame(rows, "doc_id long, text string"), width).collect():
        assert r.n_removed == sum(x["last"] - x["first"] + 1 for x in r.removed)
        got.setdefault(r.doc_id, []).append((r.n_words, r.n_removed, r.kept))
    assert {k: sorted(v) for k, v in got.items()} == brute_words(rows, width)


@pytest.mark.parametrize("width", [30, 101])
@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_bytes_match_brute_force(spark, monkeypatch, width, block_bytes):
    monkeypatch.setattr("ledgerforge.llm.blocks.Blocks.__init__.__defaults__", (block_bytes,))
    rows = odd_rows()
    got = {}
    for r in remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), width).collect():
        assert r.n_removed == sum(x["end"] - x["start"] for x in r.removed)
        got.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, bytes(r.kept)))
    assert {k: sorted(v) for k, v in got.items()} == brute_bytes(rows, width)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(none).count() == remove_repeated_bytes(none).count() == 0
