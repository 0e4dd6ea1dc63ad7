"""Shards: near equal sizes, whole groups of copies, slots without gaps."""

import random
import zlib
from collections import defaultdict

import pytest

from ledgerforge.llm.sharding import shard_documents


def made_up_rows():
    """Made-up documents of very different sizes; a third are copies, some rows are equal throughout."""
    rng = random.Random(2)
    rows = [(i, "é" * rng.choice([0, 3, 50, 400]) + str(i)) for i in range(3000)]
    rows += [(5000 + i, "copy " * 60) for i in range(1500)] + [(-1, "same row")] * 400
    return rows + [(None, None), (None, "no id"), (9000, None), (9001, ""), (9002, "long " * 300)]


@pytest.mark.parametrize("part_rows", [1_000_000, 20])
def test_shards_are_even(spark, monkeypatch, part_rows):
    monkeypatch.setattr("ledgerforge.llm.sharding.PART_ROWS", part_rows)
    rows = made_up_rows()
    frame = spark.createDataFrame([(*r, "own", "x") for r in rows], "doc_id long, text string, shard string, source string")
    got = shard_documents(frame, 8)
    assert got.columns == ["doc_id", "text", "source", "size", "text_crc32", "shard", "slot"]
    got = got.collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted(rows, key=str)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = (r.text or "").encode()
        assert (r.size, r.text_crc32, r.source) == (len(data) + 16, zlib.crc32(data), "x")
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 1516 + 0.002 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only a group in which a border falls is in several shards.
    assert sum(len(h) > 1 for h in homes.values()) <= 7


def test_more_shards_than_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "bb")], "doc_id long, text string")
    assert {r.shard for r in shard_documents(rows, 5).collect()} <= set(range(5))
    assert shard_documents(rows, 1).filter("shard = 0").count() == 2
    assert shard_documents(rows.limit(0), 5).count() == 0
