"""Blocks of documents that ask one another about hashes.

Finding what repeats anywhere in a corpus needs every hash of every document
to meet its equals. A row for each hash would make the shuffle many times the
corpus, so documents are first gathered in blocks of a few megabytes. A block
sends each hash once, as packed arrays dealt by hash range (``ask``); the task
that holds a range tells for each hash whether another block, or an earlier
one, has it too (``reply``), and the block reads the replies in the order in
which it asked. A passage that sits in a third of all documents is thus sent
once a block, not once a document.

Blocks are ranges of doc_id, so the order of blocks is the order of documents.
Everything is recomputed from its inputs, so a lost executor costs only its
own tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.vectors import U64

BLOCK_BYTES = 4 << 20
OTHER, EARLIER, MIXED = 1, 2, 4
#: The bits above these hold how many blocks have the key, as a power of two.
COUNT_SHIFT = 3
#: The kind of key that comes with its leading bytes, by which it is dealt and sorted first.
SUFFIX = "suffix"
ASKS = "bucket int, block int, kind string, size int, keys binary, extra binary"
REPLIES = "block int, kind string, bucket int, flags binary"


class Blocks:
    """``docs`` (doc_id, text) dealt into blocks by ranges of doc_id.

    Null ids come first; rows with the same id share a block. ``bits`` is how
    many leading bits of a hash choose its bucket, so that a bucket gets about
    as much as a block sends.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        size, = docs.agg(F.sum(F.octet_length("text"))).first()
        self.total_bytes = int(size or 0)
        count = max(1, math.ceil(self.total_bytes / block_bytes))
        key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
        cuts = []
        if count > 1:
            shares = [i / count for i in range(1, count)]
            cuts = docs.agg(F.percentile_approx(key, shares, min(10 * count, 1 << 30))).first()[0]
        cuts = np.unique(np.array(cuts, dtype=np.int64))

        @F.pandas_udf("int")
        def block_of(ids: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="left").astype(np.int32))

        self.rows = docs.select(block_of(key).alias("block"), "doc_id", "text")
        self.bits = max(2, math.ceil(math.log2(count + 1)))

    def ask(self, make: Callable[[pa.Table], list], replies: DataFrame | None = None) -> DataFrame:
        """Replies to what ``make`` asks for each block, given the earlier replies to the block if there are any."""
        def questions(block: int, asks: list) -> pa.Table:
            rows = [row for kind, buckets, keys, extra in asks for row in pack(block, kind, buckets, keys, extra)]
            return pa.Table.from_pylist(rows, schema=ASK_SCHEMA)

        asked = self.each(make, questions, ASKS, replies)
        return asked.groupBy("bucket").applyInArrow(reply, REPLIES)

    def each(self, work: Callable, wrap: Callable, schema: str, replies: DataFrame | None = None) -> DataFrame:
        """``wrap(block, work(documents[, replies]))`` of every block."""
        own = self.rows.groupBy("block")
        if replies is None:
            def alone(docs: pa.Table) -> pa.Table:
                return wrap(docs["block"][0].as_py(), work(in_order(docs)))
            return own.applyInArrow(alone, schema)

        def answered(docs: pa.Table, given: pa.Table) -> pa.Table:
            if not docs.num_rows:
                return wrap(0, None)
            return wrap(docs["block"][0].as_py(), work(in_order(docs), read_replies(given)))
        return own.cogroup(replies.groupBy("block")).applyInArrow(answered, schema)


ASK_SCHEMA = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("kind", pa.string()), ("size", pa.int32()),
                        ("keys", pa.binary()), ("extra", pa.binary())])
REPLY_SCHEMA = pa.schema([("block", pa.int32()), ("kind", pa.string()), ("bucket", pa.int32()),
                          ("flags", pa.binary())])


def in_order(docs: pa.Table) -> pa.Table:
    """By doc_id, then by text, so that a repeated id always gives the same order."""
    ids = docs["doc_id"]
    keys = [("doc_id", "ascending")] + [("text", "ascending")] * (len(ids.unique()) < len(ids))
    return docs.take(pc.sort_indices(docs, keys, null_placement="at_start"))


def leading_bits(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> U64(64 - bits)).astype(np.int32)


def pack(block: int, kind: str, buckets: np.ndarray, keys: np.ndarray, extra: np.ndarray | None) -> list[dict]:
    """A row for each bucket. ``buckets`` ascends; keys are distinct.

    ``keys`` is an array of 64-bit values, or of rows of leading bytes where
    fewer bits are enough.
    """
    if not len(buckets):
        return []
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return [{"bucket": int(buckets[a]), "block": block, "kind": kind, "size": int(b - a), "keys": keys[a:b].tobytes(),
             "extra": None if extra is None else extra[a:b].tobytes()}
            for a, b in zip(cuts, [*cuts[1:], len(buckets)], strict=True)]


def shorten(keys: np.ndarray, width: int) -> np.ndarray:
    """The leading ``width`` bytes of each sorted key."""
    return np.ascontiguousarray(keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width])


def lengthen(raw: bytes, size: int) -> np.ndarray:
    width = len(raw) // size
    full = np.zeros((size, 8), np.uint8)
    full[:, :width] = np.frombuffer(raw, np.uint8).reshape(size, width)
    return full.view(">u8").reshape(-1).astype(U64)


def reply(asked: pa.Table) -> pa.Table:
    """For each key of a bucket: whether another block has it, an earlier one has it, its extra values differ."""
    out = []
    for kind in asked["kind"].unique().to_pylist():
        rows = asked.filter(pc.equal(asked["kind"], kind)).sort_by("block").to_pylist()
        sizes = [r["size"] for r in rows]
        exact = len(rows[0]["keys"]) == 8 * sizes[0]
        keys = np.concatenate([np.frombuffer(r["keys"], U64) if exact else lengthen(r["keys"], r["size"])
                               for r in rows])
        extra = None if rows[0]["extra"] is None else np.concatenate([np.frombuffer(r["extra"], U64) for r in rows])
        if kind == SUFFIX:
            order, extra = np.lexsort((keys, extra)), None
        else:
            order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        flags = np.full(len(keys), EARLIER, np.uint8)
        flags[first] = 0
        often = np.ceil(np.log2(counts)).astype(np.uint8) << COUNT_SHIFT
        flags |= np.repeat((counts > 1) * np.uint8(OTHER) | often, counts)
        if extra is not None:
            extra = extra[order]
            # 0 stands for several values within one block
            mixed = (np.minimum.reduceat(extra, first) != np.maximum.reduceat(extra, first)) \
                | (np.minimum.reduceat(extra, first) == 0)
            flags |= np.repeat(mixed.astype(np.uint8) * MIXED, counts)
        back = np.empty_like(flags)
        back[order] = flags
        at = 0
        for r, size in zip(rows, sizes, strict=True):
            out.append({"block": r["block"], "kind": kind, "bucket": r["bucket"], "flags": back[at:at + size].tobytes()})
            at += size
    return pa.Table.from_pylist(out, schema=REPLY_SCHEMA)


def read_replies(given: pa.Table) -> dict[str, np.ndarray]:
    """The flags of each kind, in the order in which the block asked."""
    found: dict[str, list] = {}
    for row in given.sort_by("bucket").to_pylist():
        found.setdefault(row["kind"], []).append(np.frombuffer(row["flags"], np.uint8))
    return {kind: np.concatenate(parts) for kind, parts in found.items()}
