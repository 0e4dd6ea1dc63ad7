"""Removal of every long byte string that occurs more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerforge.llm.blocks import SUFFIX, Blocks
from ledgerforge.llm.repeats import ask_runs, find_runs, judge_runs, repeated_windows, windows_of
from ledgerforge.llm.vectors import U64, byte_values, covered, flat_bytes

LEAD = 7
REMOVED = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:int,end:int>>, kept binary"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ("kept", pa.binary())])


def remove_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """Remove every byte of a ``width``-byte string that also starts anywhere else, itself included.

    Suffixes that can't repeat, and whole stretches that do, are told apart by
    their anchors first (see ``repeats``). The suffixes that remain are dealt
    by splitters sampled from the corpus on their leading bytes, sorted in
    their range by leading bytes and then by the fingerprint of their first
    ``width`` bytes, and compared with their neighbours. A splitter compares
    leading bytes whole, so equal suffixes always share a range.

    Each document keeps its row: its size in UTF-8, the bytes removed, the
    maximal removed spans (end exclusive) and the bytes that stay. A null text
    counts as empty. Matches never cross documents; copies of a row count as
    occurrences.
    """
    blocks = Blocks(docs)
    splitters = sample_splitters(docs, 1 << blocks.bits)

    def runs_of(rows: pa.Table):
        flat, offsets = flat_bytes(rows["text"])
        return find_runs(byte_values()[flat], offsets, width), flat, offsets

    def distinct_suffixes(flat: np.ndarray):
        def distinct(starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.lexsort((hashes, leading_bytes(flat, starts)))
            fresh = np.append(True, hashes[order][1:] != hashes[order][:-1])
            which = np.empty(len(order), np.int64)
            which[order] = np.cumsum(fresh) - 1
            return order[fresh], which
        return distinct

    def ask_suffixes(rows: pa.Table, given: dict) -> list:
        runs, flat, _ = runs_of(rows)
        starts, hashes = windows_of(runs, judge_runs(runs, given, False)[1])
        if not len(starts):
            return []
        first, _ = distinct_suffixes(flat)(starts, hashes)
        leads = leading_bytes(flat, starts[first])
        return [(SUFFIX, np.searchsorted(splitters, leads, side="right").astype(np.int32), hashes[first], leads)]

    def keep(rows: pa.Table, given: dict) -> tuple:
        runs, flat, offsets = runs_of(rows)
        found = repeated_windows(runs, given, False, SUFFIX, distinct_suffixes(flat))
        return rows, flat, offsets, covered(found, width, len(flat))

    bits = blocks.bits
    stretches = blocks.ask(lambda rows: ask_runs(runs_of(rows)[0], bits))
    suffixes = blocks.ask(ask_suffixes, stretches)
    return blocks.each(keep, kept_bytes, REMOVED, stretches.unionAll(suffixes))


def leading_bytes(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lead = np.zeros(len(starts), U64)
    for i in range(LEAD):
        lead = (lead << U64(8)) | flat[starts + i].astype(U64)
    return lead


def sample_splitters(docs: DataFrame, ranges: int) -> np.ndarray:
    """Leading bytes that part the suffixes in about equal ranges, from one place in every document."""
    place = F.pmod(F.xxhash64("doc_id", "text"), F.greatest(F.length("text"), F.lit(1))).cast("int") + 1
    lead = F.rpad(F.hex(F.encode(F.substring("text", place, F.lit(LEAD)), "UTF-8")), 2 * LEAD, "0")
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx(F.conv(lead, 16, 10).cast("long"), shares, 10 * ranges)).first()[0]
    return np.unique(np.array(found or [], dtype=U64))


def kept_bytes(block: int, found: tuple | None) -> pa.Table:
    out = []
    if found:
        rows, flat, offsets, gone = found
        for i, doc_id in enumerate(rows["doc_id"].to_pylist()):
            a, b = offsets[i], offsets[i + 1]
            lost = gone[a:b]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], lost, [0]])))
            out.append({"doc_id": doc_id, "n_bytes": int(b - a), "n_removed": int(lost.sum()),
                        "removed": [{"start": int(x), "end": int(y)} for x, y in edge.reshape(-1, 2)],
                        "kept": flat[a:b][~lost].tobytes()})
    return pa.Table.from_pylist(out, schema=SCHEMA)
