"""Removal of repeated word windows, keeping the first occurrence of each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerforge.llm.blocks import Blocks, leading_bits
from ledgerforge.llm.repeats import ask_runs, find_runs, judge_runs, repeated_windows, windows_of
from ledgerforge.llm.vectors import covered, flat_bytes, word_bounds, word_hashes

REMOVED = "doc_id long, n_words long, n_removed long, removed array<struct<first:int,last:int>>, kept string"
SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                    ("removed", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    ("kept", pa.string())])


def remove_repeated_words(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word that lies in a window of ``width`` words seen earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further left in the
    same document. Each document keeps its row: its number of words, how many
    were removed, the removed intervals (word numbers from 0, last inclusive)
    and the words that stay, joined by a space. Null and empty texts have no
    words. Rows with a repeated doc_id count as one after another by text; a
    null doc_id comes before all others.
    """
    blocks = Blocks(docs)
    bits = blocks.bits

    def runs_of(rows: pa.Table):
        flat, offsets = flat_bytes(rows["text"])
        starts, ends, bounds = word_bounds(flat, offsets)
        return find_runs(word_hashes(flat, starts, ends), bounds, width), flat, starts, ends, bounds

    def ask_windows(rows: pa.Table, given: dict) -> list:
        runs = runs_of(rows)[0]
        hashes = np.unique(windows_of(runs, judge_runs(runs, given, True)[1])[1])
        return [("window", leading_bits(hashes, bits), hashes, None)]

    def keep(rows: pa.Table, given: dict) -> tuple:
        runs, flat, starts, ends, bounds = runs_of(rows)
        gone = covered(repeated_windows(runs, given, True), width, len(starts))
        return rows, flat, starts, ends, bounds, gone

    stretches = blocks.ask(lambda rows: ask_runs(runs_of(rows)[0], bits))
    windows = blocks.ask(ask_windows, stretches)
    return blocks.each(keep, kept_words, REMOVED, stretches.unionAll(windows))


def kept_words(block: int, found: tuple | None) -> pa.Table:
    out = []
    if found:
        rows, flat, starts, ends, bounds, gone = found
        for i, doc_id in enumerate(rows["doc_id"].to_pylist()):
            a, b = bounds[i], bounds[i + 1]
            lost = gone[a:b]
            edge = np.flatnonzero(np.diff(np.concatenate([[0], lost, [0]])))
            words = [flat[s:e].tobytes() for s, e in zip(starts[a:b][~lost], ends[a:b][~lost], strict=True)]
            out.append({"doc_id": doc_id, "n_words": int(b - a), "n_removed": int(lost.sum()),
                        "removed": [{"first": int(x), "last": int(y) - 1} for x, y in edge.reshape(-1, 2)],
                        "kept": b" ".join(words).decode()})
    return pa.Table.from_pylist(out, schema=SCHEMA)
