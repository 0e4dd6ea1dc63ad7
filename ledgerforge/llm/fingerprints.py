"""Document fingerprints from locally consistent parsing.

Deterministic coin tossing cuts a text into short phrases by looking only at a
few neighbouring symbols; the phrases, named by their content, are cut again,
level by level. So equal passages get equal phrases inside, wherever they
stand, and an edit changes only the phrases around it. A fingerprint keeps the
least of several hashes of a text's phrase names: the share of equal places in
two fingerprints estimates how much of the two texts is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerforge.llm.vectors import U64, byte_values, flat_bytes, pieces, prefix_sums, scramble, span_hashes

PLACES = 64
#: Two levels of phrases above the first: about 40 bytes each.
LEVELS = 3
#: Rounds that bring 64-bit names down to labels under 8.
TOSSES = 3
SLICE_BYTES = 2 << 20


def toss(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each label first differs from its left neighbour's, with the bit that it has there."""
    one = label.dtype.type(1)
    apart = np.empty_like(label)
    apart[1:] = label[1:] ^ label[:-1]
    apart[first] = one
    lowest = np.bitwise_count((apart & (~apart + one)) - one)
    return (lowest << np.uint8(1)) | ((label >> lowest.astype(label.dtype)) & one).astype(np.uint8)


def parse(names: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases that the symbols of each row form, and where each row's begin."""
    if not len(names):
        return names, bounds
    first = np.zeros(len(names) + 1, bool)
    first[bounds] = True
    # a run of one symbol becomes a symbol of its own, so neighbours differ
    fresh = first[:-1].copy()
    fresh[1:] |= names[1:] != names[:-1]
    at = np.flatnonzero(fresh)
    length = np.diff(np.append(at, len(names))).astype(U64)
    names = np.where(length > 1, scramble(names[at] + length), names[at])
    bounds = np.searchsorted(at, bounds)
    first = np.zeros(len(names) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    label = names
    for _ in range(TOSSES):
        label = toss(label, first)
    starts = first.copy()
    peak = (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:])
    starts[1:-1] |= peak & ~first[2:]
    at = np.flatnonzero(starts)
    found = span_hashes(prefix_sums(names), at, np.append(at[1:], len(names)))
    return found, np.searchsorted(at, bounds)


def fingerprints(text: pa.Array) -> list[str]:
    """A fingerprint of 64 places of 16 bits for each text, in hexadecimal; null counts as empty."""
    flat, offsets = flat_bytes(text)
    cuts = [0]
    while cuts[-1] < len(offsets) - 1:
        upto = int(np.searchsorted(offsets, offsets[cuts[-1]] + SLICE_BYTES, side="right")) - 1
        cuts.append(min(max(upto, cuts[-1] + 1), len(offsets) - 1))
    out = []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        names, bounds = byte_values()[flat[offsets[a]:offsets[b]]], offsets[a:b + 1] - offsets[a]
        for _ in range(LEVELS):
            names, bounds = parse(names, bounds)
        places = np.full((b - a, PLACES), 0xFFFF, ">u2")
        full = np.flatnonzero(np.diff(bounds))
        if len(full):
            for k in range(PLACES):
                mixed = names * U64(2 * k + 0x9E3779B97F4A7C15) ^ (names >> U64(29))
                least = np.minimum.reduceat(mixed * U64(0xBF58476D1CE4E5B9), bounds[:-1][full])
                places[full, k] = (scramble(least) & U64(0xFFFF)).astype(np.uint16)
        out += [row.tobytes().hex() for row in places]
    return out


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps text columns to the new names.

    Equal texts get equal fingerprints. All null and empty texts share one. A
    new name must not be in use. The other columns stay as they are.
    """
    schema = StructType([*rows.schema, *[StructField(name, StringType()) for name in texts.values()]])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, next(iter(texts))):
            # a text that stands in several rows or columns is parsed once
            found = pa.chunked_array([batch[c].fill_null("") for c in texts]).combine_chunks().dictionary_encode()
            places = pa.array(fingerprints(found.dictionary), pa.string()).take(found.indices)
            more = [places.slice(i * batch.num_rows, batch.num_rows) for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, *texts.values()])

    return rows.mapInArrow(work, schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal places of two fingerprints, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    places = F.sequence(F.lit(0), F.lit(PLACES - 1))
    return F.size(F.filter(places, lambda i: a.substr(i * 4 + 1, F.lit(4)) == b.substr(i * 4 + 1, F.lit(4)))) / PLACES
