"""Vectorised text helpers: whole columns of text as flat byte, word and hash arrays.

All functions take a column of text as an Arrow array and work on its flat
buffer, so no Python loop runs over documents, words or bytes. Hashes are
64-bit: a polynomial with a random value for each symbol, followed by a
bijective scramble.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = U64(6364136223846793005)
BASE_INVERSE = U64(pow(6364136223846793005, -1, 1 << 64))
#: Word separators: space and the control characters from tab to carriage return.
SEPARATORS = [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


@functools.lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    return scramble(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        size = max(n, 1 << 12)
        have = np.full(size, base, dtype=U64)
        have[0] = 1
        np.cumprod(have, out=have)
        if size <= 1 << 24:
            _POWERS[int(base)] = have
    return have[:n]


def flat_bytes(text: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets of its rows; null counts as empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    if isinstance(text, pa.ChunkedArray):
        text = pa.concat_arrays(text.chunks) if text.num_chunks else pa.array([], pa.large_string())
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset:text.offset + len(text) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column`` each; a longer text stands alone."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(upto):
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def lower_ascii(flat: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all else unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[flat]


def word_bounds(flat: np.ndarray, offsets: np.ndarray,
                separators: list[int] = SEPARATORS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (with the total at the end)."""
    solid = np.ones(256, bool)
    solid[separators] = False
    solid = solid[flat]
    before = np.empty_like(solid)
    before[1:] = solid[:-1]
    before[offsets[:-1][offsets[:-1] < len(flat)]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty_like(solid)
    after[:-1] = solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    after[last] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of values[j] * BASE**j over j < i, for i from 0 to the length."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every span [start, end) of the sequence behind ``sums``; equal content, equal hash."""
    return scramble((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(sums))[starts]
                    + (ends - starts).astype(U64) * U64(0x9E3779B97F4A7C15))


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_sums(byte_values()[flat]), starts, ends)


def rolling_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``width`` symbols, by its start."""
    n = max(0, len(sums) - width)
    return scramble((sums[width:] - sums[:n]) * powers(BASE_INVERSE, len(sums))[:n]) if n else np.zeros(0, U64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:n], low[width - span:width - span + n])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
    return first + np.arange(total)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of ``width`` that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change[:-1]) > 0
