"""Exact search for windows of a fixed length that occur more than once in a corpus.

Every sub-window of half that length is hashed (Rabin-Karp). Most whole windows
need neither be hashed nor meet their equals one by one:

* A window's *anchor* is its sub-window of half the length with the least
  hash. Equal windows have equal anchors, and neighbouring windows mostly
  share theirs, so a document is a row of *runs* of windows with one anchor.
  If an anchor occurs once in the corpus, no window of its run repeats.
* If the stretch that a run's windows span occurs elsewhere with the same
  anchor, all of them repeat.
* What is left are the edges of repeated stretches. Only for these, where one
  anchor occurs within different stretches, is each window asked for by
  itself.

Results are exact but for collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ledgerforge.llm.blocks import EARLIER, MIXED, OTHER, leading_bits
from ledgerforge.llm.vectors import U64, prefix_sums, ranges, rolling_hashes, scramble, sliding_minimum, span_hashes


@dataclass
class Runs:
    """Runs of windows that share an anchor, in the order of the text."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    stretches: np.ndarray
    sums: np.ndarray
    width: int


def find_runs(symbols: np.ndarray, bounds: np.ndarray, width: int) -> Runs:
    """Runs of all windows of ``width`` symbols that don't cross one of ``bounds``."""
    part = (width + 1) // 2
    sums = prefix_sums(symbols)
    grams = rolling_hashes(sums, part)
    n = len(symbols) - width + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(U64), none.astype(U64), sums, width)
    # the leading half of the hash, then the place: ties go to the leftmost
    least = sliding_minimum((grams & U64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=U64), width - part + 1)
    anchor = (least & U64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(n, bool)
    ends = bounds[1:-1]
    low = np.clip(ends - width + 1, 0, n)
    whole[ranges(low, np.clip(ends, 0, n) - low)] = False
    fresh = np.ones(n, bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    starts = np.flatnonzero(fresh & whole)
    stops = np.flatnonzero(whole & np.append(fresh[1:] | ~whole[1:], True)) + 1
    at = anchor[starts]
    stretch = span_hashes(sums, starts, stops + width - 1)
    stretch = scramble(stretch + (at - starts).astype(U64)) | U64(1)
    return Runs(starts, stops - starts, grams[at], stretch, sums, width)


def ask_runs(runs: Runs, bits: int) -> list:
    """Questions about anchors (does it occur in different stretches?) and stretches (does it occur elsewhere?)."""
    anchors, at, counts = np.unique(runs.anchors, return_index=True, return_counts=True)
    order = np.argsort(runs.anchors, kind="stable")
    own = runs.stretches[order]
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    seen = runs.stretches[at]
    if len(anchors):
        seen = np.where(np.minimum.reduceat(own, first) == np.maximum.reduceat(own, first), seen, U64(0))
    stretches = np.unique(runs.stretches)
    return [("anchor", leading_bits(anchors, bits), anchors, seen),
            ("stretch", leading_bits(stretches, bits), stretches, None)]


def judge_runs(runs: Runs, given: dict[str, np.ndarray], keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Of each run: whether all its windows repeat, and whether its windows must be asked for one by one."""
    if not len(runs.starts):
        return np.zeros(0, bool), np.zeros(0, bool)
    _, which = np.unique(runs.anchors, return_inverse=True)
    mixed = given["anchor"][which] & MIXED > 0
    _, first, which, counts = np.unique(runs.stretches, return_index=True, return_inverse=True, return_counts=True)
    flags = given["stretch"][which]
    leads = np.zeros(len(runs.starts), bool)
    leads[first] = True
    later = (flags & EARLIER > 0) | ~leads
    repeated = later if keep_first else (flags & OTHER > 0) | (counts[which] > 1)
    return repeated, mixed & ~later


def windows_of(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of the chosen runs."""
    starts = ranges(runs.starts[chosen], runs.lengths[chosen])
    return starts, span_hashes(runs.sums, starts, starts + runs.width)


def repeated_windows(runs: Runs, given: dict[str, np.ndarray], keep_first: bool, kind: str = "window",
                     distinct: Callable = lambda starts, hashes: np.unique(hashes, True, True)[1:]) -> np.ndarray:
    """Starts of all windows that occur elsewhere, or earlier with ``keep_first``.

    ``distinct(starts, hashes)`` gives the leftmost of each distinct window, in
    the order in which they were asked for, and the number of each window in
    that order.
    """
    repeated, single = judge_runs(runs, given, keep_first)
    sure = ranges(runs.starts[repeated], runs.lengths[repeated])
    if not single.any():
        return sure
    starts, hashes = windows_of(runs, single)
    first, which = distinct(starts, hashes)
    flags = given[kind][which]
    if keep_first:
        leads = np.zeros(len(starts), bool)
        leads[first] = True
        again = (flags & EARLIER > 0) | ~leads
    else:
        again = (flags & OTHER > 0) | (np.bincount(which)[which] > 1)
    return np.concatenate([sure, starts[again]])
