"""Terms of very long texts, a piece at a time."""

from __future__ import annotations

from collections import Counter

PIECE_BYTES = 1 << 20


def separated(kept: bytes) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and turns all bytes but ``kept`` into spaces."""
    return bytes(b if b in kept else 32 for b in bytes(range(256)).lower())


def count_terms(text: bytes, table: bytes, piece: int = PIECE_BYTES) -> Counter:
    """How often each term of ``text`` occurs.

    The text is cut at separators into pieces of about ``piece`` bytes, so that
    a long one never has all its terms in memory, only the distinct ones.
    """
    text, found, at = text.translate(table), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        found.update(text[at:end].split())
        at = end
    return found
