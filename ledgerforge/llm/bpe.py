"""BPE encoding and decoding by dynamic programming over prefixes.

BPE gives every prefix of a word exactly one encoding, so the last token of
each prefix determines them all. An automaton finds the vocabulary tokens that
end at a position; the one that can follow the encoding before it is the last
token there. Two tokens can stand side by side if no merge would have joined
pieces across their border. Following the last tokens back from the end of the
word gives its ids, in one pass and without a queue of merges.
"""

from __future__ import annotations

import functools
import json
import math
import os
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

ENCODED = "doc_id long, ids array<int>, decoded string"
#: Distinct words whose ids a worker remembers; the memory is emptied when full.
REMEMBERED = 400_000
#: Shifts the last character of a word, which has tokens of its own.
END = 0x1000
ROWS = 256


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """A lower-casing byte-level BPE with word ends, read from a tokenizer description in JSON."""

    def __init__(self, description: str):
        model = json.loads(description)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        splits = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(splits.replace(r"\s", r"\p{White_Space}"))
        self.bytes = byte_characters()
        vocabulary, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], r) for r, (a, b) in reversed([*enumerate(merges)])}
        self.right = functools.cache(lambda t: self._pieces(parts, t, 1))
        self.left = functools.cache(lambda t: self._pieces(parts, t, 0))
        self.fits = functools.lru_cache(1 << 18)(self._fits)
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in self.special.values():
                continue
            ends = token.endswith(end) and token != end
            text = token[:-len(end) - 1] + chr(ord(token[-len(end) - 1]) + END) if ends else token
            if i not in parts or self.fits(*parts[i][:2], parts[i][2]):
                self.automaton.add_word(text, (i, len(text)))
        self.automaton.make_automaton()
        self.known = Remembered(self.encode_word)

    @staticmethod
    def _pieces(parts: dict, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one side of a token, smallest first, each with the rank of the merge that ends it."""
        found, until = [], math.inf
        while token in parts:
            found.append((token, until))
            until = parts[token][2]
            token = parts[token][side]
        return [*found, (token, until)][::-1]

    def _fits(self, a: int, b: int, below: float = math.inf) -> bool:
        """Whether no merge of a rank under ``below`` joins pieces of a and b while both tokens form."""
        left, right = self.right(a), self.left(b)
        i = j = 0
        while True:
            (u, u_until), (v, v_until) = left[i], right[j]
            rank = self.ranks.get((u, v), math.inf)
            if rank < below and rank < u_until and rank <= v_until:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if u_until <= v_until:
                i += 1
            else:
                j += 1

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as packed 32-bit integers."""
        text = word if word.isascii() and word.isprintable() else "".join(map(self.bytes.__getitem__, word.encode()))
        text = text[:-1] + chr(ord(text[-1]) + END)
        last: list = [None] * (len(text) + 1)
        fits = self.fits
        for at, (token, size) in self.automaton.iter(text):
            if last[at + 1] is None:
                start = at + 1 - size
                if not start or last[start] is not None and fits(last[start][0], token):
                    last[at + 1] = (token, start)
        ids, at = [], len(text)
        while at:
            token, at = last[at]
            ids.append(token)
        return np.array(ids[::-1], np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; special tokens are found before it is lower-cased."""
        packed = []
        for part in self.split_special.split(text or "") if self.split_special else [text or ""]:
            if part in self.special:
                packed.append(np.int32(self.special[part]).tobytes())
            elif part:
                # lower-cased letter by letter, so a final sigma is no exception
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                packed += map(self.known.__getitem__, self.words.findall(part))
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as they stand in the vocabulary, joined by a space."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


class Remembered(dict):
    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self.make(word)
        return ids


@functools.lru_cache(maxsize=2)
def load(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordBpe(f.read())


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, token ids and the decoded text of every document, for the tokenizer file at ``tokenizer``.

    Spark carries the file to all executors. Null and empty texts have no ids
    and decode to an empty text. Rows are encoded one by one, in any number of
    tasks, without a shuffle.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(name)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [bpe.encode(text) for text in part["text"].to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(map(bpe.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)
