"""Encoding against the tokenizers library, on the same vocabulary file."""

import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerforge.llm.bpe import WordBpe, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Made-up texts: odd white space, accents, emoji, special tokens, long runs and random letters."""
    rng = random.Random(3)
    texts = [None, "", " ", "Hello World's they'll 12345 $%^", "ΣΑΣ ΟΔΟΣ", "İstanbul ǅ", "é é", "a b c\x1cd\x85e",
             "x<|endoftext|>Y<|startoftext|>", "<|EndOfText|>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 9, "😀😃 日本語テキスト", "\x00\x01", "''s'S",
             "thereinthehahahaha " * 40, "½ ² ٣ Ⅷ", "!!!!!!!!???..----====", "﻿bom", "_under_score_"]
    for letters in ("aeinrst", "abcdefghijklmnopqrstuvwxyz", "éèüöaen ", "!?.,-'\" s"):
        texts += ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(700)]
    return texts


def test_same_ids_and_text_as_library(path):
    own, library = WordBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    for text in made_up_texts():
        want = library.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text).tolist() == want, text
        assert own.decode(own.encode(text)) == library.decode(want, skip_special_tokens=False)


def test_documents(spark, path):
    rows = [(i, t, "more") for i, t in enumerate(made_up_texts()[:30])] + [(None, "null id", None), (1, "twice", None)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), path).collect()
    library = Tokenizer.from_file(path)
    want = sorted(((i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows), key=str)
    assert sorted(((r.doc_id, r.ids) for r in found), key=str) == want
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
