"""Packing: ids against the tokenizer itself, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kegstack.llm.packing import pack_documents, pack_lengths

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_lengths_are_packed_whole_and_tight():
    rng = np.random.default_rng(1)
    for shape in (rng.integers(1, 2049, 5000), rng.geometric(1 / 700, 4000).clip(1, 2048), np.full(50, 700), np.array([2048, 1]), rng.integers(300, 2049, 999)):
        counts = np.bincount(shape, minlength=2049)
        kinds = pack_lengths(counts, 2048)
        packed = np.zeros(2049, dtype=int)
        for times, lengths in kinds:
            assert times > 0 and sum(lengths) <= 2048
            np.add.at(packed, lengths, times)
        assert (packed == counts).all()
    counts = np.bincount(rng.geometric(1 / 500, 20000).clip(1, 2048), minlength=2049)
    used = sum(t for t, _ in pack_lengths(counts, 2048))
    assert used <= 1.01 * (counts * np.arange(2049)).sum() / 2048
    assert pack_lengths(np.zeros(2049, dtype=int), 2048) == []


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_long_words_of_two_letters_are_told_apart(spark):
    # Made-up words: each letter says whether its position has an odd number of one bits, and the second word has them swapped.
    words = ["".join(pair[i.bit_count() % 2] for i in range(4096)) for pair in ("ab", "ba")]
    got = pack_documents(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").coalesce(1), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, word in enumerate(words):
        ids = np.array([*tokenizer.encode(word, add_special_tokens=False).ids, 0], dtype="<u4")
        for r in (r for r in got if r.doc_id == doc):
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_pieces_hold_the_tokenizers_ids(spark):
    rng = random.Random(2)
    # Made-up texts with odd white space, signs, contractions and several scripts.
    signs = [" ", "  ", "\n", "\n\n", "\t", " ", "   ", " ", "　", "it's", "'ll", "é", "Ñandú", "×", "word", "12", "3.5", "...", "<|endoftext|>", "中文", "\U0001f600", "don", "'", "a", "\r\n", "\x85", "\x1c"]
    texts = {i: "".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "long text " * 5000, 403: "x" * 30_000, 404: texts[7]}
    df = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, length int")
    got = pack_documents(df, TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        mine = sorted(pieces[doc], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 2048)))
        assert all(r.length == 2048 for r in mine[1:])
        at = 0
        for r in mine:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes()), (doc, text)
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []
