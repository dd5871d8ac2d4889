"""Tokenizer alignment: against whole texts encoded by the tokenizers themselves and all pairs of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kegstack.llm import alignment
from kegstack.llm.alignment import align_tokenizers, aligned_documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(A), reason="needs the tokenizer files")


def _spans(parts: list[bytes]) -> list[tuple[int, int]]:
    at, out = 0, []
    for part in parts:
        out.append((at, at + len(part)))
        at += len(part)
    return out


def plain(texts: dict[int, str | None]):
    """Per document its counts, groups and linked ids, found by comparing all tokens."""
    tokenizer, pieces = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    out = {}
    for doc, text in texts.items():
        full = " " + (text or "")
        a = tokenizer.encode(full, add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_parts = [bytes(byte[c] for c in tokenizer.id_to_token(i)) for i in a]
        b_parts = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_parts) != full.encode() or b"".join(b_parts) != full.encode():
            out[doc] = (0, 0, 0, [], "")
            continue
        a_spans, b_spans = _spans(a_parts), _spans(b_parts)
        ends = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [";".join(["|".join(",".join(str(i) for i, (s, e) in zip(ids, spans) if start <= s and e <= end) for ids, spans in ((a, a_spans), (b, b_spans)))]) for start, end in zip([0, *ends], ends)]
        linked = [(a[i], b[j]) for i, (s, e) in enumerate(a_spans) for j, (t, f) in enumerate(b_spans) if s < f and t < e]
        out[doc] = (len(a), len(b), len(ends), linked, hashlib.sha256(";".join(groups).encode()).hexdigest())
    return out


def rated(found):
    counts = Counter(p for *_, linked, _ in found.values() for p in linked)
    most: dict[int, int] = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return {d: (a, b, g, len(linked), sum(counts[p] == most[p[1]] for p in linked), sum(counts[p] for p in linked), sha) for d, (a, b, g, linked, sha) in found.items()}


def test_equals_all_pairs(spark, tmp_path):
    rng = random.Random(4)
    # Made-up texts with odd white space, signs, byte fallback and several scripts.
    signs = [" ", " ", " ", "  ", "   ", "\n", "\n ", " \n", "\t", "\xa0", " ", "　", "\x85", "\x1c", "\x00", "▁", "it's", "'ll", "é", "é", "ﬁ", "×", "word", "tokenizer", "12", "3.5", "...", "<|endoftext|>", "<s>", "<0x41>", "中文", "\U0001f600", "Straße", "a", "\r\n"]
    texts = {i: "".join(rng.choice(signs) for _ in range(rng.randint(1, 40))) for i in range(300)}
    texts |= {i: " ".join(rng.choice(signs[15:]) for _ in range(20)) for i in range(300, 400)}
    texts |= {400: None, 401: "", 402: " ", 403: "   ", 404: "a ", 405: "x" * 3000, 406: texts[7], 407: "the end. " * 300}
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()], "doc_id long, text string, n_a int, row string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    want = rated(plain(texts))
    assert sum(r[0] > 0 for r in want.values()) > 200
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = {r.doc_id: tuple(r[c] for c in columns) for r in aligned_documents(spark, str(tmp_path)).collect()}
    assert {d: (texts[d], got[d], want[d]) for d in texts if got[d] != want[d]} == {}


def test_counterparts_and_no_rows(spark):
    df = spark.createDataFrame([(1, "the same words and the same ids"), (1, "the same")], "doc_id long, text string")
    docs, pairs = align_tokenizers(df, A, B)
    assert docs.count() == 2
    assert pairs.filter("best").select("b").distinct().count() == pairs.select("b").distinct().count()
    assert max(r["count"] for r in pairs.collect()) == 3
    docs, pairs = align_tokenizers(df.limit(0), A, B)
    assert docs.count() == pairs.count() == 0


def test_forgetting_changes_nothing():
    with open(A, encoding="utf-8") as f, open(B, "rb") as g:
        aligner = alignment.Aligner(f.read(), g.read())
    text = "a few words, a few more " + "y" * 100
    first = [aligner.spelled[n] for n in aligner.numbers(text)]
    aligner.forget()
    assert [aligner.spelled[n] for n in aligner.numbers(text)] == [aligner.spelled[n] for n in aligner.numbers(text)] == first
