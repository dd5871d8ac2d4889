"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both tokenizers cut a text into tokens that end at byte offsets. Where both end one, a group ends; within a
group, tokens with common bytes are linked. Over a corpus, the linked pairs of ids are counted, which
shows the best counterpart of every id, for example to carry embeddings over to another vocabulary.

Neither tokenizer lets a token run from a visible character into a following blank. A text is therefore the
sequence of its chunks, each aligned alone, and workers remember the alignment of the chunks they have seen.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kegstack.llm import text as T
from kegstack.llm.packing import byte_bpe
from kegstack.session import fresh_dir

#: A worker remembers so many chunks at most, and none over so many characters.
REMEMBERED, LONGEST = 3 << 18, 48

# A blank behind a visible character starts a chunk.
_BORDER = re.compile(r"(?<=\S) ")
_SPACED = re.compile(r"(?:^|\s) ")


def chunks(text: str) -> list[str]:
    """The text's chunks without the blank that each begins with; the first one's stands before the text."""
    return _BORDER.split(text) if _SPACED.search(text) else text.split(" ")


def groups(a_ends: list[int], b_ends: list[int]) -> list[tuple[int, int, int, int]]:
    """``(a from, a to, b from, b to)``: the tokens between offsets at which both tokenizers end one."""
    a_at, b_at = dict(zip(a_ends, range(1, len(a_ends) + 1))), dict(zip(b_ends, range(1, len(b_ends) + 1)))
    out, a, b = [], 0, 0
    for end in sorted(a_at.keys() & b_at.keys()):
        out.append((a, a_at[end], b, b_at[end]))
        a, b = a_at[end], b_at[end]
    return out


def links(a_ends: list[int], b_ends: list[int], group: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Token numbers of a group whose byte ranges overlap."""
    a, a_stop, b, b_stop = group
    while a < a_stop and b < b_stop:
        yield a, b
        if a_ends[a] == b_ends[b]:
            a, b = a + 1, b + 1
        elif a_ends[a] < b_ends[b]:
            a += 1
        else:
            b += 1


class Aligner:
    """Aligns texts and remembers chunks. ``pairs`` holds the linked ids of all chunks, one after the other."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes) -> None:
        self.a = byte_bpe(byte_tokenizer)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.b.get_piece_size())
        names = [self.b.id_to_piece(i) for i in ids]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("the piece model must not have pieces that run into a following blank")
        self.blank = self.b.piece_to_id("▁")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids, names)]
        self.b_length = [len(b) for b in self.b_bytes].__getitem__
        # Byte-level BPE gives back every text, so the lengths of its tokens tell all.
        self.a_length = [len(self.a.decode_single_token_bytes(i)) for i in range(self.a.max_token_value + 1)].__getitem__
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.spelled: list[str] = []
        self.sizes, self.pairs = array("q"), array("q")

    def _learn(self, new: list[str]) -> list[int]:
        """Align chunks and return their numbers; one that a tokenizer does not give back has no groups."""
        first, pairs = len(self.spelled), self.pairs
        for chunk, b in zip(new, self.b.encode(new, num_threads=1)):
            full = " " + chunk
            a, b, begin = self.a.encode_ordinary(full), b or [self.blank], len(pairs)
            a_ends = list(accumulate(map(self.a_length, a)))
            b_ends = list(accumulate(map(self.b_length, b)))
            parts = []
            if b"".join(map(self.b_bytes.__getitem__, b)) == full.encode() and a_ends[-1] == b_ends[-1]:
                for group in groups(a_ends, b_ends):
                    i, i_stop, j, j_stop = group
                    if i_stop - i == 1 == j_stop - j:
                        parts.append(f"{a[i]}|{b[j]}")
                        pairs.append(a[i] << 32 | b[j])
                    else:
                        parts.append(f"{','.join(map(str, a[i:i_stop]))}|{','.join(map(str, b[j:j_stop]))}")
                        pairs.extend([a[x] << 32 | b[y] for x, y in links(a_ends, b_ends, group)])
            self.spelled.append(";".join(parts))
            self.sizes.extend((len(a), len(b), len(parts), len(pairs) - begin, begin))
        return list(range(first, len(self.spelled)))

    def numbers(self, text: str) -> list[int]:
        """The numbers of a text's chunks."""
        parts = chunks(text)
        new = [c for c in dict.fromkeys(parts) if c not in self.known]
        own = dict(zip(new, self._learn(new)))
        self.known.update((c, n) for c, n in own.items() if len(c) <= LONGEST)
        known = self.known
        return [own[c] if c in own else known[c] for c in parts] if own else [known[c] for c in parts]


_ALIGNERS: dict[tuple[str, bytes], Aligner] = {}
_SIZES = ("n_a", "n_b", "n_groups", "n_links")
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def _align(byte_tokenizer: str, piece_model: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (byte_tokenizer, piece_model)
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*key)
        aligner = _ALIGNERS[key]
        for block in T.blocks(batches, "text", 1 << 20):
            if len(aligner.spelled) > REMEMBERED or len(aligner.pairs) > 8 * REMEMBERED:
                aligner.forget()
            numbers, digests = [], []
            for text in block.column("text").to_pylist():
                own = aligner.numbers(text) if text else []
                spelled = [aligner.spelled[c] for c in own]
                whole = bool(own) and all(spelled)  # otherwise a tokenizer does not give back the text
                numbers.append(own if whole else [])
                digests.append(hashlib.sha256(";".join(spelled).encode()).hexdigest() if whole else "")
            n = block.num_rows
            counts = np.fromiter(map(len, numbers), np.int64, n)
            flat = np.fromiter((c for own in numbers for c in own), np.int64, int(counts.sum()))
            rows = np.repeat(np.arange(n), counts)
            sizes = np.frombuffer(aligner.sizes, dtype=np.int64).reshape(-1, 5)[flat] if len(flat) else np.zeros((0, 5), np.int64)
            totals = [pa.array(np.bincount(rows, weights=sizes[:, i], minlength=n).astype(np.int64)) for i in range(4)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *totals, pa.array(digests), _linked(aligner, n, rows, sizes)], ["doc_id", *_SIZES, "groups_sha256", "pairs"])

    return align


def _linked(aligner: Aligner, n: int, rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Each row's different linked ids, with how many links hold them."""
    found = np.frombuffer(aligner.pairs, dtype=np.int64)[T.ranges(sizes[:, 4], sizes[:, 3])] if len(sizes) else np.zeros(0, np.int64)
    kinds, kind = np.unique(found, return_inverse=True)
    both, count = np.unique(np.repeat(rows, sizes[:, 3]) * max(len(kinds), 1) + kind, return_counts=True)
    owner, pair = both // max(len(kinds), 1), kinds[both % max(len(kinds), 1)]
    columns = [pa.array(c.astype(np.int32)) for c in (pair >> 32, pair & 0xFFFFFFFF, count)]
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(_PAIR)))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> tuple[DataFrame, DataFrame]:
    """Align both tokenizers on every text; returns the documents and the corpus's linked pairs of ids.

    ``byte_tokenizer`` is the path of a byte-level BPE tokenizer file (A), ``piece_model`` of a piece model with byte
    fallback (B). Takes ``doc_id`` and ``text``. The documents have ``doc_id, n_a, n_b, n_groups, n_links,
    groups_sha256`` and ``pairs``, an array of ``a, b, n``: linked ids and how often. The pairs have ``a, b, count`` and
    ``best``: whether no other A id is linked with that B id more often. Texts start with a blank for both. Null and
    empty texts, and those that a tokenizer cannot give back, have no tokens: zeros and ''. Repeated rows all count.
    """
    spark = docs.sparkSession
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        align = _align(f.read(), g.read())
    schema = f"doc_id long, {', '.join(f'{c} long' for c in _SIZES)}, groups_sha256 string, pairs array<struct<a: int, b: int, n: int>>"
    root = fresh_dir(spark, "aligned")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{root}/documents")
    aligned = spark.read.parquet(f"{root}/documents")
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))  # at most one row per A id
    counts.withColumn("best", F.col("count") == most).write.parquet(f"{root}/pairs")
    return aligned, spark.read.parquet(f"{root}/pairs")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokenizers in ``TOKENIZER_DIR`` on all documents, and rate each document's links."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned, pairs = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    rated = (
        aligned.select("row", F.inline("pairs"))
        .join(pairs, ["a", "b"])
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    )
    zero = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(rated, "row", "left").select("doc_id", *_SIZES, *zero, "groups_sha256")
