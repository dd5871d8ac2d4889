"""Exact removal of byte strings that repeat across documents, by suffix sorting.

A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
smaller id. The work is split by content, so no task needs more than its share of the text:

1. Every window of ``length`` bytes names its least 16-byte substring by hash, its anchor.
   Equal windows name equal anchors. Anchors are dealt out by hash, and those seen in one
   document only are dropped.
2. Around the remaining anchors each document is cut into segments: runs of windows with one
   anchor. Segments are dealt out by anchor, so all copies of a window meet in one task.
3. There equal segments are merged, the distinct ones are suffix-sorted in two stages, and
   neighbours with a common prefix of ``length`` bytes give each window its first document.
4. The windows' ranges go back to their documents, which are cut once.

Repeats inside one block of documents are merged before they are dealt out, so a passage that a
large part of the documents share sends few rows to its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.llm.shared import PAIRS, by_item, pack_pairs, parts, shared_keys_by_item
from kegstack.llm.suffixes import equal_prefix_groups, suffix_order, words_at

_ANCHOR = 16
#: Segment text sorted at once in a task, in bytes; a single bucket may exceed it.
SORT_BYTES = 1 << 20
_CHUNK = 1 << 15

_MARKS = "doc_id long, spans binary"


def _least_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes, the least hash of its 16-byte substrings."""
    n, width = len(data) - length + 1, length - _ANCHOR + 1
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    out = np.empty(n, dtype=np.uint64)
    for at in range(0, n, _CHUNK):  # in pieces that stay in the processor's cache
        end = min(at + _CHUNK, n) + width - 1
        h = words[at:end] * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        h += words[at + 8 : end + 8]
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(32)
        span = 1
        while span * 2 <= width:
            h = np.minimum(h[:-span], h[span:])
            span *= 2
        out[at : at + _CHUNK] = np.minimum(h[: span - width], h[width - span :]) if width > span else h
    return out


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, row, first, last)``: maximal runs of window starts in one text that name one anchor."""
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    if not windows.sum():
        empty = np.zeros(0, dtype=np.int64)
        return empty.astype(np.uint64), empty, empty, empty
    least = _least_anchors(data, length)
    change = np.concatenate([[True], least[1:] != least[:-1]])
    whole = np.zeros(len(least) + 1, dtype=np.int8)  # 1 where windows lie within one text
    has = np.flatnonzero(windows)
    whole[offsets[has]] += 1
    np.subtract.at(whole, offsets[has] + windows[has], 1)
    whole = np.cumsum(whole[:-1], dtype=np.int8).astype(bool)
    change[offsets[has]] = True
    first = np.flatnonzero(change & whole)
    row = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(np.append(first[1:], len(least)), offsets[row] + windows[row]) - 1
    return least[first], row, first, last


def _send_anchors(length: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            data, offsets = T.text_bytes(block.column("text"))
            keys, row, _, _ = anchor_runs(data, offsets, length)
            if len(keys):
                # Six bytes tell the anchors of 100 TB apart; a false match only sends a segment too many.
                yield pack_pairs(keys & ~np.uint64(0xFFFF), block.column("doc_id").to_numpy()[row], buckets)

    return send


def _send_segments(length: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            data, offsets = T.text_bytes(block.column("text"))
            ids = block.column("doc_id").to_numpy()
            keys, row, first, last = anchor_runs(data, offsets, length)
            anchors, ends = T.text_bytes(block.column("anchors"))
            owner = np.repeat(np.arange(len(ids), dtype=np.uint64), np.diff(ends) // 4)
            shared = np.frombuffer(anchors[ends[0] : ends[-1]].tobytes(), dtype=np.uint32) | owner << np.uint64(32)
            at = np.flatnonzero(np.isin(keys >> np.uint64(32) | row.astype(np.uint64) << np.uint64(32), shared))
            if not len(at):
                continue
            keys, row, first, sizes = keys[at], row[at], first[at], last[at] - first[at] + length
            docs, begins = ids[row], first - offsets[row]
            # A segment that a smaller document of the block has too goes without being compared.
            same = T.span_hashes(data, first, first + sizes)
            order = np.lexsort((docs, same))
            head = np.concatenate([[True], same[order][1:] != same[order][:-1]])
            least = docs[order][np.flatnonzero(head)[np.cumsum(head) - 1]]
            known = np.zeros(len(keys), dtype=bool)
            known[order] = docs[order] > least
            out = []
            for b, p in parts(keys, buckets):
                p = p[~known[p]]
                if len(p):
                    text = data[T.ranges(first[p], sizes[p])]
                    out.append((b, text.tobytes(), sizes[p].astype(np.int32).tobytes(), docs[p].tobytes(), begins[p].tobytes()))
            p = np.flatnonzero(known)
            for b, q in parts(T.mix(docs[p].view(np.uint64)), buckets):
                q = p[q]
                out.append((b, None, sizes[q].astype(np.int32).tobytes(), docs[q].tobytes(), begins[q].tobytes()))
            if out:
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["bucket", "text", "sizes", "docs", "begins"])

    return send


def repeated_ranges(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(docs, spans)``: byte ranges of the segments covered by windows that a smaller document holds too."""
    starts = np.cumsum(sizes) - sizes
    same = T.span_hashes(text, starts, starts + sizes)
    order = np.lexsort((docs, same))
    head = np.concatenate([[True], same[order][1:] != same[order][:-1]])
    kept = order[head]  # of equal segments, the one in the least document
    which = np.empty(len(sizes), dtype=np.int64)
    which[order] = np.cumsum(head) - 1
    # Suffix-sort the distinct segments, one behind the other.
    size = sizes[kept]
    joined = text[T.ranges(starts[kept], size)]
    begin = np.cumsum(size) - size
    windows = size - length + 1
    words = words_at(joined)
    suffixes = suffix_order(joined, words, length)
    number = np.full(len(joined), -1, dtype=np.int64)  # of each window among all windows
    places = T.ranges(begin, windows)
    number[places] = np.arange(len(places))
    suffixes = suffixes[number[suffixes] >= 0]
    group = equal_prefix_groups(suffixes, words, length)
    doc = np.repeat(docs[kept], windows)[number[suffixes]]
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    first_doc = np.empty(len(places), dtype=np.int64)
    first_doc[number[suffixes]] = np.minimum.reduceat(doc, edges)[group]
    # Back to every segment, copies included.
    windows_of = windows[which]
    before = (np.cumsum(windows) - windows)[which]
    owner = np.repeat(np.arange(len(sizes)), windows_of)
    gone = first_doc[T.ranges(before, windows_of)] < docs[owner]
    border = np.append(np.cumsum(windows_of) - windows_of, len(gone))
    s, e, segment = T.runs(gone, border)
    shift = begins[segment] - border[segment]
    return docs[segment], np.stack([s + shift, e - 1 + shift + length], axis=1)


def _find_repeats(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        bucket, size = None, 0

        def flush() -> Iterator[pa.RecordBatch]:
            text = np.frombuffer(b"".join(r[0] for r in held), dtype=np.uint8)
            sizes = np.frombuffer(b"".join(r[1] for r in held), dtype=np.int32).astype(np.int64)
            docs, begins = (np.frombuffer(b"".join(r[i] for r in held), dtype=np.int64) for i in (2, 3))
            yield from by_item(*repeated_ranges(text, sizes, docs, begins, length), ["doc_id", "spans"])

        for batch in batches:
            for b, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "text", "sizes", "docs", "begins"))):
                if row[0] is None:
                    s = np.frombuffer(row[1], dtype=np.int32).astype(np.int64)
                    d, begin = np.frombuffer(row[2], dtype=np.int64), np.frombuffer(row[3], dtype=np.int64)
                    yield from by_item(d, np.stack([begin, begin + s], axis=1), ["doc_id", "spans"])
                    continue
                if b != bucket and size > SORT_BYTES:
                    yield from flush()
                    held, size = [], 0
                bucket = b
                held.append(row)
                size += len(row[0])
        if held:
            yield from flush()

    return find


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches, "text"):
        out = []
        for doc, text, spans in zip(*(block.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            text = text or b""
            removed = []
            for s, e in sorted(np.frombuffer(b"".join(spans or []), dtype=np.int64).reshape(-1, 2).tolist()):
                if removed and s <= removed[-1][1]:
                    removed[-1][1] = max(e, removed[-1][1])
                else:
                    removed.append([s, e])
            edges = [0, *(x for pair in removed for x in pair), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc, len(text), len(text) - len(kept), len(removed), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _cut(batches):
        digests = [hashlib.sha256(k.as_buffer()).hexdigest() for k in batch.column("kept")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(digests, pa.string())], [*batch.schema.names[:4], "kept_sha256"])


def _repeat_spans(docs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, spans)``: packed byte ranges to remove from each document that has any."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = shared_keys_by_item(docs.select("doc_id", "text").mapInArrow(_send_anchors(length, buckets), PAIRS))
    shared = shared.select(F.col("item").alias("doc_id"), F.col("keys").alias("anchors"))
    segments = texts.join(shared, "doc_id").mapInArrow(
        _send_segments(length, buckets * 16), "bucket int, text binary, sizes binary, docs binary, begins binary"
    )
    found = segments.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(_find_repeats(length), _MARKS)
    return found.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 50, keep_text: bool = True) -> DataFrame:
    """Cut strings of ``length`` bytes that an earlier document holds from every text.

    Takes ``doc_id`` (unique, never null) and ``text``; other columns are ignored. Returns per
    document ``doc_id, n_bytes, n_removed, n_spans`` and the remaining bytes as ``kept``, or only
    their ``kept_sha256`` if ``keep_text`` is off. A null text counts as empty; a text shorter
    than ``length`` stays whole; of equal texts the one with the least id stays. ``length`` must be at
    least 24. What is left may be cut inside a character, so ``kept`` is binary.
    """
    if length < _ANCHOR + 8:
        raise ValueError(f"length must be at least {_ANCHOR + 8}")
    # Both joins below read the same shuffled texts; the filter keeps their plans alike.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).filter(F.col("doc_id").isNotNull())
    spans = _repeat_spans(texts, texts, length)
    out = "doc_id long, n_bytes long, n_removed long, n_spans long, "
    joined = texts.join(spans, "doc_id", "left")
    return joined.mapInArrow(_cut, out + "kept binary") if keep_text else joined.mapInArrow(_digest, out + "kept_sha256 string")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how much a removal of 50-byte repeats takes and a digest of what stays."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), keep_text=False)
