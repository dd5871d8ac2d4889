"""Vectorised text helpers for Arrow batches: bytes, words, rolling hashes and word windows.

A text column arrives as one byte buffer with offsets. These helpers find words and hash
spans over that whole buffer with numpy, so the cost per character is a few array passes
and no Python runs per word.

Words are maximal runs of letters and digits; every non-ASCII character counts as a
letter. Case is folded for ASCII and Latin-1 letters. A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are processed in blocks of at most this many bytes (or one longer text), which bounds memory.
BLOCK_BYTES = 4 << 20

_P = 0x9E3779B97F4A7C15 | 1
_P_INVERSE = pow(_P, -1, 1 << 64)
_CHUNK = 1 << 15
#: From about 1,000 bytes on, some regular patterns of two letters collide in any polynomial modulo 2^64.
_LONG = 512
_MIX = np.uint64(0xD6E8FEB86659FD93)

_WORD = np.zeros(256, dtype=bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Re-cut batches so that ``column`` holds at most ``limit`` bytes each, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string or binary column: text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offset_buffer, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters of UTF-8 bytes; lengths stay the same."""
    out = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    upper = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    out[upper] += 0x20
    return out


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, rows)`` of maximal true runs that never cross a row border."""
    if not len(inside):
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    border = np.zeros(len(inside) + 1, dtype=bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, side="right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, rows)`` of the words of all texts."""
    return runs(_WORD[data], offsets)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _table(name: str, base: int, n: int) -> np.ndarray:
    have = _TABLES.get(name)
    if have is None or len(have) < n:
        _TABLES[name] = have = _powers(base, n)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal bytes wherever they stand."""
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    powers = _table("p", _P, len(data))
    for at in range(0, len(data), _CHUNK):  # in pieces that stay in the processor's cache
        part = data[at : at + _CHUNK].astype(np.uint64)
        part += np.uint64(1)
        part *= powers[at : at + _CHUNK]
        part[:1] += total[at : at + 1]
        np.cumsum(part, out=total[at + 1 : at + 1 + len(part)])
    h = total[ends] - total[starts]
    h *= _table("inverse", _P_INVERSE, len(data) + 1)[starts]
    h = mix(h)
    for i in np.flatnonzero(ends - starts >= _LONG).tolist():
        h[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]].tobytes())
    return h


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first, which)``: a position of each distinct key, in order of the keys, and every key's number among them."""
    order = np.argsort(keys)
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[order[1:]] != keys[order[:-1]]
    which = np.empty(len(keys), dtype=np.int64)
    which[order] = np.cumsum(head) - 1
    return order[head], which


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int, lead: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first word)`` of every run of ``size`` consecutive words within one row.

    With ``lead``, a window's first word has its hash from there.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    out = (hashes if lead is None else lead)[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_P)
        out += hashes[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[size - 1 :])
    return mix(out[first]), first


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``starts[i] .. starts[i] + counts[i] - 1``, one range after the other."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, counts)
