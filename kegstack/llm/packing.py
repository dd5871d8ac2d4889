"""Packing of token sequences: few sequences of a fixed length, each filled with whole documents.

Documents are tokenised and longer ones cut on the executors. What decides the packing is only how many
pieces have each length, a table of at most ``size`` numbers. It is packed by linear grouping: long
lengths are sorted into groups of equal cardinality and rounded up to the group's largest, the few
sizes left are combined into the fullest configurations, actual lengths then take the rounded
ones' places, and the short pieces go where they fit best. Pieces look up their place by length and rank.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.llm.ranks import rank_within
from kegstack.session import work_root

#: Schemes tried: lengths over a share of a sequence are rounded within so many groups. The tightest packing is used.
SCHEMES = ((1 / 4, 48), (1 / 3, 200), (1 / 2, 400))
#: Distinct chunks whose ids a worker remembers at most, give or take one block's.
_REMEMBERED = 1 << 20
#: How byte-level BPE splits a text before merging.
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Classes of a byte, as bits.
_SPACE, _BREAK, _VISIBLE, _ALNUM, _LATIN, _MAYBE_SPACE = (1 << i for i in range(6))
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE | _MAYBE_SPACE
_CLASS[[9, 10, 11, 12, 13]] |= _BREAK  # white space other than a blank
_CLASS[33:127] = _VISIBLE
_CLASS[[*range(48, 58), *range(65, 91), *range(97, 123)]] |= _ALNUM
_CLASS[0xC3] = _LATIN | _VISIBLE  # leads the letters U+00C0 to U+00FF
_CLASS[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE  # these lead all white space beyond ASCII


def chunk_starts(kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions where byte-level BPE surely starts a new pre-token, so the parts can be encoded alone.

    These are: white space next to a visible character, a visible character behind white space other
    than a blank, and a sign behind an ASCII letter or digit. ``kinds`` are the bytes' classes.
    """
    n = len(kinds)
    begins = (kinds & _VISIBLE) != 0  # a visible character begins here
    ends = begins & ((kinds & _LATIN) == 0)  # or ends here
    ends[1:] |= (kinds[:-1] & _LATIN) != 0
    begins[offsets[offsets < n]] = False  # the next text does not follow this one
    space, alnum = (kinds & _SPACE) != 0, (kinds & _ALNUM) != 0
    border = np.zeros(n, dtype=bool)
    border[1:] = space[1:] & ends[:-1]
    border[:-1] |= space[:-1] & begins[1:]
    border[1:] |= ((kinds[:-1] & _BREAK) != 0) & begins[1:]
    border[1:] |= alnum[:-1] & (kinds[1:] == _VISIBLE)
    border[offsets[offsets < n]] = True
    return np.flatnonzero(border)


def byte_bpe(tokenizer: str) -> tiktoken.Encoding:
    """An encoder for the content of a byte-level BPE tokenizer file, with the file's ids.

    Names of special tokens inside a text are encoded as plain text.
    """
    spec = json.loads(tokenizer)
    vocab, step = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
    if spec["normalizer"] or step.get("type") != "ByteLevel" or step.get("add_prefix_space") or not step.get("use_regex"):
        raise ValueError("the tokenizer must be byte-level BPE without a normaliser or prefix blank")
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
    if any(vocab[a] >= vocab[b] for a, b in pairwise(merged)):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
    # The file writes visible Latin-1 characters as themselves and every other byte as a character from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=_PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def _encode(encoder: tiktoken.Encoding, data: np.ndarray, kinds: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of many chunks, one after the other, and how many each has."""
    # Chunks without inner white space are joined by line breaks, which become ids of their own.
    inner = np.concatenate([[0], np.cumsum((kinds & _MAYBE_SPACE) != 0)])
    simple = (inner[starts + sizes] == inner[starts + 1]) & ((data[starts] == 32) & (sizes > 1) | ((kinds[starts] & _MAYBE_SPACE) == 0))
    own, k = starts[simple], sizes[simple]
    joined = np.full(int(k.sum()) + len(k), 10, dtype=np.uint8)
    joined[T.ranges(np.cumsum(k + 1) - k - 1, k)] = data[T.ranges(own, k)]
    ids = encoder.encode_to_numpy(joined.tobytes().decode(), disallowed_special=()) if len(k) else np.zeros(0, dtype=np.uint32)
    stop = ids == encoder.encode_single_token(b"\n")
    rest = [encoder.encode_ordinary(data[s : s + k].tobytes().decode()) for s, k in zip(starts[~simple].tolist(), sizes[~simple].tolist())]
    count = np.empty(len(starts), dtype=np.int64)
    count[simple] = np.diff(np.flatnonzero(stop), prepend=-1) - 1
    count[~simple] = [len(x) for x in rest]
    out, begin = np.empty(int(count.sum()), dtype=np.uint32), np.cumsum(count) - count
    out[T.ranges(begin[simple], count[simple])] = ids[~stop]
    out[T.ranges(begin[~simple], count[~simple])] = [i for x in rest for i in x]
    return out, count


class _Encoder:
    """Encodes chunks and remembers their ids by the chunks' hashes."""

    def __init__(self, tokenizer: str) -> None:
        self.bpe = byte_bpe(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.ids, self.keys = np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.uint64)
        self.begin = self.count = np.zeros(0, dtype=np.int64)

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(starts, begin, count)``: each chunk's place in the texts and in ``ids``."""
        kinds = _CLASS[data]
        starts = chunk_starts(kinds, offsets)
        ends = np.append(starts[1:], len(data))
        hashes = T.span_hashes(data, starts, ends)
        first, which = T.distinct(hashes)
        keys = hashes[first]
        if len(self.keys) > _REMEMBERED:
            self.forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), dtype=bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        if new.any():
            ids, count = _encode(self.bpe, data, kinds, starts[first[new]], (ends - starts)[first[new]])
            self.begin = np.insert(self.begin, at[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.keys, keys)
        return starts, self.begin[at][which], self.count[at][which]


_ENCODERS: dict[str, _Encoder] = {}


def token_pieces(tokenizer: str, size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Tokenise ``text``, end each document with id 0, and cut those over ``size`` ids; the first piece takes what is left over."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _ENCODERS:
            _ENCODERS[tokenizer] = _Encoder(tokenizer)
        encoder = _ENCODERS[tokenizer]
        for block in T.blocks(batches, "text"):
            data, offsets = T.text_bytes(block.column("text"))
            n = block.num_rows
            starts, begin, count = encoder.look_up(data, offsets) if len(data) else [np.zeros(0, dtype=np.int64)] * 3
            row = np.searchsorted(offsets, starts, side="right") - 1
            ids = np.zeros(int(count.sum()) + n, dtype="<u4")
            place = np.cumsum(count) - count + row  # one more id for each document before
            ids[T.ranges(place, count)] = encoder.ids[T.ranges(begin, count)]
            total = np.bincount(row, weights=count, minlength=n).astype(np.int64) + 1
            pieces = -(-total // size)
            owner = np.repeat(np.arange(n), pieces)
            piece = T.ranges(np.zeros(n, dtype=np.int64), pieces)
            head = total - (pieces - 1) * size
            start = np.where(piece == 0, 0, head[owner] + (piece - 1) * size)
            length = np.where(piece == 0, head[owner], size)
            at = (np.cumsum(total) - total)[owner] + start
            view = memoryview(ids.tobytes())
            sums = [zlib.crc32(view[4 * a : 4 * (a + k)]) for a, k in zip(at.tolist(), length.tolist())]
            docs = block.column("doc_id").take(pa.array(owner))
            columns = [docs, pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _configurations(sizes: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Every way to fill a sequence with rounded sizes (indexes, largest first) so that no further one fits."""
    out = []

    def extend(chosen: tuple[int, ...], start: int, room: int) -> None:
        fits = [i for i in range(start, len(sizes)) if sizes[i] <= room]
        if not fits and sizes[-1] > room:
            out.append(chosen)
        for i in fits:
            extend((*chosen, i), i, room - sizes[i])

    extend((), 0, capacity)
    return out


def pack_lengths(counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Pack ``counts[k]`` pieces of each length ``k`` into sequences of at most ``size``.

    Returns ``(how often, lengths)`` for every kind of sequence used.
    """
    return min((_pack(counts, size, share, groups) for share, groups in SCHEMES), key=lambda kinds: sum(t for t, _ in kinds))


def _pack(counts: np.ndarray, size: int, share: float, groups: int) -> list[tuple[int, list[int]]]:
    left = counts.astype(np.int64).copy()
    kinds: list[tuple[int, list[int]]] = [(int(left[size]), [size])] if left[size] else []
    left[size] = 0
    long = np.arange(size - 1, int(size * share), -1)
    total = int(left[long].sum())
    # Groups of equal cardinality, each rounded up to its largest length.
    group = np.minimum((np.cumsum(left[long]) - left[long]) * groups // max(total, 1), groups - 1)
    members = [[int(k) for k in long[(group == g) & (left[long] > 0)]] for g in range(groups)]
    members = [m for m in members if m]
    sizes, have = [m[0] for m in members], [int(left[m].sum()) for m in members]
    # The fullest configurations first, each as often as the groups allow.
    usable = sorted(_configurations(sizes, size), key=lambda c: -sum(sizes[i] for i in c)) if members else []
    for config in usable:
        times = min(have[i] // config.count(i) for i in config)
        if not times:
            continue
        for i in set(config):
            have[i] -= times * config.count(i)
        while times:  # actual lengths take the rounded ones' places, in runs of equal sequences
            taken, need = [], {}
            for i in config:
                k = next(k for k in members[i] if left[k] > need.get(k, 0))
                need[k] = need.get(k, 0) + 1
                taken.append(k)
            run = min(times, *(int(left[k]) // c for k, c in need.items()))
            for k, c in need.items():
                left[k] -= run * c
            times -= run
            kinds.append((run, taken))
    # What is left goes, longest first, where it leaves the least room.
    room: dict[int, list[tuple[int, list[int]]]] = {}
    for times, taken in kinds:
        room.setdefault(size - sum(taken), []).append((times, taken))
    for k in range(size - 1, 0, -1):
        while left[k]:
            best = min((r for r in room if r >= k), default=None)
            if best is None:
                fit = size // k
                times, rest = divmod(int(left[k]), fit)
                for t, f in ((times, fit), (1, rest)):
                    if t and f:
                        room.setdefault(size - k * f, []).append((t, [k] * f))
                left[k] = 0
                break
            times, taken = room[best].pop()
            if not room[best]:
                del room[best]
            fit = min(best // k, int(left[k]))
            used = min(times, int(left[k]) // fit)
            if used < times:
                room.setdefault(best, []).append((times - used, taken))
            left[k] -= used * fit
            room.setdefault(best - fit * k, []).append((used, taken + [k] * fit))
    return [kind for same in room.values() for kind in same]


def _places(kinds: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """For runs of pieces of one length: length, first rank, first sequence and offset, in order."""
    rows, next_rank, sequence = [], {}, 0
    for times, lengths in kinds:
        offset = 0
        for k in lengths:
            rank = next_rank.get(k, 1)
            rows.append((k, rank, sequence, offset))
            next_rank[k] = rank + times
            offset += k
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048) -> DataFrame:
    """Tokenise documents and place them in as few sequences of at most ``size`` ids as the scheme finds.

    ``tokenizer`` is the path of a tokenizer file. Takes ``doc_id`` and ``text`` (null: empty) and returns a row
    per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Every document ends
    with id 0, so an empty one still has a piece. Only documents over ``size`` ids are cut.
    """
    spark = docs.sparkSession
    work_root(spark)
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(token_pieces(content, size), schema).checkpoint()
    counts = np.zeros(size + 1, dtype=np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[r["length"]] = r["count"]
    length, rank, sequence, offset = _places(pack_lengths(counts, size))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = length << 44 | rank
        for batch in batches:
            r = batch.column("r").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 44 | r, side="right") - 1
            columns = [*batch.columns[:5], pa.array(sequence[at] + r - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = rank_within(pieces, "length", F.xxhash64("doc_id", "piece"), ["doc_id", "piece"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "r").mapInArrow(place, schema + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids with the tokenizer in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
