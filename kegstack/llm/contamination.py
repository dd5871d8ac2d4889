"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, units behind a number and names inside a sentence turn into typed
placeholders, all other words stay. Windows of template words are matched by hash. A document holds a
question if it repeats enough of its windows in place, and if equal slots of the question hold
equal values in the document too. Windows of the plain words find every word-for-word copy, also of
questions that are hardly more than numbers and names.

The benchmark's windows travel to the tasks as a sorted array of bounded size; a larger benchmark is
matched in several passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons pound pounds ounce ounces ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years dollar dollars cent cents euro euros percent degree degrees "
    "kmh mph watt watts volt volts newton newtons joule joules"
)
#: Words of a window; a shorter question is one window.
WINDOW = 8
#: A question needs so many words at least, and a template's window so many that are no placeholders.
FEWEST, LITERAL = 4, 3
#: Share of a question's windows that a document must hold.
SHARE = 0.5
#: Benchmark texts matched in one pass, in bytes.
PASS_BYTES = 16 << 20

_NUMBER, _UNIT, _NAME = (np.uint64(i) for i in (1, 2, 3))
_STOPS = np.zeros(256, dtype=bool)
_STOPS[[ord(c) for c in ".!?:;\"\n([{|-*#>"]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(UNITS.encode(), dtype=np.uint8)
    start, end, _ = T.words(data, np.array([0, len(data)]))
    return np.sort(T.span_hashes(data, start, end))


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(tokens, values, rows)``: each word's template token and the hash of what it says."""
    folded = T.fold_case(data)
    start, end, row = T.words(folded, offsets)
    values = T.span_hashes(folded, start, end)
    tokens = values.copy()
    if not len(start):
        return tokens, values, row
    lead = data[start]
    number = (lead >= 48) & (lead <= 57)
    unit = np.zeros(len(start), dtype=bool)
    unit[1:] = number[:-1] & (row[1:] == row[:-1]) & np.isin(values[1:], _unit_hashes())
    # One capital, at the front, marks a name unless a sentence starts there.
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    inside = np.zeros(len(start), dtype=bool)
    inside[1:] = (row[1:] == row[:-1]) & (stops[start[1:]] == stops[end[:-1]])
    capitals = np.concatenate([[0], np.cumsum(folded != data)])
    first = capitals[np.minimum(start + 1 + (lead == 0xC3), len(data))] - capitals[start]
    name = inside & (first == 1) & (capitals[end] - capitals[start] == 1) & (end - start > 1 + (lead == 0xC3))
    tokens[name], tokens[unit], tokens[number] = _NAME, _UNIT, _NUMBER
    return tokens, values, row


def _windows(tokens: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    keys, first = T.window_hashes(tokens, rows, size)
    literal = np.concatenate([[0], np.cumsum(tokens > _NAME)])
    keep = literal[first + size] - literal[first] >= min(LITERAL, size)
    return keys[keep], first[keep]


def _told_windows(tokens: np.ndarray, values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A document's template windows.

    The first word of a question is always a plain word there. In a document, the text before can make it look like a name
    or a unit, so a window that starts with one is also given with that word as it is.
    """
    keys, first = _windows(tokens, rows, size)
    seeming = (tokens == _NAME) | (tokens == _UNIT)
    plain, at = T.window_hashes(tokens, rows, size, np.where(seeming, values, tokens))
    literal = np.concatenate([[0], np.cumsum(tokens > _NAME)])
    keep = seeming[at] & (literal[at + size] - literal[at] + 1 >= min(LITERAL, size))
    return np.concatenate([keys, plain[keep]]), np.concatenate([first, at[keep]])


class _Questions:
    """The windows of some benchmark texts, sorted by hash."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        data, offsets = T.text_bytes(pa.array(texts, pa.string()))
        tokens, self.values, row = template(data, offsets)
        self.slot = tokens <= _NAME
        count = np.bincount(row, minlength=len(ids))
        self.ids, self.begin = np.array(ids, dtype=np.int64), np.cumsum(count) - count
        found = []
        for size in np.unique(np.minimum(count[count >= FEWEST], WINDOW)).tolist():
            for exact in (False, True):
                keys, first = T.window_hashes(self.values, row, size) if exact else _windows(tokens, row, size)
                right = count[row[first]] == size if size < WINDOW else np.ones(len(first), dtype=bool)
                found.append((exact, size, keys[right], first[right], row[first[right]]))
        self.sizes = []
        #: Windows of each question, by whether they are of its plain words.
        self.total = {exact: np.zeros(len(ids), dtype=np.int64) for exact in (False, True)}
        for exact, size, keys, first, item in found:
            order = np.argsort(keys, kind="stable")
            likely = np.zeros(1 << 20, dtype=bool)
            likely[(keys >> np.uint64(44)).astype(np.int64)] = True
            self.sizes.append((exact, size, keys[order], first[order], item[order], likely))
            self.total[exact] += np.bincount(item, minlength=len(ids))


def _consistent(asked: np.ndarray, told: np.ndarray) -> bool:
    """Whether equal values of the question's slots have equal values in the document."""
    return len(np.unique(np.stack([asked, told]), axis=1).T) == len(np.unique(asked))


def _find(questions: _Questions, share: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            tokens, values, row = template(*T.text_bytes(block.column("text")))
            out: dict[tuple[int, int], float] = {}
            for exact, size, keys, place, item, likely in questions.sizes:
                mine, first = T.window_hashes(values, row, size) if exact else _told_windows(tokens, values, row, size)
                maybe = np.flatnonzero(likely[(mine >> np.uint64(44)).astype(np.int64)])
                lo, hi = (np.searchsorted(keys, mine[maybe], side) for side in ("left", "right"))
                hit = T.ranges(lo, hi - lo)
                at = np.repeat(first[maybe], hi - lo)
                pair = row[at] * np.int64(len(questions.ids)) + item[hit]
                order = np.argsort(pair, kind="stable")
                cuts = np.flatnonzero(np.diff(pair[order])) + 1
                for some in np.split(order, cuts) if len(order) else []:
                    q, own = item[hit[some[0]]], np.unique(place[hit[some]])
                    total, pair_of = int(questions.total[exact][q]), (int(row[at[some[0]]]), int(questions.ids[q]))
                    if exact:
                        if len(own) == total:
                            out[pair_of] = 1.0
                        continue
                    if len(own) < share * total:
                        continue
                    slots = np.unique((place[hit[some]][:, None] + np.arange(size)) << 32 | at[some][:, None] + np.arange(size))
                    asked, told = slots >> 32, slots & 0xFFFFFFFF
                    asked, told = asked[questions.slot[asked]], told[questions.slot[asked]]
                    # A document may hold a question twice with other values: one consistent copy is enough.
                    copy = told - asked
                    if not len(copy) or any(_consistent(questions.values[asked[copy == c]], values[told[copy == c]]) for c in np.unique(copy)):
                        out[pair_of] = max(len(own) / total, out.get(pair_of, 0.0))
            rows, items, shares = zip(*((*k, v) for k, v in out.items())) if out else ([], [], [])
            docs = block.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([docs, pa.array(items, pa.int64()), pa.array(shares, pa.float64())], ["doc_id", "item_id", "share"])

    return find


def find_questions(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """``doc_id, item_id, share``: documents that hold a benchmark text, and how much of it.

    Null texts hold nothing and match nothing; so do benchmark texts of fewer than ``FEWEST`` words.
    Repeated benchmark rows count once. Equal documents are all reported.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = []
    for k in range(passes):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id").collect()
        questions = _Questions([r["item_id"] for r in rows], [r["text"] for r in rows])
        found.append(texts.mapInArrow(_find(questions, share), "doc_id long, item_id long, share double"))
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark text, with the text's id."""
    return find_questions(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
