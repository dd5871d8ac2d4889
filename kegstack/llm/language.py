"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines over hashed byte pairs and triples decide both steps: one per
family picks the family, and one for each pair of its languages votes for the language. They
are fitted on a bounded sample of labelled documents; every document is then scored on the
executors from its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T

#: Families of languages by code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
}
#: Labelled documents per language that the model is fitted on, about.
PER_LANGUAGE = 300
_BITS = 12
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass
class LanguageModel:
    """``weights[i]`` and ``bias[i]`` belong to family ``i``, then to the pairs in order."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pairs and triples from each byte on; the last ones run into zeros."""
    x = np.concatenate([T.fold_case(data), np.zeros(2, dtype=np.uint8)]).astype(np.uint32)
    pair = x[:-2] << np.uint32(8) | x[1:-1]
    triple = (pair << np.uint32(8) | x[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS)
    return (pair * np.uint32(0x85EBCA6B) & np.uint32(0xFFFFFFFF)) >> np.uint32(32 - _BITS), triple + np.uint32(1 << _BITS)


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches, "text"):
        data, offsets = T.text_bytes(block.column("text"))
        pair, triple = _grams(data)
        out = []
        for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            counts = np.bincount(pair[s:e], minlength=2 << _BITS) + np.bincount(triple[s:e], minlength=2 << _BITS)
            out.append((counts / max(e - s, 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([block.column("lang"), pa.array(out, pa.binary())], ["lang", "vector"])


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, both classes weighted alike."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    x = np.concatenate([x, np.full((len(x), 1), 0.1, dtype=np.float32)], axis=1)
    # The weights are a sum of the rows, so the descent runs on the rows' shares, far fewer than features.
    inner = x @ x.T
    v, top = np.ones(len(x), dtype=np.float32), 1.0
    for _ in range(20):  # the steepest curvature sets the step size
        v = inner @ (share * v)
        top = max(float(np.linalg.norm(v)), 1e-12)
        v /= top
    rate = 1 / (2.2 * top + penalty)
    parts, ahead = np.zeros_like(v), np.zeros_like(v)
    for k in range(steps):
        slack = np.maximum(1 - y * (inner @ ahead), 0)
        new = ahead - rate * (penalty * ahead - 2 * share * y * slack)
        ahead = new + k / (k + 3) * (new - parts)
        parts = new
    w = x.T @ parts
    return w[:-1], float(w[-1] * 0.1)


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, families: dict[str, tuple[str, ...]] = FAMILIES) -> LanguageModel | None:
    """Fit a model on about ``per_language`` rows of each ``lang``; rows without text or lang are ignored.

    The sample depends on ``doc_id`` only. Without any labelled row there is no model.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & (F.length("text") > 0)).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)))
    rows = labelled.filter(draw < share[F.col("lang")]).select("lang", "text").mapInArrow(_vectors, "lang string, vector binary").collect()
    x = np.frombuffer(b"".join(r["vector"] for r in rows), dtype=np.float32).reshape(len(rows), -1) * 16
    lang = np.array([r["lang"] for r in rows])
    home = {lang: name for name, members in families.items() for lang in members}
    groups: dict[str, list[str]] = {}
    for name in sorted(set(lang.tolist())):
        groups.setdefault(home.get(name, f"={name}"), []).append(name)
    kinds = list(groups.values())
    pairs = [p for g in kinds for p in combinations(g, 2)]
    machines = [_machine(x, np.isin(lang, g)) for g in kinds]
    for a, b in pairs:
        both = np.isin(lang, [a, b])
        machines.append(_machine(x[both], lang[both] == a))
    return LanguageModel(kinds, pairs, np.stack([w for w, _ in machines]) * 16, np.array([b for _, b in machines]))


def _decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text from its margins, one column per machine."""
    n, k = len(margins), len(model.families)
    family = margins[:, :k].argmax(axis=1)
    sure = 1 / (1 + np.exp(-3 * margins[np.arange(n), family])) if k > 1 else np.ones(n)
    lang = np.empty(n, dtype=object)
    for f, members in enumerate(model.families):
        at = np.flatnonzero(family == f)
        votes, least = np.zeros((len(at), len(members))), np.full((len(at), len(members)), np.inf)
        for i, (a, b) in enumerate(model.pairs):
            if a in members:
                m = margins[at, k + i]
                for own, sign in ((a, 1), (b, -1)):
                    j = members.index(own)
                    votes[:, j] += (sign * m > 0) + np.tanh(sign * m) * 1e-3
                    least[:, j] = np.minimum(least[:, j], sign * m)
        best = votes.argmax(axis=1)
        lang[at] = np.array(members, dtype=object)[best]
        sure[at] *= 1 / (1 + np.exp(-3 * least[np.arange(len(at)), best]))
    return lang, sure


def _predict(model: LanguageModel | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            data, offsets = T.text_bytes(block.column("text"))
            sizes = np.diff(offsets)
            lettered = np.zeros(len(sizes), dtype=bool)
            full = np.flatnonzero(sizes)
            lang, score = np.full(len(sizes), "und", dtype=object), np.zeros(len(sizes))
            if len(full) and model:
                lettered[full] = np.logical_or.reduceat(_LETTER[data], offsets[full])
                for i in np.flatnonzero(~lettered & (sizes > 0)):
                    lettered[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
                pair, triple = _grams(data)
                margins = np.empty((len(full), len(model.weights)))
                for m, w in enumerate(model.weights.astype(np.float32)):
                    margins[:, m] = np.add.reduceat(w[pair] + w[triple], offsets[full], dtype=np.float64) / sizes[full] + model.bias[m]
                lang[full], score[full] = _decide(model, margins)
            lang[~lettered], score[~lettered] = "und", 0.0
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in block.schema.names if c != "text"), pa.array(lang, pa.string()), pa.array(score)], [*(c for c in block.schema.names if c != "text"), "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row, from its whole text alone.

    A text that is null, empty or without a letter gets ``und`` and score 0; so does every text
    if there is no model. Equal texts get equal answers.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
