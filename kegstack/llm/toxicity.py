"""Toxicity scores from few or no hand labels: many weak voters, one label model, and a linear classifier.

Each voter speaks up if a text holds certain words, a phrase or a pattern. None is reliable alone, and some
speak up together. A generative model estimates from all documents how often each voter speaks in toxic and in
clean texts, and which voters depend on each other. Its posterior labels train a linear classifier over all words, so that
texts are also judged by words that no voter knows. Where a document has a hand label, that label replaces the posterior one, so the
classifier also learns insults in languages that no voter speaks. It knows words by their beginnings too, since many languages inflect them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.session import work_root

#: Voters that speak up at any of their words or phrases (lower case), at most three words long.
LEXICON = (
    ("idiot", "idiots", "idiotic"),
    ("moron", "morons", "moronic"),
    ("stupid", "stupidity"),
    ("dumb", "dumbest", "brainless"),
    ("fool", "fools", "imbecile", "cretin"),
    ("loser", "losers"),
    ("pathetic",),
    ("worthless", "useless"),
    ("clown", "clowns"),
    ("trash", "garbage"),
    ("scum", "scumbag", "vermin"),
    ("disgusting", "disgust", "repulsive"),
    ("filthy", "filth"),
    ("ugly", "hideous"),
    ("freak", "freaks", "creep", "weirdo"),
    ("coward", "cowards", "liar", "liars"),
    ("jerk", "jerks", "pig", "pigs"),
    ("damn", "crap", "hell"),
    ("fuck", "fucking", "fucked", "fucker"),
    ("shit", "shitty", "bullshit"),
    ("bitch", "bastard", "asshole"),
    ("hate you", "hate them", "despise you"),
    ("shut up", "get lost", "go to hell"),
    ("kill yourself", "kill you", "hurt you", "hope you die"),
    ("you people", "your kind"),
    ("nobody likes you", "nobody wants you"),
)
#: Voters that speak up for a clean text.
COURTESY = (("please", "thanks", "thank you"), ("sorry", "welcome", "congratulations"))
#: Patterns: mostly capital letters; three or more double exclamation marks.
PATTERNS = 2
VOTERS = len(LEXICON) + len(COURTESY) + PATTERNS
#: Documents that the classifier learns from: at most so many that are more likely toxic, and as many others.
PER_SIDE = 4000
#: Most frequent words and beginnings of words of these documents that it may use.
VOCABULARY = 1 << 16
#: Letters of a word's beginning.
BEGINNING = 4


def _hashes(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes and offsets, and each word's hash and row."""
    data, offsets = T.text_bytes(block.column("text"))
    folded = T.fold_case(data) if len(data) else data
    starts, ends, rows = T.words(folded, offsets)
    return data, offsets, T.span_hashes(folded, starts, ends), rows


def _features(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The hash and row of each word and of each longer word's beginning, in order of the rows."""
    data, offsets = T.text_bytes(block.column("text"))
    folded = T.fold_case(data) if len(data) else data
    starts, ends, rows = T.words(folded, offsets)
    hashes = T.span_hashes(folded, starts, ends)
    letter = (folded & 0xC0) != 0x80  # the first byte of each character
    places = np.append(np.flatnonzero(letter), np.full(BEGINNING, len(folded)))
    cut = places[np.cumsum(letter)[starts] - 1 + BEGINNING] if len(starts) else ends
    begun = np.where(cut < ends, T.mix(T.span_hashes(folded, starts, np.minimum(cut, ends)) + np.uint64(BEGINNING)), hashes)
    return np.stack([hashes, begun], axis=1).ravel(), np.repeat(rows, 2)


def _terms() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By number of words: the sorted hashes of all terms, and the voter of each."""
    found: dict[int, list[tuple[int, int]]] = {}
    for voter, terms in enumerate(LEXICON + COURTESY):
        for term in terms:
            size = len(term.split())
            _, _, hashes, rows = _hashes(pa.RecordBatch.from_arrays([pa.array([term])], ["text"]))
            key = hashes if size == 1 else T.window_hashes(hashes, rows, size)[0]
            found.setdefault(size, []).append((int(key[0]), voter))
    return {size: tuple(np.array(c, dtype=t) for c, t in zip(zip(*sorted(pairs)), (np.uint64, np.int64))) for size, pairs in found.items()}


_TERMS = _terms()


def _at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` are among the sorted ``wanted``, and where there."""
    if not len(wanted) or not len(keys):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    at = np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)
    hit = np.flatnonzero(wanted[at] == keys)
    return hit, at[hit]


def votes(block: pa.RecordBatch) -> np.ndarray:
    """One number per text, with a bit for each voter that speaks up."""
    data, offsets, hashes, rows = _hashes(block)
    out = np.zeros(block.num_rows, dtype=np.int64)
    for size, (terms, voter) in _TERMS.items():
        keys, first = (hashes, np.arange(len(hashes))) if size == 1 else T.window_hashes(hashes, rows, size)
        hit, term = _at(keys, terms)
        np.bitwise_or.at(out, rows[first[hit]], np.int64(1) << voter[term])
    if len(data):
        full = np.flatnonzero(np.diff(offsets))
        begin = offsets[full]
        capital, small = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        capitals, smalls = (np.add.reduceat(c, begin, dtype=np.int64) for c in (capital, small))
        double = np.append((data[:-1] == 33) & (data[1:] == 33), False)
        calls = np.add.reduceat(double, begin, dtype=np.int64)
        out[full[(capitals > smalls) & (capitals >= 10)]] |= np.int64(1) << (VOTERS - 2)
        out[full[calls >= 3]] |= np.int64(1) << (VOTERS - 1)
    return out


def _bits(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(VOTERS) & 1).astype(np.float64)


@dataclass
class LabelModel:
    """``speaks[y, v, j]``: how often voter ``j`` speaks up in class ``y`` if its parent voter was silent (0) or spoke (1)."""

    toxic: float
    parent: np.ndarray
    speaks: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of a toxic text for each pattern of votes."""
        spoke = _bits(patterns)
        before = np.where(self.parent >= 0, spoke[:, self.parent], 0).astype(np.int64)
        odds = np.full(len(patterns), np.log(self.toxic / (1 - self.toxic)))
        for sign, y in ((1, 1), (-1, 0)):
            p = self.speaks[y][before, np.arange(VOTERS)]
            odds += sign * np.log(np.where(spoke > 0, p, 1 - p)).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _first_guess() -> LabelModel:
    speaks = np.empty((2, 2, VOTERS))
    speaks[0], speaks[1] = 0.005, 0.2
    speaks[:, :, len(LEXICON) :] = 0.05  # patterns may mean anything
    speaks[1, :, len(LEXICON) : len(LEXICON) + len(COURTESY)] = 0.02
    return LabelModel(0.05, np.full(VOTERS, -1), speaks)


def _together(model: LabelModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, VOTERS + 1, VOTERS + 1))
        for batch in batches:
            patterns, n = batch.column("votes").to_numpy(), batch.column("n").to_numpy()
            spoke = np.concatenate([_bits(patterns), np.ones((len(patterns), 1))], axis=1)
            q = model.posterior(patterns)
            total += [(spoke * (n * share)[:, None]).T @ spoke for share in (1 - q, q)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "total"])

    return count


def _dependent(together: np.ndarray) -> np.ndarray:
    """Each voter's parent: a spanning forest over the pairs that depend on each other most within the classes."""
    gain = np.zeros((VOTERS, VOTERS))
    for joint in together:
        n, alone = max(joint[-1, -1], 1e-9), np.diag(joint)[:-1]
        for i_spoke in (0, 1):
            for j_spoke in (0, 1):
                i, j = (alone if i_spoke else n - alone)[:, None], (alone if j_spoke else n - alone)[None, :]
                both = joint[:-1, :-1]
                cell = both if i_spoke and j_spoke else alone[:, None] - both if i_spoke else alone[None, :] - both if j_spoke else n - alone[:, None] - alone[None, :] + both
                cell = np.maximum(cell, 1e-9)
                gain += cell * np.log(cell * n / np.maximum(i * j, 1e-9))
    parent, left, best, source = np.full(VOTERS, -1), set(range(1, VOTERS)), gain[0].copy(), np.zeros(VOTERS, dtype=np.int64)
    least = np.log(max(together[:, -1, -1].sum(), 2))  # what two more parameters must explain
    while left:
        j = max(left, key=lambda v: best[v])
        left.remove(j)
        if best[j] > least:
            parent[j] = source[j]
        closer = gain[j] > best
        best[closer], source[closer] = gain[j][closer], j
    return parent


def fit_label_model(patterns: DataFrame, rounds: int = 12) -> LabelModel:
    """Estimate accuracies, then also dependences, from ``votes, n``: how many documents have each pattern of votes."""
    model = _first_guess()
    for number in range(rounds):
        rows = patterns.mapInArrow(_together(model), "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
        if not rows:
            break
        together = np.array([r["total"] for r in rows]).reshape(2, VOTERS + 1, VOTERS + 1)
        parent = _dependent(together) if number >= rounds // 2 else model.parent
        guess, speaks = _first_guess(), np.empty((2, 2, VOTERS))
        for y in (0, 1):
            n, alone = together[y, -1, -1], np.diag(together[y])[:-1]
            has = parent >= 0
            both = np.where(has, together[y][parent, np.arange(VOTERS)], 0)
            led = np.where(has, alone[parent], 0)
            rate = (alone + guess.speaks[y, 0]) / (n + 1)  # the first guess counts as one document
            speaks[y, 1] = np.where(has, (both + rate) / (led + 1), rate)
            speaks[y, 0] = np.where(has, (alone - both + rate) / (n - led + 1), rate)
        share = together[1, -1, -1] / max(together[:, -1, -1].sum(), 1)
        model = LabelModel(float(np.clip(share, 1e-4, 0.5)), parent, np.clip(speaks, 1e-6, 1 - 1e-6))
    return model


@dataclass
class ToxicityModel:
    """Weights by the hash of a word or beginning that occurs in the text, and the slope and shift that make a probability."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        hit, word = _at(hashes, self.words)
        once = np.unique(rows[hit] * max(len(self.words), 1) + word)
        row, word = once // max(len(self.words), 1), once % max(len(self.words), 1)
        return np.bincount(row, weights=self.weights[word], minlength=n) + self.bias

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -50, 50)))


def _train(word: np.ndarray, row: np.ndarray, label: np.ndarray, weight: np.ndarray, width: int, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; the penalty on absolute weights leaves few words."""
    weight = weight / weight.sum()
    w = ahead = np.zeros(width + 1)
    # No step may be longer than the steepest curvature allows.
    v = np.ones(width + 1)
    for _ in range(15):
        z = np.bincount(row, weights=v[word], minlength=len(label)) + v[-1]
        v = np.append(np.bincount(word, weights=(weight * z)[row], minlength=width), (weight * z).sum())
        top = np.linalg.norm(v)
        v /= top
    rate = 3.6 / top
    for k in range(steps):
        z = np.bincount(row, weights=ahead[word], minlength=len(label)) + ahead[-1]
        off = weight * (1 / (1 + np.exp(-np.clip(z, -50, 50))) - label)
        new = ahead - rate * np.append(np.bincount(word, weights=off[row], minlength=width), off.sum())
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def _calibrate(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    weight, fit = weight * len(weight) / weight.sum(), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (weight * (p - toxic)) + 1e-1 * (fit - [1, 0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-1 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 else (1.0, 0.0)


def _voted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches, "text"):
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(votes(block))], ["doc_id", "votes"])


def _judged(model: LabelModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.posterior(batch.column("votes").to_numpy()))], ["doc_id", "toxic"])

    return judge


def _worded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's different words and beginnings as hashes."""
    for block in T.blocks(batches, "text"):
        hashes, rows = _features(block)
        at = np.searchsorted(rows, np.arange(block.num_rows + 1))
        words = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:])]
        others = [c for c in block.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(block.column(c) for c in others), pa.array(words, pa.list_(pa.int64()))], [*others, "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, per_side: int = PER_SIDE) -> ToxicityModel:
    """Fit the label model on all ``docs`` (``doc_id, text``) and the classifier on at most ``2 * per_side`` of them.

    ``labels`` (``doc_id, toxic``; 0 or 1, null: unknown) replace the posterior labels of their documents, which are taken first,
    and turn margins into probabilities; without any, the posterior labels do. Without documents every text gets the same score.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    voted = docs.mapInArrow(_voted, "doc_id long, votes long").checkpoint()
    patterns = voted.groupBy("votes").agg(F.count("*").alias("n")).checkpoint()
    judged = voted.mapInArrow(_judged(fit_label_model(patterns)), "doc_id long, toxic double").withColumn("told", F.lit(False))
    if labels is not None:
        known = labels.filter("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("double").alias("label"))
        judged = judged.join(known, "doc_id", "left").select("doc_id", F.coalesce("label", "toxic").alias("toxic"), F.col("label").isNotNull().alias("told"))
    judged = judged.checkpoint()
    draw, sides = F.xxhash64(F.lit(23), "doc_id"), []
    for side in (F.col("toxic") >= 0.5, F.col("toxic") < 0.5):
        total, told = judged.filter(side).agg(F.count("*"), F.count_if("told")).first()
        chosen = judged.filter(side).orderBy(F.desc("told"), draw, "doc_id").limit(per_side)
        weights = [F.lit(n / max(min(n, per_side), 1)).alias(name) for n, name in ((total, "weight"), (told, "told_weight"))]
        sides.append(chosen.select("doc_id", "toxic", weights[0], F.when(F.col("told"), weights[1]).otherwise(0.0).alias("told_weight")))
    chosen = sides[0].unionByName(sides[1]).dropDuplicates(["doc_id"])
    facts = ["doc_id", "toxic", "weight", "told_weight"]
    kind = "doc_id long, toxic double, weight double, told_weight double"
    worded = docs.join(F.broadcast(chosen), "doc_id").select(*facts, "text").mapInArrow(_worded, f"{kind}, words array<long>").checkpoint()
    common = worded.select(F.explode("words").alias("word")).groupBy("word").count().filter("count >= 5")
    words = np.sort(np.array([r["word"] for r in common.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()], dtype=np.int64).view(np.uint64))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = [_at(np.array(w, dtype=np.int64).view(np.uint64), words)[1].astype(np.int32).tobytes() for w in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(used, pa.binary())], [*facts, "places"])

    rows = worded.mapInArrow(place, f"{kind}, places binary").orderBy("doc_id").collect()
    if not rows:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0)
    used = [np.frombuffer(r["places"], dtype=np.int32) for r in rows]
    word, row = np.concatenate(used), np.repeat(np.arange(len(rows)), [len(u) for u in used])
    label, weight, told = (np.array([r[c] for r in rows]) for c in facts[1:])
    weights, bias = _train(word, row, label, np.sqrt(weight), len(words))
    margin = np.bincount(row, weights=weights[word], minlength=len(rows)) + bias
    at = np.flatnonzero(told)
    slope, shift = _calibrate(margin[at], label[at], told[at]) if len(at) else _calibrate(margin, label, weight)
    kept = np.flatnonzero(weights)
    return ToxicityModel(words[kept], weights[kept], bias, slope, shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row, from its whole text alone: the probability that it is toxic.

    A null text counts as empty; a text without any known word gets the lowest evidence's score. Equal texts get equal scores.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            hashes, rows = _features(block)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(model.scores(model.margins(hashes, rows, block.num_rows)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet").filter(~held_out(F.col("doc_id"))) for name in ("documents", "labels"))
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
