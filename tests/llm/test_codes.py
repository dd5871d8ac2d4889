"""Vector codes: equal to plain k-means in whole numbers, bounds or not."""

from __future__ import annotations

import math

import numpy as np

from kegstack.llm.codes import books_digest, compress, embedding_codes


def plain(vectors: dict[int, np.ndarray], parts: int, entries: int, rounds: int):
    """K-means that compares every part with every entry."""
    ids = sorted(vectors)
    x = np.array([[math.floor(4096 * float(c)) for c in vectors[i]] for i in ids])
    w = x.shape[1] // parts
    codes, errors, books = np.zeros((len(ids), parts), int), np.zeros(len(ids), int), []
    for p in range(parts):
        part = x[:, p * w : (p + 1) * w]
        book = part[:entries].copy()
        for step in range(rounds + 1):
            squares = ((part[:, None] - book) ** 2).sum(axis=2)
            near = squares.argmin(axis=1)
            if step < rounds:
                for e in set(near.tolist()):
                    mine = part[near == e]
                    book[e] = [int(c) // len(mine) for c in mine.sum(axis=0)]
        codes[:, p], errors = near, errors + squares.min(axis=1)
        books.append(book)
    return {i: ("".join(f"{c:02x}" for c in row), int(e)) for i, row, e in zip(ids, codes, errors)}, np.concatenate(books, axis=1)


def test_equals_plain_k_means(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    near = centres[rng.integers(0, 20, 900)] + rng.normal(size=(900, 16)) * 0.2
    vectors = {int(i): v.astype(np.float32) for i, v in zip(rng.permutation(2000)[:900], near)}
    vectors |= {3000 + i: vectors[min(vectors)] for i in range(300)}  # many equal vectors
    vectors |= {4000: np.zeros(16, np.float32), 4001: np.full(16, -0.0001, np.float32)}
    rows = [(i, [float(c) for c in v], i % 7 or None, "x") for i, v in vectors.items()]
    rows += [(5000, None, 1, "x"), (5001, [None] * 16, 1, "x"), (5002, [float("nan")] * 16, 1, "x"), (5003, [float("inf")] + [0.0] * 15, 1, "x"), (5004, [1.0], 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    for parts, entries, rounds in ((4, 16, 6), (8, 5, 3), (2, 1, 2), (1, 40, 4)):
        coded, books = compress(df, parts, entries, rounds)
        want, want_books = plain(vectors, parts, entries, rounds)
        assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want
        assert (books == want_books).all()


def test_labels_share_their_error(spark, sf0001):
    got = embedding_codes(spark, sf0001).collect()
    table = {r.vec_id: r for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    want, books = plain({i: np.array(r.embedding) for i, r in table.items()}, 8, 16, 6)
    total: dict = {}
    for i, r in table.items():
        total[r.label] = total.get(r.label, 0) + want[i][1]
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == {i: (*want[i], total[table[i].label]) for i in table}
    assert {r.codebooks_sha256 for r in got} == {books_digest(books, 8)}


def test_no_rows_and_huge_components(spark):
    df = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<double>, label int")
    coded, books = compress(df)
    assert coded.collect() == [] and books.size == 0
    df = spark.createDataFrame([(1, [1e300, 0.0], 2), (1, [-1e300, 0.0], 2)], "vec_id long, embedding array<double>, label int")
    assert sorted(r.code for r in compress(df, parts=3)[0].collect()) == ["000000", "000100"]
