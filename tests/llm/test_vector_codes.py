"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from claimflow.llm import vector_codes
from tests.conftest import tables_dir

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int, scale: int = 4096):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = np.array([[math.floor(scale * float(np.float32(x))) for x in r[1]] for r in kept], dtype=object).reshape(len(kept), parts, -1)
    books = [[list(v[p]) for v in vectors[:entries]] for p in range(parts)]

    def nearest(p: int, v) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), n) for n, e in enumerate(books[p]))[::-1]

    for _ in range(rounds):
        chosen = [[nearest(p, v[p])[0] for v in vectors] for p in range(parts)]
        for p in range(parts):
            for n in range(len(books[p])):
                if own := [v[p] for v, c in zip(vectors, chosen[p]) if c == n]:
                    books[p][n] = [sum(column) // len(own) for column in zip(*own)]
    result = {}
    for row, v in zip(kept, vectors):
        best = [nearest(p, v[p]) for p in range(parts)]
        result[row[0]] = ("".join(f"{n:02x}" for n, _ in best), sum(d for _, d in best), row[2])
    return result, [x for book in books for entry in book for x in entry]


def made_up_vectors(n: int, width: int) -> list[tuple]:
    """Invented vectors: clumps, exact copies, points on a coarse grid (many ties) and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, width))
    vectors = [centres[k % 5] + rng.normal(size=width) * 0.05 for k in range(n)]
    vectors += [np.ones(width) * 0.25] * 60 + [rng.integers(-1, 2, width) * 0.5 for _ in range(n)]
    rows = [(1000 - k, [float(np.float32(x)) for x in v], None if k % 9 == 0 else k % 4, "x") for k, v in enumerate(vectors)]
    odd = [None, [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]
    return rows + [(-k, v, 1, None) for k, v in enumerate(odd)]


@pytest.mark.parametrize("parts, entries, rounds", [(4, 16, 6), (2, 5, 3), (1, 200, 2)])
def test_codes_equal_plain_rounds(spark, parts, entries, rounds):
    rows = made_up_vectors(250, 8)
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), parts, entries, rounds)
    want, want_books = plain_codes(rows, parts, entries, rounds)
    assert books.ravel().tolist() == want_books
    assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == want


def test_whole_table_with_label_errors(spark):
    folder = tables_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = plain_codes(rows, 8, 16, 6)
    by_label: dict = {}
    for _, error, label in want.values():
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.run_vector_codes(spark, folder).collect()}
    assert got == {n: (code, error, by_label[label], digest) for n, (code, error, label) in want.items()}


def test_few_repeated_and_missing_rows(spark):
    rows = [(2, [0.5, 1.0], None, "x"), (2, [0.5, 1.0], None, "x"), (None, [0.0, -1.0], 7, "x")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r.code, r.error) for r in codes.collect()) == [("0000", 0), ("0000", 0), ("0202", 0)]
    assert books.shape == (2, 3, 1)
    nothing, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).limit(0))
    assert nothing.columns == ["vec_id", "label", "code", "error"] and nothing.count() == 0


def test_whole_subtrees_are_settled_without_comparing_their_points():
    rng = np.random.default_rng(1)
    centres = rng.integers(-10**6, 10**6, (16, 8))
    points = (centres[rng.integers(0, 16, 4000)] + rng.integers(-100, 100, (4000, 8))).astype(np.int64)
    tree = vector_codes.cover_tree(points)
    starts, ends, _ = vector_codes.nearest_entries(tree, centres)
    assert (ends - starts).sum() == 4000 and len(starts) < 100
