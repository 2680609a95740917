"""Groups of near-equal vectors against comparing every vector with every other."""

from __future__ import annotations

import numpy as np
import pytest

from claimflow.llm import vector_neighbours
from tests.conftest import tables_dir

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def plain_groups(rows: list[tuple], min_cosine: float) -> dict:
    """By id: number of links and smallest id of the group, for distinct ids."""
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    group = {r[0]: r[0] for r in rows}
    links = dict.fromkeys(group, 0)

    def find(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for n, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:n]:
            if label == other and len(v) == len(w) and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= min_cosine:
                links[i] += 1
                links[j] += 1
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return {i: (links[i], find(i)) for i in group}


def made_up_vectors() -> list[tuple]:
    """Invented vectors: near copies in chains, exact copies, opposite and scaled ones, other lengths, and unusable ones."""
    rng = np.random.default_rng(7)
    vectors = [rng.normal(size=12) for _ in range(120)]
    start = rng.normal(size=12)
    vectors += [start + rng.normal(size=12) * spread for spread in (0.05, 0.3, 0.45) for _ in range(60)]
    vectors += [start * 3, start * 1e-3, -start] + [np.ones(12)] * 40 + [np.ones(5), np.ones(5) * 2, np.zeros(12)]
    rows = [(500 - k, [float(np.float32(x)) for x in v], None if k % 23 == 0 else k % 2, "x") for k, v in enumerate(vectors)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    return rows + [(-k - 1, v, 1, None) for k, v in enumerate(odd)]


@pytest.mark.parametrize("min_cosine, tile_rows", [(0.93, 2048), (0.93, 7), (0.6, 16), (0.999, 5)])
def test_groups_equal_brute_force(spark, monkeypatch, min_cosine, tile_rows):
    monkeypatch.setattr(vector_neighbours, "TILE_ROWS", tile_rows)
    rows = made_up_vectors()
    got = vector_neighbours.neighbour_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), min_cosine).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == plain_groups(rows, min_cosine)
    assert len(got) == len(rows)


def test_whole_table(spark):
    folder = tables_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_neighbours.run_vector_neighbours(spark, folder).collect()}
    assert got == plain_groups(rows, 0.93)


def test_few_repeated_and_missing_rows(spark):
    rows = [(4, [1.0, 0.0], 1, "x"), (4, [1.0, 0.0], 1, "x"), (None, [1.0, 0.0], 1, "x"), (9, [1.0, 0.01], 1, "x"), (10, [1.0, 0.01], None, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in vector_neighbours.neighbour_groups(frame).collect())
    assert got == [(0, 0, None), (4, 2, 4), (4, 2, 4), (9, 2, 4), (10, 0, 10)]
    assert vector_neighbours.neighbour_groups(frame.where("vec_id = 4")).first().n_links == 1
    assert vector_neighbours.neighbour_groups(frame.limit(0)).count() == 0


def test_comparison_stops_early_without_losing_a_link():
    rng = np.random.default_rng(2)
    units = rng.normal(size=(300, 64)) * np.linspace(3, 0.1, 64)
    units = np.concatenate([units, units[:50] + rng.normal(size=(50, 64)) * 0.05])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows, columns, linked = vector_neighbours.similar(units[:200], units[200:], np.eye(64), 0.93)
    full = np.zeros((200, 150), bool)
    full[np.ix_(rows, columns)] = linked
    assert (full == (units[:200] @ units[200:].T >= 0.93)).all() and full.any()
    assert len(rows) < 200
