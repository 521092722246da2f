"""Near-duplicate vectors, top-k search and components against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from shopfloor.llm import vectors
from shopfloor.llm.components import connected_components
from shopfloor.llm.search import top_k_vectors
from tests.llm.conftest import components

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def rows_with_copies(n=260, dims=8, seed=3):
    rng = np.random.default_rng(seed)
    rows, base = [], rng.normal(size=(n, dims))
    for i in range(n):
        v = base[i % 7] + 0.06 * rng.normal(size=dims) if i % 3 == 0 else base[i]
        rows.append((i * 5, [float(np.float32(x)) for x in v], int(i % 2), "x"))
    odd = [None, [0.0] * dims, [1.0] * (dims - 1) + [None], [math.nan] * dims, [math.inf] * dims, [1.0, 0.0]]
    rows += [(10_000 + i, v, 0, None) for i, v in enumerate(odd)]
    return rows + [(20_000, rows[0][1], None, None)]


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("block_rows", [16, 2048])
def test_vector_links_equal_brute_force(spark, block_rows):
    rows = rows_with_copies()
    got = vectors.near_vector_links(spark, spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()
    good = [(i, np.array(v, float), c) for i, v, c, _ in rows if c is not None and usable(v) and any(v)]
    links = [
        (a, b) for i, (a, u, c) in enumerate(good) for b, w, d in good[i + 1 :]
        if c == d and len(u) == len(w) and u @ w / np.linalg.norm(u) / np.linalg.norm(w) >= 0.98
    ]
    low = components([r[0] for r in rows], links)
    counts = {i: sum(i in pair for pair in links) for i in low}
    assert len(links) > 200
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == {i: (counts[i], low[i], low[i] == i) for i in low}
    assert len(got) == len(rows)


def test_vector_links_of_an_empty_table(spark):
    assert vectors.near_vector_links(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_nets_cover_and_keep_their_distance():
    points = np.random.default_rng(1).normal(size=(700, 3))
    points /= np.linalg.norm(points, axis=1)[:, None]
    centres, owner = vectors.net(points, 0.5)
    gaps = vectors.distances(points[centres], points[centres]) + 9 * np.eye(len(centres))
    assert gaps.min() > 0.5
    assert np.linalg.norm(points - points[centres][owner], axis=1).max() <= 0.5 + 1e-9


@pytest.mark.parametrize(("block_rows", "wave_bytes"), [(40, 1024), (4096, 1 << 20)])
def test_top_k_equals_brute_force(spark, block_rows, wave_bytes):
    rows = rows_with_copies()
    # Repeated rows, and rows without an id, change nothing.
    df = spark.createDataFrame([*rows, *rows[:40], (None, rows[0][1], 0, None)], SCHEMA)
    asked = df.where("vec_id % 50 = 0")
    got = top_k_vectors(spark, df, asked, k=5, block_rows=block_rows, query_rows=11, wave_bytes=wave_bytes).collect()
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v, _, _ in rows if usable(v)}
    expected = set()
    for q, x in whole.items():
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for i, y in whole.items() if i != q and len(y) == len(x))[:5]
            expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_top_k_returns_all_rows_when_there_are_fewer(spark):
    df = spark.createDataFrame([(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5])], "vec_id long, embedding array<float>")
    got = sorted(map(tuple, top_k_vectors(spark, df, df.where("vec_id = 0")).collect()))
    assert got == [(0, 1, 1, 256 * 256 + 128 * 128), (0, 2, 2, 256 * 256 + 128 * 128)]
    assert top_k_vectors(spark, df.limit(0), df.limit(0)).count() == 0


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(400, 450)] + [(7, 7), (None, 3), (9, None)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    links += links[:20]
    rng.shuffle(links)
    real = [(a, b) for a, b in links if a is not None and b is not None]
    low = components({x for pair in real for x in pair}, real)
    got = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == {i: c for i, c in low.items() if i != c}
    assert connected_components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
