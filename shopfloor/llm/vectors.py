"""Exact near-duplicate vectors by dual traversal of cover trees.

On the unit sphere a cosine of at least ``c`` means a distance of at most
``sqrt(2 - 2c)``. A tree covers the vectors with nested levels of balls whose
radii halve from level to level. Two trees are walked together: a pair of
nodes whose centres lie further apart than both covering radii plus that
distance can hold no link, so nothing below it is compared.

The top of the tree splits each label's vectors into cells, which Spark deals
out in blocks of bounded size; each task walks the trees of two blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.operators.layout import materialize

# Rounding of a distance that is computed from a dot product.
SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between the unit vectors of two matrices."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def net(points: np.ndarray, radius: float, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Centres more than ``radius`` apart, and for each point a centre within it."""
    centres: list[int] = []
    owner = np.full(len(points), -1)
    while (left := np.flatnonzero(owner < 0)).size:
        head = left[:batch]
        near = distances(points[head], points[head]) <= radius
        free, chosen = np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        gap = distances(points[left], points[head[chosen]])
        best = gap.argmin(1)
        hit = gap[np.arange(len(left)), best] <= radius
        owner[left[hit]] = len(centres) + best[hit]
        owner[head[chosen]] = len(centres) + np.arange(len(chosen))
        centres += head[chosen].tolist()
    return np.array(centres, int), owner


class Node:
    """A ball of a cover tree: its centre, covering radius, rows and the balls inside it."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, scale: float, centre: int, leaf: int):
        self.rows, self.centre = rows, points[centre]
        self.radius = float(distances(points[rows], points[centre][None]).max()) if len(rows) > 1 else 0.0
        self.children: list[Node] = []
        while len(rows) > leaf and scale > 0.05 and not self.children:
            scale /= 2
            centres, owner = net(points[rows], scale)
            if len(centres) > 1:
                order = np.argsort(owner, kind="stable")
                parts = np.split(rows[order], np.flatnonzero(np.diff(owner[order])) + 1)
                self.children = [Node(points, p, scale, rows[c], leaf) for c, p in zip(centres, parts, strict=True)]


def linked_rows(a: np.ndarray, b: np.ndarray, cosine: float, leaf: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two matrices of unit vectors whose cosine reaches the threshold."""
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + SLACK
    todo = [(Node(a, np.arange(len(a)), 2.0, 0, leaf), Node(b, np.arange(len(b)), 2.0, 0, leaf))]
    left, right, singles = [], [], []
    while todo:
        x, y = todo.pop()
        if not x.children and not y.children:
            i, j = np.nonzero(a[x.rows] @ b[y.rows].T >= cosine)
            left.append(x.rows[i])
            right.append(y.rows[j])
            continue
        xs, ys = x.children or [x], y.children or [y]
        far = distances(np.array([n.centre for n in xs]), np.array([n.centre for n in ys]))
        radii = np.add.outer([n.radius for n in xs], [n.radius for n in ys])
        for i, j in zip(*np.nonzero(far <= radii + reach), strict=True):
            if len(xs[i].rows) == len(ys[j].rows) == 1:
                singles.append((xs[i].rows[0], ys[j].rows[0]))
            else:
                todo.append((xs[i], ys[j]))
    if singles:
        i, j = np.array(singles).T
        keep = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
        left.append(i[keep])
        right.append(j[keep])
    return np.concatenate(left or [np.zeros(0, int)]), np.concatenate(right or [np.zeros(0, int)])


def smallest_reached(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked by (i, j): the smallest row that each one reaches."""
    low = np.arange(n)
    while True:
        before = low.copy()
        m = np.minimum(low[i], low[j])
        np.minimum.at(low, i, m)
        np.minimum.at(low, j, m)
        low = low[low]
        if (low == before).all():
            return low


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the vector scaled to length 1, where all of them exist."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    return (
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("x"))
        .where("id is not null and label is not null and x is not null")
        .groupBy("id").agg(F.min(F.struct("label", "x")).alias("r"))
        .select("id", "r.label", "r.x")
        .withColumn("norm", norm)
        .where(F.col("norm").isNotNull() & ~F.isnan("norm") & (F.col("norm") > 0) & (F.col("norm") < float("inf")))
        .select("id", "label", F.transform("x", lambda v: v / F.col("norm")).alias("x"))
    )


def near_vector_links(
    spark: SparkSession,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    block_rows: int = 2048,
    max_cells: int = 4096,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, exactly.

    Returns one row per id: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach, itself
    included) and ``kept`` (true for one vector of each component).

    Vectors are compared only when their labels are equal and not NULL.
    Vectors that are NULL, zero, or hold NULL or non-finite components, link
    with nothing; vectors of different length neither. Rows without an id are
    left out; of rows that repeat an id, the smallest (label, vector) counts.
    Other columns are ignored and an empty table gives an empty result.

    Cell centres come from a sample of at most ``8 * max_cells`` vectors; they
    only steer which blocks meet, and every vector is compared. A group of
    near copies of any size is spread over blocks of about ``block_rows``
    vectors. A task returns counts and one link per vector to the smallest id
    of its local component, never the pairs of a group.
    """
    units, _ = materialize(
        spark, unit_vectors(vectors, id_col, vector_col, label_col).withColumn("dim", F.size("x")), "units"
    )
    centres = _cell_centres(units, block_rows, max_cells)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cell, gap = np.zeros(len(rows), int), np.full(len(rows), 2.0)
            for key, at in rows.groupby(["label", "dim"]).indices.items():
                if (c := centres.get(key)) is not None:
                    far = distances(np.stack(rows["x"].values[at]), c)
                    cell[at], gap[at] = far.argmin(1), far.min(1)
            yield rows.assign(cell=cell, gap=gap)

    kind = units.schema["label"].dataType.simpleString()
    id_kind = units.schema["id"].dataType.simpleString()
    placed, _ = materialize(
        spark,
        units.mapInPandas(assign, f"id {id_kind}, label {kind}, x array<double>, dim int, cell int, gap double"),
        "cells",
    )
    key = ["label", "dim", "cell"]
    cells = placed.groupBy(*key).agg(
        F.max("gap").alias("radius"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"),
        F.min_by("x", "gap").alias("centre"),
        F.min("gap").alias("off"),
    )
    # The vector nearest to the centre stands for it; its own offset widens the radius.
    # Cells that can hold a link are found first, of which a label has few at any size, and dealt out before their blocks meet.
    balls = cells.select(*key, "blocks", "centre", (F.col("radius") + F.col("off")).alias("radius"))
    a, b = balls.alias("a"), balls.alias("b")
    dot = F.aggregate(F.zip_with("a.centre", "b.centre", lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    reach = math.sqrt(max(2 - 2 * cosine, 0)) + SLACK
    meets = F.sqrt(F.greatest(2 - 2 * dot, F.lit(0.0))) <= F.col("a.radius") + F.col("b.radius") + reach
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.dim") == F.col("b.dim")) & (F.col("a.cell") <= F.col("b.cell"))
    near = a.join(b, same & meets).select(
        "a.label", "a.dim", F.col("a.cell").alias("p_cell"), F.col("b.cell").alias("q_cell"),
        F.col("b.blocks").alias("q_blocks"), F.explode(F.sequence(F.lit(0), F.col("a.blocks") - 1)).alias("p_block"),
    )
    first_block = F.when(F.col("p_cell") == F.col("q_cell"), F.col("p_block")).otherwise(0)
    pairs = near.repartition("label", "dim", "p_cell", "q_cell", "p_block").select(
        "label", "dim", F.struct(F.col("p_cell").alias("cell"), F.col("p_block").alias("block")).alias("p"),
        F.explode(F.transform(
            F.sequence(first_block, F.col("q_blocks") - 1), lambda n: F.struct(F.col("q_cell").alias("cell"), n.alias("block"))
        )).alias("q"),
    )
    pair = ["label", "dim", "p_cell", "p_block", "q_cell", "q_block"]
    sides = pairs.select("label", "dim", "p", "q", F.explode(F.array_distinct(F.array("p", "q"))).alias("own")).select(
        "label", "dim", F.col("p.cell").alias("p_cell"), F.col("p.block").alias("p_block"),
        F.col("q.cell").alias("q_cell"), F.col("q.block").alias("q_block"),
        "own.cell", "own.block", (F.col("own") == F.col("p")).alias("first"),
    )
    members = (
        placed.join(cells.select(*key, "blocks"), key)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .join(sides, [*key, "block"])
        .select(*pair, "first", "id", "x")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        x, first = np.stack(rows["x"].values), rows["first"].values
        one = np.flatnonzero(first)
        two = np.flatnonzero(~first) if not first.all() else one
        i, j = linked_rows(x[one], x[two], cosine)
        i, j = one[i], two[j]
        if two is one:
            i, j = i[i != j], j[i != j]  # both directions are there
            links = np.bincount(i, minlength=len(rows))
        else:
            links = np.bincount(np.concatenate([i, j]), minlength=len(rows))
        root = smallest_reached(len(rows), i, j)
        found = links > 0
        ids = rows["id"].values
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[root[found]]})

    found, _ = materialize(
        spark,
        members.groupBy(*pair).applyInPandas(compare, f"id {id_kind}, links long, root {id_kind}"),
        "vector-links",
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(spark, found.select("id", "root"))
    return (
        vectors.select(F.col(id_col).alias("id")).where("id is not null").distinct()
        .join(counts, "id", "left")
        .join(components, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def _cell_centres(units: DataFrame, block_rows: int, max_cells: int) -> dict[tuple, np.ndarray]:
    """For each label and length with more than a block of vectors: the centres of its cells.

    A label gets a share of ``max_cells`` in proportion to its rows, one
    centre for each block at most, chosen from nets of halving radii.
    """
    total = units.count()
    sample = units.orderBy(F.xxhash64("id")).limit(8 * max_cells).toPandas()
    if total <= block_rows:
        return {}
    out = {}
    for key, at in sample.groupby(["label", "dim"]).indices.items():
        rows = total * len(at) / len(sample)
        wanted = min(math.ceil(rows / block_rows), max(1, max_cells * len(at) // len(sample)))
        if wanted > 1:
            points = np.stack(sample["x"].values[at])
            radius, chosen = 2.0, np.zeros(1, int)
            while len(chosen) < wanted and radius > 0.05:
                radius /= 2
                chosen = net(points, radius)[0]
            out[key] = points[chosen[:wanted]]
    return out
