"""Exact top-k inner-product search over an impact-ordered index.

The index holds blocks of vectors. Each block keeps, per dimension, postings of
(row, impact), cut into segments by the size of the impact, and is written once.
A search adds up scores one segment level at a time, largest impacts first, for
many queries together. After each level the unread part of a row can change its
score by no more than the product of the lengths of that part and of the query.
Once few rows can still reach a query's k-th best score, these rows, and no
fewer, are scored exactly.

Queries are dealt into waves of bounded size. A wave is sent to every task, which
reads its part of the index and keeps the best rows of each query from block to
block, so no vector is shuffled again once it is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize, release
from shopfloor.session import scratch_path


# Components in an index block, blocks in a file, and what a wave of queries takes in a task's memory.
BLOCK_VALUES = 1 << 19
BLOCKS_PER_FILE = 16
WAVE_BYTES = 32 << 20

# Stands for a place among the best that no row has taken yet.
NOTHING = np.iinfo(np.int64).min + 1

BLOCK_SCHEMA = "dim int, ids binary, bits array<int>, dimensions array<int>, counts array<int>, rows binary, impacts binary"


def index_block(block: pd.DataFrame) -> pd.DataFrame:
    """One index row for a block of vectors: its segments by descending impact, their postings end to end."""
    v = np.stack(block["x"].values).astype(np.int64)
    bits = np.frexp(np.abs(v.astype(float)))[1]  # impact below 2 ** bits
    dimensions, rows = np.nonzero(v.T)
    level = bits[rows, dimensions]
    order = np.lexsort((rows, dimensions, -level))
    dimensions, rows, level = dimensions[order], rows[order], level[order]
    starts = np.flatnonzero((np.diff(level, prepend=-1) != 0) | (np.diff(dimensions, prepend=-1) != 0))
    return pd.DataFrame({
        "dim": [v.shape[1]], "ids": [block["id"].to_numpy(np.int64).tobytes()],
        "bits": [level[starts]], "dimensions": [dimensions[starts]], "counts": [np.diff(starts, append=len(rows))],
        "rows": [rows.astype(np.int32).tobytes()], "impacts": [v[rows, dimensions].tobytes()],
    })


class Block:
    """An index block as read back: ids, whole vectors, and for each level its impacts and what is left unread."""

    def __init__(self, stored):
        self.ids = np.frombuffer(stored.ids, np.int64)
        rows, impacts = np.frombuffer(stored.rows, np.int32), np.frombuffer(stored.impacts, np.int64)
        counts = np.asarray(stored.counts, int)
        dimensions, level = np.repeat(np.asarray(stored.dimensions, int), counts), np.repeat(np.asarray(stored.bits, int), counts)
        self.v = np.zeros((len(self.ids), stored.dim), np.int64)
        self.v[rows, dimensions] = impacts
        self.levels = []
        ends = np.flatnonzero(np.diff(level, append=-1))
        for first, last in zip([0, *(ends[:-1] + 1)], ends + 1, strict=False):
            self.levels.append((rows[first:last], dimensions[first:last], impacts[first:last].astype(float)))

    def candidates(self, q: np.ndarray, own: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """Which rows (down) may be among the k best of which queries (across), given k-th best scores known so far."""
        n, m = len(self.ids), len(q)
        got = np.where(self.ids[:, None] == own[None, :], -np.inf, 0.0)
        possible = np.isfinite(got)
        q = q.astype(float)
        length, rest = np.sqrt((q**2).sum(1)), (self.v.astype(float) ** 2).sum(1)
        for rows, dimensions, impacts in self.levels:
            part = np.zeros(self.v.shape)
            part[rows, dimensions] = impacts
            got += part @ q.T
            rest -= (part**2).sum(1)
            slack = np.outer(np.sqrt(np.maximum(rest, 0)), length) * (1 + 1e-9) + 1e-6 * (1 + length)
            floor = known
            if n > k and (known <= NOTHING).any():
                floor = np.maximum(known, np.partition(got - slack, n - k, axis=0)[n - k])
            possible = np.isfinite(got) & (got + slack >= floor)
            if possible.sum() <= 4 * k * m:
                break
        return possible


class Best:
    """The k best rows found so far for each query of one vector length."""

    def __init__(self, own: np.ndarray, q: np.ndarray, k: int):
        self.own, self.q, self.k = own, q, k
        self.scores = np.full((len(own), k), NOTHING)
        self.ids = np.zeros((len(own), k), np.int64)

    def search(self, block: Block, query_rows: int) -> None:
        """Let the rows of a block compete, for ``query_rows`` queries at a time."""
        for start in range(0, len(self.own), query_rows):
            some = slice(start, start + query_rows)
            known = self.scores[some, -1].astype(float)
            possible = block.candidates(self.q[some], self.own[some], self.k, known)
            for j in np.flatnonzero(possible.any(0)):
                at, i = np.flatnonzero(possible[:, j]), start + j
                scores = np.concatenate([self.scores[i], block.v[at] @ self.q[i]])
                ids = np.concatenate([self.ids[i], block.ids[at]])
                first = np.lexsort((ids, -scores))[: self.k]
                self.scores[i], self.ids[i] = scores[first], ids[first]

    def rows(self) -> pd.DataFrame:
        """(query_id, id, score) of all places taken."""
        i, place = np.nonzero(self.scores > NOTHING)
        return pd.DataFrame({"query_id": self.own[i], "id": self.ids[i, place], "score": self.scores[i, place]})


def quantised(vector: Column, scale: int) -> Column:
    """floor(scale * component) as long; NULL where the vector or a component is missing or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    ok = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(ok, F.transform(x, lambda v: F.floor(v * scale)))


def top_k_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    block_rows: int = 4096,
    query_rows: int = 512,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other rows.

    Components are turned into ``floor(scale * x)``. Returns ``query_id``,
    ``rank`` from 1, the id column and ``score``; ties go to the smaller id,
    and a query with fewer than ``k`` other rows gets them all. Vectors that
    are NULL or hold NULL or non-finite components take no part, nor do rows
    without an id; vectors of different length do not meet. Repeated ids
    count once, with the smallest vector. Empty tables give an empty result.

    All rows are indexed once, in blocks of about ``block_rows``. Queries meet
    them in waves of about ``wave_bytes``, which pass through the driver one by
    one; a task scores ``query_rows`` queries of a wave at a time and passes on
    no more than ``k`` rows for each.
    """

    def ready(df: DataFrame, label: str) -> tuple[DataFrame, str]:
        rows = df.select(F.col(id_col).cast("long").alias("id"), quantised(F.col(vector_col), scale).alias("x"))
        rows = rows.where("id is not null and x is not null").groupBy("id").agg(F.min("x").alias("x"))
        return materialize(spark, rows.withColumn("dim", F.size("x")), label)

    def parts(df: DataFrame, rows: int, values: int) -> int:
        held = df.agg(F.count("*").alias("rows"), F.coalesce(F.sum("dim"), F.lit(0)).alias("values")).first()
        return max(1, math.ceil(held["rows"] / rows), math.ceil(held["values"] / values))

    def dealt(df: DataFrame, n: int) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))

    vectors_read, vectors_path = ready(vectors, "quantised")
    n_blocks = parts(vectors_read, block_rows, BLOCK_VALUES)
    # A file is searched by one task, so a small index is spread over as many files as tasks can run.
    files = min(n_blocks, max(spark.sparkContext.defaultParallelism, n_blocks // BLOCKS_PER_FILE))
    blocks = dealt(vectors_read, n_blocks).repartition(files, "dim", "part").groupBy("dim", "part")
    index, index_path = materialize(spark, blocks.applyInPandas(index_block, BLOCK_SCHEMA), "impacts")
    release(spark, vectors_path)

    asked, asked_path = ready(queries, "queries")
    waves = parts(asked, max(1, wave_bytes // 64), max(1, wave_bytes // 8))
    asked = dealt(asked, waves)
    found_path = scratch_path(spark, "best-rows")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    for wave in range(waves):
        rows = asked.where(F.col("part") == wave).select("dim", "id", "x").toPandas()
        sent = spark.sparkContext.broadcast({
            dim: (some["id"].to_numpy(np.int64), np.stack(some["x"].values).astype(np.int64)) for dim, some in rows.groupby("dim")
        })

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best = {dim: Best(own, q, k) for dim, (own, q) in sent.value.items()}
            for batch in batches:
                for stored in batch.itertuples():
                    if stored.dim in best:
                        best[stored.dim].search(Block(stored), query_rows)
            for held in best.values():
                yield held.rows()

        found = index.mapInPandas(search, "query_id long, id long, score long")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.write.mode("overwrite").parquet(f"{found_path}/wave={wave}")
        sent.destroy()
    release(spark, index_path)
    release(spark, asked_path)
    return spark.read.schema("query_id long, id long, score long, rank int").parquet(found_path).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
