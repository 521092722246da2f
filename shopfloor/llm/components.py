"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize, release


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each ``u`` with ``m``, the smallest of its neighbours ``v`` and itself."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _contract(edges: DataFrame) -> DataFrame:
    """One large-star step followed by one small-star step."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        both.join(_to_smallest(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )
    low = _to_smallest(large)
    small = large.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.union(low.select("u", F.col("m").alias("v"))).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that its links reach.

    ``links`` has two id columns; direction, repeats, self-links and NULLs do
    not matter. Returns ``id`` and ``component`` for each id with at least
    one link to another id and a component smaller than itself; any other id
    is its own component. An empty table gives an empty result.

    The links are contracted until each component is a star around its
    smallest id, which takes a number of steps that grows with the logarithm
    of the longest path. Minima are pre-aggregated before each shuffle, so an
    id with very many links costs no more than its rows. Every step is
    written to the shared checkpoint folder, so lineage stays short and a
    lost executor costs one step at most.
    """
    a, b = links.columns[:2]
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    edges, path = materialize(spark, edges, "links")
    mark = None
    while True:
        sums = edges.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")
        ).first()
        if (sums["n"], sums["s"]) == mark or not sums["n"]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        mark = (sums["n"], sums["s"])
        shorter, next_path = materialize(spark, _contract(edges), "links")
        release(spark, path)
        edges, path = shorter, next_path
