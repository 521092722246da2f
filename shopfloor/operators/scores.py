"""Scores that place each row of a table among all others, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ranges into which the distinct values are cut; one task ranks one range.
RANGES = 256


def score_starts(df: DataFrame, column: str, bands: int = 5) -> dict[int, object]:
    """The smallest value of each score above 1 that occurs.

    A value's score is 1 plus the whole part of ``bands`` times the share of
    rows with a lower value; NULL is lower than any value. Rows are counted by
    distinct value first, so a value that a third of all rows have is one row
    when the values are ranked. At most ``bands`` rows reach the driver.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("held"))
    is_date = df.schema[column].dataType.typeName() == "date"
    place = (F.unix_date("value") if is_date else F.col("value")).cast("double")
    cuts = counts.agg(F.percentile_approx(place, [i / RANGES for i in range(1, RANGES)])).first()[0]
    if not cuts:
        return {}
    # NULL has a range of its own, below all others.
    ranged = counts.withColumn(
        "part", F.when(F.col("value").isNull(), -1).otherwise(F.size(F.filter(F.lit(sorted(set(cuts))), lambda c: c < place)))
    )
    sizes = ranged.groupBy("part").agg(F.sum("held").alias("size"))
    # One row per range, so this window stays small at any table size.
    sizes = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    upto = F.sum("held").over(Window.partitionBy("part").orderBy("value"))
    lower = ranged.withColumn("inside", upto - F.col("held")).join(F.broadcast(sizes), "part")
    scores = lower.withColumn("score", F.expr(f"1 + ({bands} * (before + inside)) div total"))
    return {r["score"]: r["start"] for r in scores.where("score > 1").groupBy("score").agg(F.min("value").alias("start")).collect()}


def score_column(column: str, starts: dict[int, object]) -> Column:
    """The score of a value, from what ``score_starts`` found."""
    reached = [F.when(F.col(column) >= F.lit(start), score).otherwise(1) for score, start in starts.items()]
    return F.greatest(F.lit(1), F.lit(1), *reached).cast("int")
