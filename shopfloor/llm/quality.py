"""Text quality by a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents. Every path from a root
is a candidate rule, a conjunction of bounds on statistics. A logistic model
with a lasso penalty keeps the few rules that matter, and these are compiled
into one Spark column.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.shingles import in_parts, joined_bytes, word_hashes
from shopfloor.operators.layout import materialize

# (statistic, True for an upper bound, bound)
Condition = tuple[str, bool, float]

MAX_LABELLED = 40_000
SPLIT = re.compile(r"(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def byte_class(kept: str) -> np.ndarray:
    """Which of the 256 byte values are in a set of ASCII characters."""
    return np.isin(np.arange(256), list(kept.encode())).astype(np.int64)


CLASSES = {
    "upper_share": byte_class(string.ascii_uppercase),
    "digit_share": byte_class(string.digits),
    "symbol_share": byte_class("#$%&*|<>=~^_@\\{}[]+"),
    "exclamation_share": byte_class("!?"),
    "mark_share": byte_class(".,;:"),
}
STATISTICS = ["size", *CLASSES, "word_length", "repeat_share", "distinct_share"]


def statistics(texts: list[str | None]) -> np.ndarray:
    """A row of STATISTICS for each whole text; all are 0 for an empty one.

    Shares are of the text's bytes, or of its words: those equal to the word
    before them, and the distinct ones.
    """
    flat, bounds = joined_bytes(texts)
    hashes, words = word_hashes(flat, bounds)
    size, count = np.diff(bounds) - 1, np.diff(words)
    per_byte, per_word = np.maximum(size, 1), np.maximum(count, 1)
    same = np.append(0, np.cumsum(np.append(False, hashes[1:] == hashes[:-1])))
    first = np.minimum(words[:-1] + 1, words[1:])
    out = [size, *(np.add.reduceat(c[flat], bounds[:-1]) / per_byte for c in CLASSES.values())]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words[:-1], words[1:], strict=True)])
    return np.stack([*out, size / per_word, (same[words[1:]] - same[first]) / per_word, distinct / per_word], 1)


def with_statistics(texts: DataFrame) -> DataFrame:
    """Rows of ``id`` and the statistics of ``text``."""
    id_kind = texts.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in in_parts(rows):
                found = statistics(part["text"].tolist())
                yield pd.DataFrame(found, columns=STATISTICS).assign(id=part["id"].to_numpy())

    return texts.mapInPandas(measure, ", ".join(f"{n} double" for n in STATISTICS) + f", id {id_kind}")


def tree_paths(description: str, names: list[str]) -> set[frozenset[Condition]]:
    """Every path from the root in the printed form of one or more trees."""
    rules, path, depths = set(), [], []
    for line in description.splitlines():
        if m := SPLIT.search(line):
            depth = m.start()
            while depths and depths[-1] >= depth:
                depths.pop()
                path.pop()
            depths.append(depth)
            path.append((names[int(m[2])], m[3] == "<=", float(m[4])))
            rules.add(frozenset(path))
        elif "Tree " in line:
            path, depths = [], []
    return rules


def holds(rule: frozenset[Condition]) -> Column:
    """Whether a row meets all conditions of a rule."""
    out = F.lit(True)
    for name, below, bound in sorted(rule):
        out &= F.col(name) <= bound if below else F.col(name) > bound
    return out


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the chance of label 1 as a Spark column over the statistics."""

    intercept: float
    weights: dict[frozenset[Condition], float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(
    labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 7
) -> RuleModel:
    """Fit the rule ensemble to rows with the named statistics and ``label`` (0 or 1).

    With a single label, or none, the model has no rules and always gives
    that label's share (one half without rows).
    """
    n, ones = labelled.agg(F.count("label"), F.sum("label")).first()
    if not n or ones in (0, n):
        share = min(max((ones or 0) / n, 0.001), 0.999) if n else 0.5
        return RuleModel(float(math.log(share / (1 - share))), {})
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled).select("features", "label", *names)
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed, maxBins=64, minInstancesPerNode=5
    ).fit(rows)
    rules = sorted(tree_paths(forest.toDebugString, names), key=sorted)
    flags = labelled.select("label", *[holds(r).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(flags)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, tol=1e-5).fit(
        flags.select("features", "label").coalesce(8)
    )
    weights = {r: float(w) for r, w in zip(rules, fitted.coefficients, strict=True) if abs(w) > 1e-6}
    return RuleModel(float(fitted.intercept), weights)


def score_quality(
    spark: SparkSession,
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Score the quality of every text from 0 to 1, higher where label 1 is likelier.

    Returns one row per input row: the id column and ``score``. The model is
    fitted to at most ``max_labelled`` rows of ``labels`` (id and label
    column), the ones with the smallest id hashes; labels other than 0 and 1
    are ignored. Only statistics of the whole text enter a score, so NULL
    counts as empty, and equal texts score alike. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table, _ = materialize(spark, with_statistics(texts), "text-statistics")
    known = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .where("label in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    labelled, _ = materialize(spark, table.join(F.broadcast(known), "id").drop("id"), "labelled-statistics")
    model = fit_rules(labelled, STATISTICS)
    return table.select(F.col("id").alias(id_col), model.score().alias("score"))
