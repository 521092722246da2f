"""Document rates that give a corpus the wanted share of tokens in each domain.

A classifier trained on a labelled table says how likely each text belongs to
each domain, so a mixed text counts towards several. Non-negative rates, one per
document, are then fitted by projected gradient steps so that the expected
tokens of every domain meet their target. The steps are shared by all documents;
only one sum per domain reaches the driver in each round.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize

BUCKETS = 1 << 13
PART_BYTES = 1 << 18
MAX_LABELLED = 20_000


def byte_pairs(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of all neighbouring bytes, in parts; and where each text begins in its part."""
    part, size = [], 0
    for i, text in enumerate(texts):
        part.append(b" " + (text or "").encode("utf-8", "replace") + b" ")
        size += len(part[-1])
        if size > PART_BYTES or i == len(texts) - 1:
            flat = np.frombuffer(b"".join(part), np.uint8).astype(np.int32)
            starts = np.cumsum([0, *map(len, part[:-1])])
            yield (flat * 181 + np.append(flat[1:], 32)) & (BUCKETS - 1), starts
            part, size = [], 0


def train_domains(spark: SparkSession, labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Log chances of the byte pairs of each domain, log shares of the domains, and a sharpness.

    ``labelled`` has ``text`` and ``domain``. Half of the rows are counted; on
    the other half the sharpness is chosen under which the posteriors explain
    the labels best.
    """
    kept, _ = materialize(spark, labelled.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))), "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((len(domains), BUCKETS))
        for rows in batches:
            for domain, texts in rows.groupby("domain")["text"]:
                for pairs, _ in byte_pairs(texts.tolist()):
                    held[domains.index(domain)] += np.bincount(pairs, minlength=BUCKETS)
        d, b = np.nonzero(held)
        yield pd.DataFrame({"d": d, "b": b, "n": held[d, b]})

    sums = kept.where("half = 0").select("text", "domain").mapInPandas(count, "d int, b int, n double")
    sums = sums.groupBy("d", "b").agg(F.sum("n").alias("n")).toPandas()
    held = np.ones((len(domains), BUCKETS))
    held[sums["d"], sums["b"]] += sums["n"]
    chances = np.log(held / held.sum(1, keepdims=True))
    counts = {r["domain"]: r["count"] for r in kept.groupBy("domain").count().collect()}
    shares = np.array([counts.get(d, 0) + 1.0 for d in domains])
    prior = np.log(shares / shares.sum())

    fits = domain_scores(kept.where("half = 1").select("text", "domain"), chances).select("domain", "fit").toPandas()
    if not len(fits):
        return chances, prior, 1.0
    fit, label = np.stack(fits["fit"].to_numpy()), fits["domain"].map(domains.index).to_numpy()
    sharpness = 2.0 ** np.arange(0, 12)
    gains = [np.log(posteriors(fit, prior, s)[np.arange(len(label)), label] + 1e-9).mean() for s in sharpness]
    return chances, prior, float(sharpness[int(np.argmax(gains))])


def domain_scores(rows: DataFrame, chances: np.ndarray) -> DataFrame:
    """Add ``fit`` (mean log chance of a text's byte pairs in each domain) and ``n_tokens`` (words)."""

    @F.pandas_udf("fit array<double>, n_tokens long")
    def score(texts: pd.Series) -> pd.DataFrame:
        fits = []
        for pairs, starts in byte_pairs(texts.tolist()):
            sizes = np.diff(np.append(starts, len(pairs)))
            fits.append(np.stack([np.add.reduceat(c[pairs], starts) / sizes for c in chances], 1))
        tokens = [len((t or "").split()) for t in texts]
        return pd.DataFrame({"fit": list(np.concatenate(fits)) if fits else [], "n_tokens": tokens})

    return rows.withColumn("s", score("text")).select(*[c for c in rows.columns if c != "text"], "s.*")


def posteriors(fit: np.ndarray, prior: np.ndarray, sharpness: float) -> np.ndarray:
    """Chance of each domain, by row."""
    z = prior + sharpness * fit
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def rate_after(steps: list[list[float]], tokens: Column, least: float) -> Column:
    """A document's rate after the given steps, from its expected ``tokens`` by domain."""
    if not steps:
        return F.lit(max(1.0, least))

    def step(rate: Column, by: Column) -> Column:
        moved = F.aggregate(F.zip_with(tokens, by, lambda t, b: t * b), F.lit(0.0), lambda s, v: s + v)
        return F.greatest(F.lit(least), rate - moved)

    return F.aggregate(F.lit(steps), F.lit(max(1.0, least)), step)


def fit_rates(rows: DataFrame, targets: np.ndarray, least: float = 0.0, rounds: int = 60, slack: float = 1e-5) -> list[list[float]]:
    """Projected gradient steps that bring the expected tokens of each domain to ``targets``.

    ``rows`` has ``expected`` (tokens by domain). The squared misses are
    weighted by the inverse of the domains' common products, under which a
    full step never overshoots, so few rounds are needed.
    """
    k = len(targets)
    products = rows.agg(*[F.sum(F.col("expected")[i] * F.col("expected")[j]) for i in range(k) for j in range(k)]).first()
    weight = np.linalg.pinv(np.array([p or 0.0 for p in products]).reshape(k, k), rcond=1e-12)
    steps: list[list[float]] = []
    for _ in range(rounds):
        rated = rows.withColumn("rate", rate_after(steps, F.col("expected"), least))
        now = np.array([x or 0.0 for x in rated.agg(*[F.sum(F.col("rate") * F.col("expected")[i]) for i in range(k)]).first()])
        if np.abs(now - targets).max() <= slack * max(targets.sum(), 1.0):
            break
        steps.append((weight @ (now - targets)).tolist())
    else:
        missed = np.abs(now - targets).max() / max(targets.sum(), 1.0)
        warnings.warn(f"a domain still misses its share of tokens by {missed:.2g} after {rounds} rounds", stacklevel=2)
    return steps


def mixing_rates(
    spark: SparkSession,
    docs: DataFrame,
    labelled: DataFrame,
    weights: dict[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
    keep_all: bool = False,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Rates under which the corpus has each domain's share of tokens given by ``weights``.

    Returns one row per input row: the id column, ``n_tokens`` (words),
    ``posteriors`` (by domain, in alphabetical order), ``rate`` (how often
    the text should be used on average, not negative) and ``copies`` (a whole
    number near the rate, fixed by the id, that equals it on average).

    The expected total stays the corpus's own. With ``keep_all`` no rate falls
    below 1, and the total is the smallest one under which no domain shrinks.

    ``labelled`` has the id column and a domain; at most ``max_labelled`` of
    its rows, those with the smallest id hashes, teach the classifier. NULL
    and empty texts have no tokens and a rate of 1. A domain without any text
    misses its target. Other columns are ignored.
    """
    domains = sorted(weights)
    total_weight = sum(weights.values())
    shares = np.array([weights[d] / total_weight for d in domains])
    known = (
        labelled.select(F.col(id_col).alias("id"), F.col(domain_col).alias("domain"))
        .where(F.col("domain").isin(domains) & F.col("id").isNotNull()).orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    taught = texts.where(F.length("text") > 0).join(F.broadcast(known), "id").select("text", "domain")
    chances, prior, sharpness = train_domains(spark, taught, domains)

    # The posteriors are a softmax over a handful of domains.
    raised = F.zip_with("fit", F.lit(prior.tolist()), lambda f, p: p + F.lit(sharpness) * f)
    powers = F.transform("raised", lambda z: F.exp(z - F.array_max("raised")))
    summed = F.aggregate("powers", F.lit(0.0), lambda s, v: s + v)
    rows = (
        domain_scores(texts, chances).withColumn("raised", raised).withColumn("powers", powers).withColumn("sum", summed)
        .select("id", "n_tokens", F.transform("powers", lambda p: p / F.col("sum")).alias("posteriors"))
        .withColumn("expected", F.transform("posteriors", lambda p: p * F.col("n_tokens")))
    )
    rows, _ = materialize(spark, rows, "domain-tokens")
    held = np.array([x or 0.0 for x in rows.agg(*[F.sum(F.col("expected")[i]) for i in range(len(domains))]).first()])
    total = held.sum()
    if keep_all:
        total = max((h / s for h, s in zip(held, shares, strict=True) if s > 0), default=0.0)
    steps = fit_rates(rows, total * shares, least=1.0 if keep_all else 0.0)
    part = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    rated = rows.withColumn("rate", rate_after(steps, F.col("expected"), 1.0 if keep_all else 0.0))
    return rated.select(
        F.col("id").alias(id_col), "n_tokens", "posteriors", "rate", F.floor(F.col("rate") + part).cast("int").alias("copies")
    )
