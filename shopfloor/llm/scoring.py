"""Probability of texts under a context tree of bytes, learned from the corpus itself.

A byte is read as eight binary choices, each with its own tree of contexts: no
byte before it, the last one, the last two and so on. Every node estimates its
choice by the Krichevsky-Trofimov rule, and context-tree weighting mixes the
estimates of all depths: a node counts as the end of its context with the share
of the training data's probability that speaks for it. Those shares depend on
counts alone, so Spark adds up the counts of all texts and builds the trees from
the longest contexts to the shortest, one join or grouping for each depth.

The chance of every byte after every context is a table that grows with the
corpus. A part of fixed size, the most frequent entries, goes to every task;
what a text needs beyond it is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.shingles import WHITE, in_parts, joined_bytes, mixed, word_hashes
from shopfloor.operators.layout import materialize, release

DEPTH = 5
# Entries of each table that every task holds.
TABLE_KEYS = 1 << 20
# The end of a text, and the bytes before its beginning; no byte of UTF-8.
END = 255
END_TOKEN = -1
EMPTY = -2
MERGED_KEYS = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_contexts(flat: np.ndarray, bounds: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of joined texts with the ``depth`` bytes before it, as one number; and where each text begins.

    A text is its words in lower case with one space between them, then the end.
    """
    white = WHITE[flat]
    last = bounds[1:] - 1
    keep = ~white | ~np.append(True, white[:-1])
    keep[last] = True
    data = np.where(white, np.uint8(32), LOWER[flat])
    data[last] = END
    data = data[keep]
    ends = np.cumsum(keep)[last] - 1
    # A space before the end belongs to no word.
    loose = ends[(data[ends - 1] == 32) & (ends > 0)] - 1
    ends = ends - np.searchsorted(loose, ends)
    data = np.delete(data, loose)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    out = data.astype(np.int64)
    for back in range(1, depth + 1):
        before = np.full(len(data), END, np.int64)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        before[place < back] = END
        out |= before << (8 * back)
    return out, starts


def tokens_of(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of joined texts, an end after each text, and where each text begins."""
    words, at = word_hashes(flat, bounds)
    keys = np.insert(words.view(np.int64), at[1:], END_TOKEN)
    return keys, at[:-1] + np.arange(len(at) - 1)


class KeyCounts:
    """Counts of keys within a task, merged now and then, up to about ``MERGED_KEYS``."""

    def __init__(self):
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counted: bool) -> bool:
        """Count the keys, or only list them; true if there are so many that they should be taken."""
        own, n = np.unique(keys, return_counts=True)
        self.parts.append((own, n if counted else np.zeros_like(n)))
        if sum(len(k) for k, _ in self.parts) > MERGED_KEYS:
            self._merge()
        return len(self.parts[0][0]) > MERGED_KEYS // 2

    def _merge(self) -> None:
        keys, counts = (np.concatenate([p[i] for p in self.parts]) for i in (0, 1))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        self.parts = [(keys[first], np.add.reduceat(counts[order], first))]

    def taken(self) -> pd.DataFrame:
        """What was counted since the last call."""
        if self.parts:
            self._merge()
        keys, counts = self.parts[0] if self.parts else (np.zeros(0, np.int64),) * 2
        self.parts = []
        return pd.DataFrame({"key": keys, "n": counts})


def count_keys(docs: DataFrame, depth: int) -> DataFrame:
    """``kind`` (0: byte in context, 1: token), ``key`` and ``n``, how often the training texts hold it.

    Contexts that only other texts hold are listed with 0.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [KeyCounts(), KeyCounts()]
        for rows in batches:
            for part in in_parts(rows):
                for train, texts in part.groupby("train")["text"]:
                    joined = joined_bytes(texts.tolist())
                    found = [text_contexts(*joined, depth)[0]] + ([tokens_of(*joined)[0]] if train else [])
                    for kind, keys in enumerate(found):
                        if held[kind].add(keys, bool(train)):
                            yield held[kind].taken().assign(kind=kind)
        for kind, counts in enumerate(held):
            yield counts.taken().assign(kind=kind)

    return docs.select("text", "train").mapInPandas(count, "key long, n long, kind int").groupBy("kind", "key").agg(F.sum("n").alias("n"))


def log_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series from x + 6 on."""
    y = x + 6
    rising = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(rising)


def block_chance(zeros: Column, ones: Column) -> Column:
    """Log probability that Krichevsky and Trofimov's rule gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def byte_chances(spark: SparkSession, counts: DataFrame, depth: int) -> DataFrame:
    """``key`` and ``value``: log10 of a byte's probability after its context, for each key with its count ``n``.

    Where the training texts never made a choice in a context, the next
    shorter context in which they did decides.
    """
    bits = F.explode(F.expr(
        "transform(sequence(0, 7), i -> struct((shiftleft(1, i) | shiftright(cast(key & 255 as int), 8 - i)) as node,"
        " shiftright(cast(key & 255 as int), 7 - i) & 1 as bit))"
    ))
    choices = counts.select("key", F.shiftright("key", 8).alias("context"), "n", bits.alias("b")).select("key", "context", "n", "b.*")
    half = math.log(0.5)
    own = block_chance(F.col("zeros"), F.col("ones"))
    node = choices.groupBy("context", "node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).alias("zeros"), F.sum(F.col("n") * F.col("bit")).alias("ones")
    )
    levels, paths = [None] * (depth + 1), []
    for d in range(depth, -1, -1):
        if d < depth:
            node = levels[d + 1].groupBy(F.col("context").bitwiseAND(F.lit((1 << 8 * d) - 1)).alias("context"), "node").agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below")
            )
        node = node.withColumn("own", own)
        if d == depth:
            node = node.withColumn("mixed", F.col("own"))
        else:
            top = F.greatest("own", "below")
            node = node.withColumn("mixed", half + top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("below") - top)))
        levels[d], path = materialize(spark, node, "context-counts")
        paths.append(path)

    # From the shortest context on: ``open`` is the weight of longer ones, ``settled`` the sum of those that ended.
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    ends = F.exp(half + F.col("own") - F.col("mixed"))
    above = None
    for d in range(depth + 1):
        level = levels[d].withColumn("e", estimate).withColumn("w", ends if d < depth else F.lit(1.0))
        if above is None:
            level = level.withColumns({"open": F.lit(1.0), "settled": F.lit(0.0), "short": F.lit(0.5)})
        else:
            level = level.withColumn("c", F.col("context").bitwiseAND(F.lit((1 << 8 * (d - 1)) - 1))).join(above.hint("merge"), ["c", "node"])
        seen = F.col("zeros") + F.col("ones") > 0
        level = level.select(
            F.col("context").alias("c"), "node",
            F.when(seen, F.col("settled") + F.col("open") * F.col("e")).otherwise(F.col("short")).alias("short"),
            (F.col("settled") + F.col("open") * F.col("w") * F.col("e")).alias("settled"),
            (F.col("open") * (1 - F.col("w"))).alias("open"),
        )
        above, path = materialize(spark, level, "context-chances")
        paths.append(path)
    chance = F.when(F.col("bit") == 1, F.col("short")).otherwise(1 - F.col("short"))
    last = above.select(F.col("c").alias("context"), "node", "short")
    out, _ = materialize(
        spark, choices.join(last.hint("merge"), ["context", "node"]).groupBy("key").agg(F.sum(F.log10(chance)).alias("value")), "byte-chances"
    )
    for path in paths:
        release(spark, path)
    return out


class KeyTable:
    """Values by key in an open hash table, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.size = 1 << max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(self.size, EMPTY), np.zeros(self.size)
        left, at = np.arange(len(keys)), self._place(keys)
        while len(left):
            free = self.keys[at] == EMPTY
            self.keys[at[free]] = keys[left[free]]
            won = free & (self.keys[at] == keys[left])
            self.values[at[won]] = values[left[won]]
            left, at = left[~won], (at[~won] + 1) % self.size

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (mixed(keys.view(np.uint64)) & np.uint64(self.size - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for unlisted ones, and which ones are listed."""
        at = self._place(keys)
        own = self.keys[at]
        listed = own == keys
        values = np.where(listed, self.values[at], 0.0)
        left = np.flatnonzero(~listed & (own != EMPTY))
        at = at[left]
        while len(left):
            at = (at + 1) % self.size
            own = self.keys[at]
            hit = own == keys[left]
            values[left[hit]], listed[left[hit]] = self.values[at[hit]], True
            on = ~hit & (own != EMPTY)
            left, at = left[on], at[on]
        return values, listed


def frequent_values(values: DataFrame, kind: int) -> KeyTable:
    """The values of the most frequent keys, ``TABLE_KEYS`` at most."""
    own = values.where(F.col("kind") == kind).withColumn("size", F.floor(16 * F.log2(F.col("n") + 1.0)))
    least, held = 0, 0
    for r in own.groupBy("size").count().orderBy(F.desc("size")).collect():
        held += r["count"]
        if held > TABLE_KEYS:
            least = r["size"] + 1
            break

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"keys": [rows["key"].to_numpy().tobytes()], "held": [rows["value"].to_numpy().tobytes()]})

    # Packed, the rows take little of the driver's memory.
    kept = own.where(F.col("size") >= least).select("key", "value", F.pmod("key", F.lit(32)).alias("part"))
    parts = list(kept.groupBy("part").applyInPandas(pack, "keys binary, held binary").toLocalIterator())
    return KeyTable(
        np.frombuffer(b"".join(r["keys"] for r in parts), np.int64), np.frombuffer(b"".join(r["held"] for r in parts))
    )


def score_texts(
    spark: SparkSession, docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", depth: int = DEPTH
) -> DataFrame:
    """Score every text by a context-tree model of the rows for which ``train`` holds.

    Returns one row per input row: the id column, ``train``, ``n_bytes`` (of
    the text as scored, its end included), ``n_tokens`` (words and one end),
    ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` (log10 probability when each token is drawn on its own,
    with one added to all counts), ``score`` (log10 probability under the
    model) and ``bits_per_byte`` (the model's code length).

    Texts are scored in lower case with single spaces between their words.
    NULL, empty and blank texts consist of the end alone. A NULL in ``train``
    counts as false. Repeated rows each count and each have a score. Without
    training texts every byte is equally likely. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train")
    )
    counts, counts_path = materialize(spark, count_keys(texts, depth), "text-counts")
    words = counts.where("kind = 1")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    chances = byte_chances(spark, counts.where("kind = 0").select("key", "n"), depth)
    values, values_path = materialize(
        spark,
        counts.where("kind = 0").join(chances, "key").select("kind", "key", "n", "value")
        .union(words.select("kind", "key", "n", F.log10(F.col("n") + 1.0))),
        "text-values",
    )
    tables = spark.sparkContext.broadcast([frequent_values(values, 0), frequent_values(values, 1)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in in_parts(rows):
                joined = joined_bytes(part["text"].tolist())
                out = part.drop(columns="text")
                found = zip(("bytes", "tokens"), (text_contexts(*joined, depth), tokens_of(*joined)), tables.value, strict=True)
                for name, (keys, starts), table in found:
                    value, known = table.find(keys)
                    out[f"n_{name}"] = np.diff(np.append(starts, len(keys)))
                    out[f"{name}_sum"] = np.add.reduceat(value, starts)
                    out[f"{name}_found"] = np.add.reduceat(known.astype(np.int64), starts)
                    cuts = np.searchsorted(np.flatnonzero(~known), starts[1:])
                    out[f"{name}_left"] = np.split(keys[~known], cuts)
                yield out

    id_kind = texts.schema["id"].dataType.simpleString()
    per_name = ", ".join(f"n_{n} long, {n}_sum double, {n}_found long, {n}_left array<long>" for n in ("bytes", "tokens"))
    rows, _ = materialize(
        spark,
        texts.withColumn("row", F.monotonically_increasing_id())
        .mapInPandas(score, f"id {id_kind}, train boolean, row long, {per_name}"),
        "text-scores",
    )
    tables.unpersist()
    left = rows.select("row", F.lit(0).alias("kind"), F.explode("bytes_left").alias("key")).union(
        rows.select("row", F.lit(1), F.explode("tokens_left"))
    )
    sums, _ = materialize(
        spark,
        left.groupBy("row", "kind", "key").count().join(values, ["kind", "key"]).groupBy("row").agg(
            F.sum(F.expr("if(kind = 0, value * count, 0)")).alias("more_bytes"),
            F.sum(F.expr("if(kind = 1, value * count, 0)")).alias("more_tokens"),
            F.sum(F.expr("if(kind = 1, count, 0)")).alias("more_known"),
        ),
        "rare-scores",
    )
    release(spark, counts_path)
    release(spark, values_path)
    every = math.log10(total["n"] + total["v"] + 1)
    none = F.lit(0.0)
    return rows.join(sums, "row", "left").select(
        F.col("id").alias(id_col), "train", "n_bytes", "n_tokens",
        (F.col("tokens_found") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("tokens_sum") + F.coalesce("more_tokens", none) - F.col("n_tokens") * every).alias("base_score"),
        (F.col("bytes_sum") + F.coalesce("more_bytes", none)).alias("score"),
    ).withColumn("bits_per_byte", -F.col("score") * math.log2(10) / F.col("n_bytes"))
