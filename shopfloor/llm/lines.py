"""Removal of runs of lines that occurred earlier in a corpus, found by winnowing.

A passage counts as repeated when it holds a minimum number of words. A window
reaches from each line onward, and another one back, until it holds so many; the
smallest line hash in a window is its fingerprint. Texts that share a passage
share whole windows, and with them fingerprints, so only places whose fingerprint
occurs elsewhere are looked at further. From there the match is extended both
ways: each window around the fingerprint is compared with the earliest place
that reads the same. Every line of a repeated passage lies in such a window, so the
passage goes whole, and nothing else, wherever its parts stood before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.layout import materialize


def shortest_runs(words: list[int], min_words: int) -> Iterator[tuple[int, int]]:
    """(first, last) line of the shortest runs with ``min_words`` words that begin or end at each line."""
    first, held = 0, 0
    for last, n in enumerate(words):
        held += n
        if held < min_words and first:
            yield first - 1, last
        while held >= min_words:
            yield first, last
            held -= words[first]
            first += 1


def fingerprints(text: str, min_words: int) -> Iterator[tuple[int, int, list[tuple[bytes, int, int]]]]:
    """The smallest line hash of each window of a text, its line, and (hash, first line, last line) of its windows.

    Blank lines don't count. Of equal lines in a window the first one is taken.
    """
    lines = [s for line in text.split("\n") if (s := line.strip())]
    hashes = [xxhash.xxh3_128_digest(line.encode("utf-8", "replace")) for line in lines]
    windows: dict[int, list[tuple[bytes, int, int]]] = {}
    for first, last in shortest_runs([len(line.split()) for line in lines], min_words):
        own = hashes[first : last + 1]
        windows.setdefault(first + own.index(min(own)), []).append((xxhash.xxh3_128_digest(b"".join(own)), first, last))
    for at, found in windows.items():
        yield int.from_bytes(hashes[at][:8], "little", signed=True), at, found


def without_lines(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the given runs of lines; a blank line goes with the line before it."""
    gone = {i for first, last in runs for i in range(first, last + 1)}
    kept, at = [], -1
    for line in text.split("\n"):
        at += bool(line.strip())
        if at not in gone:
            kept.append(line)
    return "\n".join(kept)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10) -> DataFrame:
    """Delete every run of lines that occurred earlier, where it holds ``min_words`` words.

    Returns the input columns with shorter texts, and ``n_lines_removed``
    (long). Earlier means a smaller id, or a higher place in the same text
    that does not overlap. Lines are compared without white space at their
    ends; shorter repeats stay, as do NULL and empty texts (0 lines removed).
    Of rows that share an id, the smaller text hash comes first; equal rows are
    left alike. Rows without an id come before all others.

    A run is compared with its earliest occurrence only, so a line that fills
    a third of the corpus costs one row per occurrence.
    """
    own = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (i, v, mark, at, [{"hash": h, "first": a, "last": b} for h, a, b in windows])
                for i, v, t in zip(rows["id"], rows["version"], rows["text"], strict=True)
                for mark, at, windows in fingerprints(t, min_words)
            ]
            yield pd.DataFrame(found, columns=["id", "version", "mark", "at", "windows"])

    id_kind = docs.schema[id_col].dataType.simpleString()
    marks, _ = materialize(
        spark,
        docs.where(F.length(text_col) > 0).select(own.alias("o"), F.col(text_col).alias("text")).select("o.*", "text")
        .mapInPandas(
            marked, f"id {id_kind}, version long, mark long, at int, windows array<struct<hash: binary, first: int, last: int>>"
        ),
        "line-marks",
    )
    shared = marks.groupBy("mark").count().where("count > 1").select("mark")
    places = marks.join(shared, "mark").select("id", "version", F.inline("windows"))
    earliest = (
        places.groupBy("hash")
        .agg(F.min(F.struct("id", "version", "first", "last")).alias("e"), F.count("*").alias("n"))
        .where("n > 1")
    )
    runs = (
        places.join(earliest, "hash")
        .where("not (id <=> e.id and version = e.version) or first > e.last")
        .groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("_runs"))
    )

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs, strict=True):
            if found is None:
                out.append((None, 0))
                continue
            pairs = [(r["first"], r["last"]) for r in found]
            out.append((without_lines(text, pairs), len({i for a, b in pairs for i in range(a, b + 1)})))
        return pd.DataFrame(out, columns=["text", "removed"])

    # Spark repeats a deterministic function for a filter on its result, and each task then holds two Python workers.
    cut = cut.asNondeterministic()
    keyed = docs.withColumn("_own", own)
    joined = keyed.join(
        runs, F.col("_own.id").eqNullSafe(runs["id"]) & (F.col("_own.version") == runs["version"]), "left"
    ).select(*[keyed[c] for c in docs.columns], "_runs")
    # Texts without repeats stay in the JVM.
    changed = joined.withColumn("_cut", cut(F.when(F.col("_runs").isNotNull(), F.col(text_col)), "_runs"))
    return changed.withColumn(text_col, F.coalesce("_cut.text", text_col)).select(
        *docs.columns, F.col("_cut.removed").alias("n_lines_removed")
    )
