"""Stretches of text that repeat with a period, such as looped phrases, wherever they lie.

Periods are searched by octave: for those from 2^k to 2^(k+1) - 1 the words are
cut into tiles of 2^k words, each seen with a tile's length on both sides. A run
of three periods holds whole tiles that recur one period later. In every tile,
the Z-values of its boundaries (how far the words from there on, and back from
there, equal those one period later) give a fragment of the run. Fragments are
then brought together by document and period and joined where they touch.

Long runs of a short period also have all its multiples as periods. Within one
tile such multiples betray themselves by coming in pairs, and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.shingles import in_parts, mixed
from shopfloor.operators.joins import broadcast_if_small
from shopfloor.operators.layout import materialize

SMALLEST_TILE = 8
RUNS_BYTES = 16 * 1024 * 1024
# Tiles are compared in batches of about so many pairs of words.
PAIRS_AT_ONCE = 1 << 18
PRIMES = (2_147_483_647, 2_147_483_629)


class WordRow:
    """Numbered words that tell whether two stretches of them are equal, whatever their length."""

    def __init__(self, words: np.ndarray):
        self.words, self.sums = words, []
        for prime, base in zip(PRIMES, (1_000_003, 998_244_353), strict=True):
            powers = np.ones(len(words) + 1, np.int64)
            filled = 1
            while filled < len(powers):
                step = pow(base, filled, prime)
                more = powers[: len(powers) - filled][:filled] * step % prime
                powers[filled : filled + len(more)] = more
                filled += len(more)
            values = (mixed(words.astype(np.uint64) + np.uint64(prime)) >> np.uint64(34)).astype(np.int64)
            self.sums.append((prime, powers, np.append(0, np.cumsum(values * powers[:-1] % prime))))

    def recurs(self, at: np.ndarray, period: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``at`` equal those ``period`` words later."""
        same = np.ones(len(at), bool)
        for prime, powers, sums in self.sums:
            here = (sums[at + length] - sums[at]) % prime * powers[period] % prime
            same &= here == (sums[at + period + length] - sums[at + period]) % prime
        return same

    def z_values(self, at: np.ndarray, period: np.ndarray, reach: np.ndarray, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it) equal those a period later, ``reach`` at most."""
        low, high = np.zeros(len(at), np.int64), reach.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_] + 1) // 2
            start = at[open_] - middle if back else at[open_]
            same = self.recurs(start, period[open_], middle)
            low[open_] = np.where(same, middle, low[open_])
            high[open_] = np.where(same, high[open_], middle - 1)
        return low


def fragments(words: np.ndarray, longest: int, min_words: int, min_repeats: int) -> Iterator[np.ndarray]:
    """Stretches in which words equal those a period later, seen from every tile.

    Yields arrays with the columns period, start, end, and whether the start
    and the end are those of the whole stretch. ``longest`` is the largest
    period of interest.
    """
    row, n, octave = WordRow(words), len(words), 0
    names, tile = mixed(words.astype(np.uint64) + np.uint64(1)), 1  # of the next ``tile`` words
    while 1 << octave <= longest:
        while tile < max(SMALLEST_TILE, 1 << octave):
            names = mixed(names[:-tile] * np.uint64(3) + names[tile:])
            tile *= 2
        least, lags = 1 << octave, min(1 << octave, longest + 1 - (1 << octave))
        padded = np.concatenate([names, np.arange(lags + least, dtype=np.uint64)])
        later = np.lib.stride_tricks.sliding_window_view(padded[least:], lags)[: len(names) : tile]
        for first in range(0, len(later), step := max(1, PAIRS_AT_ONCE // lags)):
            own = names[first * tile :: tile][: min(step, len(later) - first)]
            t, lag = np.nonzero(own[:, None] == later[first : first + len(own)])
            at, period = (t + first) * tile, lag + least
            inside = at + period + tile <= n
            at, period = at[inside], period[inside]
            if not len(at):
                continue
            before, after = np.minimum(at, tile), np.minimum(n - at - period - tile, tile)
            whole = (before == tile) & (after == tile)
            whole[whole] = row.recurs(at[whole] - tile, period[whole], np.full(whole.sum(), 3 * tile))
            # Two periods that both fill the surroundings of a tile are multiples of a smaller one.
            alike = np.bincount(at[whole] // tile, minlength=at[-1] // tile + 1)[at // tile]
            keep = ~whole | (alike == 1)
            at, period, before, after, whole = (x[keep] for x in (at, period, before, after, whole))
            part = np.flatnonzero(~whole)
            ahead, behind = after.copy(), before.copy()
            ahead[part] = row.z_values(at[part] + tile, period[part], after[part], back=False)
            behind[part] = row.z_values(at[part], period[part], before[part], back=True)
            start, end = at - behind, at + tile + ahead
            starts = (behind < tile) | (start == 0)
            ends = (ahead < tile) | (end + period == n)
            enough = end - start + period >= np.maximum(min_words, min_repeats * period)
            use = enough | ~starts | ~ends
            yield np.stack([period, start, end, starts, ends], 1)[use]
        octave += 1


def numbered_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each distinct word, in the order of the texts with a number of its own between them; and the word counts."""
    words, counts, known = [], [], {}
    for text in texts:
        own = (text or "").encode("utf-8", "replace").split()
        words += [known.setdefault(w, len(known)) for w in own]
        words.append(-len(counts) - 1)
        counts.append(len(own))
    return np.array(words, np.int64), np.array(counts, np.int64)


def without_repeats(text: str | None, runs: list[dict] | None) -> str:
    """The words of a text, joined by single spaces, without all that a run repeats."""
    words = (text or "").encode("utf-8", "replace").split()
    if runs is not None and len(runs):
        keep = np.ones(len(words), bool)
        for r in runs:
            keep[r["start"] + r["period"] : r["start"] + r["length"]] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words).decode("utf-8", "replace")


def periodic_runs(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Find all runs of words that repeat with a period, and the text without the repeats.

    Words are parted by ASCII white space and compared exactly. A run has at
    least ``min_words`` words (24 or more) and ``min_repeats`` periods (3 or
    more), its period is the smallest one, and no neighbouring word continues
    it. Returns one row per input row: the id column, ``runs`` (structs of
    ``start``, ``length`` and ``period`` in words, sorted) and ``collapsed``
    (words outside the repeats, each run's first period included, joined by
    single spaces).

    NULL, empty and blank texts have no runs and an empty ``collapsed``.
    Repeated rows and ids, and rows without an id, each have their own. Other
    columns are ignored.
    """
    if min_words < 3 * SMALLEST_TILE or min_repeats < 3:
        raise ValueError("runs need 24 words and three periods at least")
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text")
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in in_parts(rows):
                words, counts = numbered_words(part["text"].tolist())
                first = np.cumsum(counts + 1) - counts - 1
                for found in fragments(words, int(counts.max()) // min_repeats, min_words, min_repeats):
                    doc = np.searchsorted(first, found[:, 1], "right") - 1
                    out = pd.DataFrame(found, columns=["period", "first", "last", "starts", "ends"])
                    out[["first", "last"]] -= first[doc][:, None]
                    yield out.astype({"starts": bool, "ends": bool}).assign(
                        id=part["id"].to_numpy()[doc], version=part["version"].to_numpy()[doc]
                    )

    kind = texts.schema["id"].dataType.simpleString()
    pieces = texts.where(F.length("text") >= 2 * min_words - 1).mapInPandas(
        solve, f"period long, first long, last long, starts boolean, ends boolean, id {kind}, version long"
    )
    # Fragments of one document and period that touch are one stretch.
    own = Window.partitionBy("id", "version", "period").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        pieces.distinct().withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("first")).cast("int"))
        .withColumn("stretch", F.sum("new").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "version", "period", "stretch").agg(
            F.min("first").alias("first"), F.max("last").alias("last"),
            F.max(F.struct(-F.col("first"), "starts"))["starts"].alias("starts"), F.max(F.struct("last", "ends"))["ends"].alias("ends"),
        )
        .where("starts and ends").withColumn("length", F.col("last") - F.col("first") + F.col("period"))
        .where(F.col("length") >= F.greatest(F.lit(min_words), min_repeats * F.col("period")))
    )
    runs, _ = materialize(
        spark,
        stretches.groupBy("id", "version", "first", "length").agg(F.min("period").alias("period"))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("first").alias("start"), "length", "period"))).alias("runs")),
        "periodic-runs",
    )
    some = broadcast_if_small(runs.withColumnsRenamed({"id": "i", "version": "v"}), RUNS_BYTES)
    collapse = F.pandas_udf(lambda ts, rs: pd.Series([without_repeats(t, r) for t, r in zip(ts, rs, strict=True)]), "string")
    return (
        texts.join(some, F.col("id").eqNullSafe(F.col("i")) & (F.col("version") == F.col("v")), "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("runs", F.expr("cast(array() as array<struct<start:bigint,length:bigint,period:bigint>>)")).alias("runs"),
            collapse("text", "runs").alias("collapsed"),
        )
    )
