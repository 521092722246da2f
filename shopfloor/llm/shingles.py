"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join keeps a token-group matrix: similar documents form groups,
the matrix tells which groups hold a token, and the union of a group's tokens
bounds the overlap that a query can have with any member. Only groups that pass
the bound are opened.

A linked pair shares at least one of the first few tokens of each set, in any
order that is the same for all sets, so only those tokens are joined, rarest
first. The bound comes from columns of hashed bits, one for each document or group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.components import connected_components
from shopfloor.operators.joins import broadcast_if_small
from shopfloor.operators.layout import materialize, release

# Texts are hashed together in parts of about this many bytes.
PART_BYTES = 1 << 18
SKETCH_BITS = 22
# Tokens that only bring documents together keep so many bits; the sets compared afterwards keep all.
SHARED_TOKEN_BITS = 40
ID_LIST_BYTES = 16 * 1024 * 1024
# A group of documents holds about so many rows and hashes at most.
GROUP_ROWS = 64
GROUP_TOKENS = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Random values of the bytes and powers of an odd base, modulo 2 ** 64."""

    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    base = 0x9E3779B97F4A7C15
    ups = downs = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.ups) < n:
            size = max(n, 2 * PART_BYTES)
            inverse = pow(cls.base, -1, 1 << 64)
            for name, base in (("ups", cls.base), ("downs", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.ups, cls.downs


_Powers.values[WHITE] = 0
_Powers.values[65:91] = _Powers.values[97:123]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each followed by a line break, and where each text begins and the last ends."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    return np.frombuffer(b"\n".join([*data, b""]), np.uint8), np.cumsum([0, *(len(d) + 1 for d in data)])


def word_hashes(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word in joined texts, A to Z in lower case, and the bounds of the texts in words."""
    white = WHITE[flat]
    starts = np.flatnonzero(~white & np.append(True, white[:-1]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), int)
    ups, downs = _Powers.upto(len(flat))
    h = np.add.reduceat(_Powers.values[flat] * ups[: len(flat)], starts) * downs[starts]
    return mixed(h), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are runs without ASCII white space. A text with fewer words than a
    shingle has its whole sequence as the only one; a text without words has
    none.
    """
    h, bounds = word_hashes(*joined_bytes(texts))
    rolled = np.zeros(len(h), np.uint64)
    for i in range(words):
        shifted = h[i:] * np.uint64(2 * i + 3)
        rolled[: len(shifted)] = mixed(rolled[: len(shifted)] + shifted)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            out.append(np.array([xxhash.xxh3_64_intdigest(h[a:b].tobytes())], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def in_parts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Consecutive rows with about PART_BYTES of text each."""
    if len(rows):
        part = rows["text"].str.len().fillna(0).cumsum() // PART_BYTES
        yield from (p for _, p in rows.groupby(part.to_numpy(), sort=False))


def least_overlap(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Tokens that a set of n shares with any set it links with, at least."""
    return -(-percent * n // 100)


def token_frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How often the tokens of each hash bucket occur in all texts, on a scale of 16 steps per doubling.

    Every task adds up its own sketch of fixed size; the sketches are summed
    in slices. The result only orders tokens, so collisions do no harm.
    """
    size, slices = 1 << SKETCH_BITS, 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, np.int32)
        for rows in batches:
            for part in in_parts(rows):
                tokens = np.concatenate(shingle_sets(part["text"].tolist(), words))
                np.add.at(held, (tokens & np.uint64(size - 1)).astype(np.int64), 1)
        if held.any():
            kind = next(k for k in (np.uint8, np.uint16, np.uint32) if held.max() <= np.iinfo(k).max)
            parts = held.astype(kind).reshape(slices, -1)
            yield pd.DataFrame({"slice": range(slices), "width": kind(0).itemsize, "counts": [zlib.compress(p, 1) for p in parts]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(size // slices, np.int64)
        for width, counts in zip(rows["width"], rows["counts"], strict=True):
            total += np.frombuffer(zlib.decompress(counts), f"u{width}")
        steps = np.minimum(16 * np.log2(total + 1), 65535).astype(np.uint16)
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "steps": [steps.tobytes()]})

    sketches = docs.select("text").mapInPandas(count, "slice int, width int, counts binary")
    sums = sketches.groupBy("slice").applyInPandas(add, "slice int, steps binary").toPandas().sort_values("slice")
    return np.frombuffer(b"".join(sums["steps"]), np.uint16) if len(sums) else np.zeros(size, np.uint16)


def column_bits(tokens: np.ndarray) -> bytes:
    """A document's column of the token-group matrix: one bit per hashed token, about a quarter of them set."""
    size = max(64, 1 << (4 * len(tokens) - 1).bit_length()) if len(tokens) else 64
    bits = np.zeros(size, bool)
    bits[(tokens & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """A column over fewer buckets."""
    return np.bitwise_or.reduce(bits.reshape(-1, size)) if len(bits) > size else bits


def most_overlap(a: bytes, n: int, b: bytes) -> int:
    """Upper bound on how many of a set's n tokens are in another set or union, from their columns.

    A bit that only the first column has stands for a token that the other lacks.
    """
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    size = min(len(x), len(y))
    return n - int(np.bitwise_count(folded(x, size) & ~folded(y, size)).sum())


def jaccard(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the similarity of two sorted sets reaches ``percent`` hundredths."""
    if min(len(a), len(b)) < least_overlap(max(len(a), len(b)), percent):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def similar_sets(query: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of some sets have a similarity of ``percent`` hundredths or more with a sorted one; none is empty."""
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    places = np.minimum(np.searchsorted(query, flat), len(query) - 1)
    shared = np.add.reduceat((query[places] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(query) + sizes - shared)


def similar_documents(
    spark: SparkSession,
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Returns one row per input row: the id column, ``n_shingles`` (long, size
    of the set of distinct ``words``-word shingles) and ``component_id`` (the
    smallest id that links reach, its own included). No link is lost: texts
    with equal sets are joined by a digest, all others by exact comparison.

    NULL, empty and blank texts have no shingles and link with nothing. Rows
    that repeat an id are versions of one document, which links when any of
    them does. Rows without an id get no component. Other columns are ignored.

    Each document is compared with the smallest id of each of its tokens
    first; this gathers similar documents into groups without pairing the
    members. Documents that still share a token with another group are then
    held against the groups of the matrix.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_kind = texts.schema["id"].dataType.simpleString()
    often = token_frequencies(texts, words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        low = np.uint64((1 << SKETCH_BITS) - 1)
        for rows in batches:
            for part in in_parts(rows):
                out = []
                for tokens in shingle_sets(part["text"].tolist(), words):
                    n = len(tokens)
                    rarest = np.argsort(often[(tokens & low).astype(np.int64)], kind="stable")
                    first = tokens[rarest[: n - least_overlap(n, percent) + 1]]
                    digest = xxhash.xxh3_128_digest(tokens.tobytes()) if n else None
                    smallest = int(tokens.view(np.int64)[0]) if n else 0
                    first = (first >> np.uint64(64 - SHARED_TOKEN_BITS)).astype(np.int64)
                    out.append((n, digest, first, smallest, column_bits(tokens)))
                yield pd.DataFrame(out, columns=["n", "digest", "first", "smallest_hash", "bits"]).assign(id=part["id"].to_numpy())

    table, table_path = materialize(
        spark,
        texts.mapInPandas(index, f"n long, digest binary, first array<bigint>, smallest_hash long, bits binary, id {id_kind}"),
        "shingles",
    )
    # Equal sets: the smallest id stands for all of them.
    known = table.where("digest is not null and id is not null")
    leaders = known.groupBy("digest").agg(F.min("id").alias("other"), F.count("*").alias("copies"))
    copies, _ = materialize(
        spark,
        known.select("id", "digest").join(leaders.where("copies > 1"), "digest").where("id != other").select("id", "digest", "other"),
        "copies",
    )
    sets = known.join(broadcast_if_small(copies.select("id", "digest"), ID_LIST_BYTES), ["id", "digest"], "left_anti")
    # A window over each token's documents sends the tokens through one shuffle; joining them to their counts takes two.
    same = Window.partitionBy("token")
    tokens = sets.select(F.explode("first").alias("token"), "id")
    tokens = tokens.withColumns({"hub": F.min("id").over(same), "held": F.count("*").over(same)}).where("held > 1")
    rows, rows_path = materialize(spark, tokens.select("token", "id", "hub"), "shared-tokens")
    columns, columns_path = materialize(spark, sets.select("id", "n", "smallest_hash", "bits"), "columns")
    sizes, _ = materialize(spark, table.select("id", "n"), "shingle-counts")
    release(spark, table_path)

    pairs = rows.where("id != hub").select("id", F.col("hub").alias("other")).distinct()
    near = _linked(spark, pairs, columns, texts, words, percent)
    stars = connected_components(spark, near)
    found = _group_links(spark, rows, stars, columns, texts, words, percent)
    release(spark, rows_path)
    release(spark, columns_path)
    linked = connected_components(spark, near.union(found).union(copies.select("id", "other")))
    return sizes.join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _linked(spark: SparkSession, pairs: DataFrame, columns: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (id, other) whose sets are similar enough.

    The sizes of the sets rule out most pairs, then the columns of the matrix;
    the sets of the remaining ones are built from their texts and compared exactly.
    """

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, m: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        least = least_overlap(np.maximum(m, n), percent)
        return pd.Series([
            most_overlap(x, i, y) >= o and most_overlap(y, j, x) >= o for x, i, y, j, o in zip(a, m, b, n, least, strict=True)
        ])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([
            jaccard(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(a, b, strict=True)
        ])

    close = F.least("n", "m") * 100 >= percent * F.greatest("n", "m")
    sizes = columns.select("id", "n")
    sized, sized_path = materialize(
        spark,
        pairs.join(sizes, "id").join(sizes.select(F.col("id").alias("other"), F.col("n").alias("m")), "other").where(close),
        "close-pairs",
    )
    first = _only(columns, sized.select("id")).select("id", "bits")
    second = _only(columns, sized.select("other")).select(F.col("id").alias("other"), F.col("bits").alias("b"))
    left, left_path = materialize(
        spark,
        sized.join(first, "id").join(second, "other").where(possible("bits", "n", "b", "m")).select("id", "other"),
        "possible-pairs",
    )
    ids = left.select("id").union(left.select("other"))
    held, held_path = materialize(spark, _token_sets(texts, ids, words), "token-sets")
    second = held.select(F.col("id").alias("other"), F.col("tokens").alias("b"))
    near = left.join(held, "id").join(second, "other").where(similar("tokens", "b")).select("id", "other")
    near, _ = materialize(spark, near, "near-pairs")
    for path in (sized_path, left_path, held_path):
        release(spark, path)
    return near


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the given ids, picked before wide columns are shuffled."""
    return rows.join(broadcast_if_small(ids.toDF("id").distinct(), ID_LIST_BYTES), "id", "left_semi")


def _token_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``id`` and ``tokens`` (sorted 64-bit hashes) of the texts with the given ids."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part in in_parts(rows):
                sets = shingle_sets(part["text"].tolist(), words)
                yield pd.DataFrame({"id": part["id"].to_numpy(), "tokens": [s.tobytes() for s in sets]})

    return _only(texts, ids).mapInPandas(build, f"id {texts.schema['id'].dataType.simpleString()}, tokens binary")


def _group_links(
    spark: SparkSession, rows: DataFrame, stars: DataFrame, columns: DataFrame, texts: DataFrame, words: int, percent: int
) -> DataFrame:
    """Links (id, other) between documents of different components, one for each component in a group at least.

    A component is a group; documents that link with nothing so far are grouped
    by the smallest hash in their sets, which similar sets mostly share. Large
    groups are split, so that their unions of tokens stay small. Groups are
    opened only where the bound allows.
    """
    kind = rows.schema["id"].dataType.simpleString()
    placed = rows.join(stars, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed_tokens = (
        placed.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo < hi").select("token")
    )
    spread, spread_path = materialize(spark, placed.join(mixed_tokens, "token").select("token", "id", "component"), "mixed-tokens")

    linked = stars.select("component", F.lit(True).alias("linked")).distinct()
    members = (
        spread.select("id", "component").distinct().join(columns.select("id", "n", "smallest_hash"), "id")
        .join(linked, "component", "left").withColumn("linked", F.col("linked").isNotNull())
    )
    alike = members.where("not linked").groupBy("smallest_hash").agg(F.min("id").alias("leader"))
    members = members.join(alike, "smallest_hash", "left").withColumn("g", F.expr("if(linked, component, leader)"))
    parts = members.groupBy("g").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_ROWS, F.sum("n") / GROUP_TOKENS)).alias("parts")
    )
    members, members_path = materialize(
        spark,
        members.join(parts, "g")
        .select("g", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("p"), "id", "component", "linked", "n"),
        "group-members",
    )
    groups = members.groupBy("g", "p").agg(
        F.min("n").alias("smallest"), F.max("n").alias("largest"), F.count("*").alias("held")
    )

    # A pair of groups meets once: the one with the larger key asks. Unlinked documents ask their own group too.
    tokens = spread.select("token", "id").join(members, "id")
    matrix = tokens.select("token", "g", "p").distinct().join(groups, ["g", "p"])
    matrix = matrix.withColumnsRenamed({"g": "to", "p": "q"})
    near_size = (F.col("n") * 100 >= percent * F.col("smallest")) & (F.col("largest") * 100 >= percent * F.col("n"))
    asks, asks_path = materialize(
        spark,
        tokens.join(matrix, "token").where(near_size)
        .where("g > to or (g = to and not linked and (p > q or (p = q and held > 1)))")
        .select("id", "n", "component", F.col("to").alias("g"), F.col("q").alias("p"), "smallest", "held").distinct(),
        "asked-groups",
    )

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        found = [np.frombuffer(b, np.uint64) for b in group["bits"]]
        size = min(map(len, found))
        union = np.bitwise_or.reduce([folded(b, size) for b in found])
        return pd.DataFrame({"g": group["g"].iloc[:1], "p": group["p"].iloc[:1], "union": [union.tobytes()]})

    @F.pandas_udf("boolean")
    def opens(bits: pd.Series, n: pd.Series, union: pd.Series, smallest: pd.Series) -> pd.Series:
        least = least_overlap(np.maximum(n, smallest), percent)
        return pd.Series([most_overlap(b, m, u) >= o for b, m, u, o in zip(bits, n, union, least, strict=True)])

    asked = members.select("g", "p", "id").join(asks.select("g", "p", "held").distinct(), ["g", "p"])
    wanted, wanted_path = materialize(spark, asked, "asked-members")
    bits = wanted.join(_only(columns, wanted.select("id")).select("id", "bits"), "id")
    unions = bits.where("held > 1").groupBy("g", "p").applyInPandas(unite, f"g {kind}, p int, union binary")
    # Written first, so that no task needs two Python workers at once.
    unions, unions_path = materialize(spark, unions.union(bits.where("held = 1").select("g", "p", "bits")), "group-unions")
    asking_bits = _only(columns, asks.select("id")).select("id", "bits")
    opened, opened_path = materialize(
        spark,
        asks.join(asking_bits, "id").join(unions, ["g", "p"])
        .where(opens("bits", "n", "union", "smallest")).select("id", "component", "g", "p"),
        "opened-groups",
    )
    # Many documents may open one group; they are dealt out with a copy of it.
    busy = opened.groupBy("g", "p").agg(F.ceil(F.count("*") / 256).cast("int").alias("salts"))
    key = ["g", "p", "salt"]
    asking = opened.join(busy, ["g", "p"]).withColumn("salt", F.pmod(F.xxhash64("id"), F.col("salts")).cast("int"))
    asking = asking.select(*key, "id", "component", F.lit(True).alias("asks"))
    answering = members.join(busy, ["g", "p"]).withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1)))
    answering = answering.select(*key, "id", "component", F.lit(False).alias("asks"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        """The documents of an opened group that the columns leave a possible link with one that asks, and those that ask."""
        queries, own = (group[group["asks"] == asks] for asks in (True, False))
        left = np.zeros(len(own), bool)
        asked = []
        sizes, components = own["n"].to_numpy(), own["component"].to_numpy()
        for component, n, bits in zip(queries["component"], queries["n"], queries["bits"], strict=True):
            least = least_overlap(np.maximum(sizes, n), percent)
            close = np.flatnonzero((np.minimum(sizes, n) >= least) & (components != component))
            near = [
                i for i in close
                if most_overlap(bits, n, own["bits"].iat[i]) >= least[i] and most_overlap(own["bits"].iat[i], sizes[i], bits) >= least[i]
            ]
            left[near] = True
            asked.append(len(near) > 0)
        return pd.concat([queries[np.array(asked, bool)], own[left]])[[*key, "id", "component", "asks"]]

    # Columns are much smaller than sets, which only documents with a possible link need.
    wide = asking.union(answering)
    wide = wide.join(_only(columns, wide.select("id")).select("id", "n", "bits"), "id")
    met, met_path = materialize(
        spark, wide.groupBy(*key).applyInPandas(meet, f"g {kind}, p int, salt int, id {kind}, component {kind}, asks boolean"), "possible-links"
    )
    held, held_path = materialize(spark, _token_sets(texts, met.select("id"), words), "token-sets")
    asking = met.where("asks").join(held, "id").select(*key, "id", "component", "tokens")
    answering = met.where("not asks").join(held, "id")
    # Both sides come from one table, so one gets columns of its own.
    answering = answering.toDF(*answering.columns).select(*key, F.col("id").alias("other"), F.col("component").alias("its"), F.col("tokens").alias("own"))

    def compare(queries: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(group):
            sets = [np.frombuffer(t, np.uint64) for t in group["own"]]
            for i, component, t in zip(queries["id"], queries["component"], queries["tokens"], strict=True):
                near = similar_sets(np.frombuffer(t, np.uint64), sets, percent) & (group["its"] != component)
                found += [(i, other) for other in group[near].drop_duplicates("its")["other"]]
        return pd.DataFrame(found, columns=["id", "other"])

    found = asking.groupBy(*key).cogroup(answering.groupBy(*key)).applyInPandas(compare, f"id {kind}, other {kind}")
    found, _ = materialize(spark, found, "group-links")
    for path in (spread_path, members_path, asks_path, wanted_path, unions_path, opened_path, met_path, held_path):
        release(spark, path)
    return found
