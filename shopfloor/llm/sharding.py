"""Balanced shards by way of a fixed number of virtual slots.

A record's hash picks its slot for good. A stored map sends slots to shards;
rebalancing edits the map, so only the records of the moved slots move.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.session import path_exists

SLOTS = 4096
ROW_BYTES = 16
MAP_SCHEMA = "version int, slot int, shard int, first long"


def record_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus the fixed bytes of a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _best_exchange(high: list[tuple[int, int]], low: list[tuple[int, int]], gap: int) -> tuple[int, int, int | None] | None:
    """Slots (size, slot) to send down and back that shrink the gap most; None when nothing does."""
    best, least = None, gap
    sizes = [s for s, _ in low]
    for size, slot in high:
        at = bisect_left(sizes, size - gap // 2)
        for back, other in [(0, None), *low[max(at - 1, 0) : at + 1]]:
            if (left := abs(gap - 2 * (size - back))) < least:
                best, least = (slot, size - back, other), left
    return best


def rebalanced(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None, slack: float = 1e-4) -> dict[int, int]:
    """A slot-to-shard map with nearly equal bytes in each shard.

    Starts from ``current`` (slots without a valid shard are dealt round) and
    moves or exchanges slots between the fullest and the emptiest shard until
    they differ by ``slack`` of the mean, or no exchange helps.
    """
    current = current or {}
    home = {s: c if (c := current.get(s, -1)) in range(shards) else s % shards for s in sorted(sizes)}
    held = [sorted((sizes[s], s) for s in home if home[s] == k) for k in range(shards)]
    loads = [sum(size for size, _ in slots) for slots in held]
    while True:
        hi, lo = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[hi] - loads[lo]
        change = _best_exchange(held[hi], held[lo], gap) if gap > slack * sum(loads) / shards else None
        if change is None:
            return home
        slot, moved, other = change
        home[slot] = lo
        if other is not None:
            home[other] = hi
        both = sorted(held[hi] + held[lo])
        held[hi], held[lo] = ([x for x in both if home[x[1]] == k] for k in (hi, lo))
        loads[hi] -= moved
        loads[lo] += moved


def assign_shards(
    spark: SparkSession,
    docs: DataFrame,
    map_path: str,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    slots: int = SLOTS,
) -> DataFrame:
    """Put every row into a shard so that all shards hold nearly equal bytes.

    Returns one row per input row: the id column, ``size`` (see
    ``record_size``), ``text_crc32``, ``shard``, ``place`` (position in the
    shard, gapless from 0), ``virtual_slot`` and ``map_version``.

    The slot-to-shard map is kept as a table at ``map_path``. A first call
    writes version 1; each later call edits the newest version for the given
    data and adds the next one, so slots stay where they are unless the
    balance needs them elsewhere.

    A row's id and text checksum decide its slot, so copies of a text spread
    out. NULL texts count as empty; rows without an id are placed by text;
    rows equal in both share a slot. Only one row per slot reaches the driver.
    """
    checksum = F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    rows = docs.select(F.col(id_col).alias("id"), record_size(F.col(text_col)).alias("size"), checksum.alias("crc"))
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("id", "crc"), F.lit(slots)).cast("int"))
    loads = {r["slot"]: r for r in rows.groupBy("slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    version, current = latest_map(spark, map_path)
    home = rebalanced({s: r["size"] for s, r in loads.items()}, shards, current)
    filled, entries = [0] * shards, []
    for slot, shard in home.items():
        entries.append((version + 1, slot, shard, filled[shard]))
        filled[shard] += loads[slot]["n"]
    spark.createDataFrame(entries, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(map_path)
    placed = spark.read.schema(MAP_SCHEMA).parquet(map_path).where(F.col("version") == version + 1)
    order = Window.partitionBy("slot").orderBy("id", "crc")
    # One entry per slot: small whatever the data.
    return (
        rows.withColumn("nth", F.row_number().over(order)).join(F.broadcast(placed), "slot")
        .select(
            F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
            (F.col("first") + F.col("nth") - 1).alias("place"),
            F.col("slot").alias("virtual_slot"), F.col("version").alias("map_version"),
        )
    )


def latest_map(spark: SparkSession, map_path: str) -> tuple[int, dict[int, int]]:
    """The newest version of a stored map and its shards by slot; (0, {}) before the first."""
    if not path_exists(spark, map_path):
        return 0, {}
    table = spark.read.schema(MAP_SCHEMA).parquet(map_path)
    version = table.agg(F.max("version")).first()[0] or 0
    return version, {r["slot"]: r["shard"] for r in table.where(F.col("version") == version).collect()}
