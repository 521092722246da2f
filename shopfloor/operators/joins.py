"""Join strategies for a large fact and its dimensions.

All joins here are inner equi-joins on same-named key columns: the key
appears once, first; NULL and unmatched keys drop; a key repeated on the
dimension side repeats the fact row once per match.

* ``broadcast_join`` ships the dimension to every task, so the fact is not
  shuffled. It is used only after ``payload_bytes`` has proven the
  dimension small; otherwise ``join_dimension`` falls back to a shuffle join
  whose skewed partitions adaptive execution splits at run time.
* ``shuffle_join`` forces a sort-merge join, for dimensions too large to
  broadcast.
* ``salted_join`` spreads each fact key over ``buckets`` tasks and copies
  the dimension once per bucket, for clusters without run-time skew
  splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.arrays import replicate_rows
from shopfloor.functions.hashing import row_salt

# Largest dimension payload that is broadcast; beyond it the join shuffles.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Bytes counted per value of a fixed-width column and per row.
_FIXED_WIDTH = 8
_ROW_OVERHEAD = 16

_SALT = "_salt"


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _payload_column(df: DataFrame) -> Column:
    parts: list[Column] = [F.count(F.lit(1)) * F.lit(_ROW_OVERHEAD)]
    for field in df.schema.fields:
        col, dtype = F.col(field.name), field.dataType
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.sum(F.octet_length(col).cast("long")), F.lit(0)))
        elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
            parts.append(F.coalesce(F.sum(F.octet_length(F.to_json(col)).cast("long")), F.lit(0)))
        else:
            width = 2 * _FIXED_WIDTH if isinstance(dtype, T.DecimalType) and dtype.precision > 18 else _FIXED_WIDTH
            parts.append(F.count(F.lit(1)) * F.lit(width))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("long").alias("bytes")


def payload_bytes(df: DataFrame) -> int:
    """A DataFrame's in-memory payload in bytes, measured in one pass.

    Counts a per-row overhead, a fixed width per numeric or date value (16
    bytes for wide decimals) and the UTF-8 bytes of every text value. Runs
    one aggregation, cheap for a pruned dimension.
    """
    return payload_bytes_of([df])[0]


def payload_bytes_of(dfs: Sequence[DataFrame]) -> list[int]:
    """``payload_bytes`` of several DataFrames, measured in one Spark job."""
    if not dfs:
        return []
    measured = [df.agg(F.lit(i).alias("i"), _payload_column(df)) for i, df in enumerate(dfs)]
    combined = measured[0]
    for m in measured[1:]:
        combined = combined.unionByName(m)
    sizes = {r["i"]: int(r["bytes"] or 0) for r in combined.collect()}
    return [sizes[i] for i in range(len(dfs))]


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` is proven to hold at most ``max_bytes``.

    One aggregation over the pruned side measures it; for a dimension that
    reads the few pruned columns once more, small next to the fact.
    """
    return payload_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven under ``max_bytes``."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join with the strategy left to the optimizer."""
    return left.join(right, on=_keys(on), how="inner")


def broadcast_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Hash join that ships ``dim`` whole to every task; the fact is not shuffled.

    The caller vouches for the size of ``dim``; ``join_dimension`` checks it.
    """
    return fact.join(F.broadcast(dim), on=_keys(on), how="inner")


def shuffle_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Sort-merge join: both sides are shuffled on the key."""
    return fact.join(dim.hint("merge"), on=_keys(on), how="inner")


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    strategy: str = "auto",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    buckets: int = 8,
) -> DataFrame:
    """Join a fact to one dimension with the chosen strategy.

    ``auto`` broadcasts a dimension proven smaller than ``max_broadcast_bytes``
    and otherwise shuffles, letting adaptive execution split hot keys.
    """
    if strategy == "auto":
        strategy = "broadcast" if fits_broadcast(dim, max_broadcast_bytes) else "shuffle"
    if strategy == "broadcast":
        return broadcast_join(fact, dim, on)
    if strategy == "shuffle":
        return shuffle_join(fact, dim, on)
    if strategy == "salted":
        return salted_join(fact, dim, on, buckets=buckets)
    if strategy == "engine":
        return inner_join(fact, dim, on)
    raise ValueError(f"unknown join strategy {strategy!r}")


def star_join(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str | Sequence[str]]],
    strategy: str = "auto",
    **kwargs,
) -> DataFrame:
    """Join a fact to several dimensions in the order given."""
    out = fact
    for dim, on in dims:
        out = join_dimension(out, dim, on, strategy=strategy, **kwargs)
    return out


def skew_join_adaptive(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Shuffle join whose oversized partitions adaptive execution splits.

    The split needs ``spark.sql.adaptive.skewJoin.enabled`` (on by default);
    a partition counts as skewed above
    ``spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes``.
    """
    return shuffle_join(fact, dim, on)


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    buckets: int = 8,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Join with each fact key spread over ``buckets`` salts.

    The fact's salt is a hash of its row content (``salt_cols``, default all
    non-key columns), so one key's rows land in up to ``buckets`` tasks and
    a retried task computes the same salts. Each dimension row is copied once
    per salt value. The salt is dropped; the rows equal the plain join.
    """
    keys = _keys(on)
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    cols = list(salt_cols) if salt_cols is not None else [c for c in fact.columns if c not in keys]
    if not cols:
        cols = keys
    salted_fact = fact.withColumn(_SALT, row_salt(cols, buckets))
    salted_dim = replicate_rows(dim, buckets, _SALT)
    joined = salted_fact.join(salted_dim.hint("merge"), on=keys + [_SALT], how="inner")
    return joined.drop(_SALT)
