"""Table layout: compaction, multi-column clustering and shared intermediates.

* ``compact_files`` rewrites a folder of many small files as a few large
  Parquet files, sizing the file count from the input bytes.
* ``zorder_cluster`` writes a table whose files hold consecutive ranges of
  a Z-order key over several columns, so per-file min/max statistics of
  each column are narrow and filtered reads skip most files.
* ``materialize`` writes a shared intermediate once as Parquet under the
  checkpoint directory, which cuts its lineage and survives lost executors;
  ``release`` deletes it when the jobs that read it are done.
  ``shared_cache`` is the in-memory alternative: persisted once, spilled to
  disk when memory runs short, recomputed from lineage if an executor is
  lost, and released on exit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import remove_path, same_location, scratch_path

DEFAULT_TARGET_BYTES = 256 * 1024 * 1024
MIN_TARGET_BYTES = 128 * 1024 * 1024
MAX_TARGET_BYTES = 512 * 1024 * 1024

# Bits of the Z-order key shared among the clustering columns.
ZORDER_KEY_BITS = 62


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files under ``path``, listed by a distributed scan.

    Uses the binary-file source with only path and length selected, so file
    contents are never read. Hidden and marker files (``_*``, ``.*``) are
    skipped, as Spark's readers skip them.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length")
        .where(~F.regexp_extract("path", r"([^/]+)$", 1).rlike(r"^[_.]"))
    )
    total = files.agg(F.sum("length").alias("bytes")).first()["bytes"]
    return int(total or 0)


def compaction_file_count(total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Files needed to hold ``total_bytes`` at ``target_bytes`` each, at least one."""
    return max(1, math.ceil(total_bytes / target_bytes))


def compact_files(
    spark: SparkSession,
    table: DataFrame,
    src: str,
    dst: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> int:
    """Rewrite the rows of ``table`` (read from ``src``) into ``dst`` as Parquet.

    The file count is the input's bytes over ``target_bytes``, rounded up.
    Spark already packs small files into read splits of similar size; when
    there are at least as many splits as output files, neighbouring splits
    are merged without a shuffle (``coalesce``), otherwise rows are spread
    round-robin. Either way no file is empty. Writing over the source itself
    is refused, since a plain folder has no atomic replace. Returns the
    number of files written.
    """
    if not MIN_TARGET_BYTES <= target_bytes <= MAX_TARGET_BYTES:
        raise ValueError("target_bytes must lie between 128 MB and 512 MB")
    if same_location(src, dst):
        raise ValueError("compaction destination must differ from its source")
    files = compaction_file_count(folder_bytes(spark, src), target_bytes)
    splits = table.rdd.getNumPartitions()
    packed = table.coalesce(files) if splits >= files else table.repartition(files)
    packed.write.mode("overwrite").parquet(dst)
    return files


def _scaled(col: Column, lo: float, hi: float, bits: int) -> Column:
    """A column's value mapped linearly onto ``[0, 2**bits - 1]``; NULL stays NULL."""
    top = (1 << bits) - 1
    if hi <= lo:
        return F.when(col.isNotNull(), F.lit(0).cast("long"))
    frac = (col.cast("double") - F.lit(lo)) / F.lit(hi - lo)
    # least and greatest skip NULL, so it is kept apart.
    return F.when(col.isNotNull(), F.least(F.greatest(F.floor(frac * F.lit(top)), F.lit(0)), F.lit(top)).cast("long"))


def zorder_key(cols: Sequence[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each column, most significant first.

    Bit ``b`` of column ``i`` (of ``k``) lands at position ``b * k + (k - 1 - i)``.
    A NULL in any column gives a NULL key.
    """
    k = len(cols)
    key = F.lit(0).cast("long")
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c, b).bitwiseAND(F.lit(1))
            key = key.bitwiseOR(F.shiftleft(bit, b * k + (k - 1 - i)))
    return key


def with_zorder_key(df: DataFrame, columns: Sequence[str], name: str = "_zkey") -> DataFrame:
    """Add a Z-order key over ``columns``, each scaled to the same bit width.

    Column ranges come from one min/max aggregation.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("name at least one clustering column")
    bits = ZORDER_KEY_BITS // len(cols)
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    bounds = df.agg(*aggs).first()
    scaled = []
    for c in cols:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None:
            scaled.append(F.lit(None).cast("long"))
        else:
            scaled.append(_scaled(F.col(c), float(lo), float(hi), bits))
    return df.withColumn(name, zorder_key(scaled, bits))


def zorder_cluster(df: DataFrame, path: str, columns: Sequence[str] = ("customer_id", "product_id"), files: int = 50) -> None:
    """Write ``df`` as ``files`` Parquet files holding consecutive Z-order key ranges.

    Range partitioning samples the key to cut ``files`` even ranges; rows
    sort by the key inside each file, NULL keys first. A hash of the row
    breaks ties, so many rows with one key, or without any, fill several files.
    """
    keyed = with_zorder_key(df, columns)
    (
        keyed.repartitionByRange(files, F.col("_zkey").asc_nulls_first(), F.xxhash64(*[f"`{c}`" for c in df.columns]))
        .sortWithinPartitions(F.col("_zkey").asc_nulls_first())
        .drop("_zkey")
        .write.mode("overwrite")
        .parquet(path)
    )


def materialize(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under the checkpoint directory and read it back.

    Later jobs read the written table instead of recomputing its lineage,
    and a lost executor loses no cached blocks. Returns the table and its
    folder, for ``release``.
    """
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def release(spark: SparkSession, path: str) -> None:
    """Delete an intermediate written by ``materialize`` in this run."""
    remove_path(spark, path)


@contextmanager
def shared_cache(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` (memory, then disk), compute it once, and release it on exit."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    try:
        yield cached
    finally:
        cached.unpersist()
