"""A training corpus from raw documents, in five stages.

Each stage takes a session, the documents that the one before it kept, and the
folder of the corpus tables. Its result is written before the next stage starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import jobs, lines, mixing, quality, shingles, tokens
from shopfloor.operators.joins import broadcast_if_small
from shopfloor.operators.layout import materialize

MIN_QUALITY = 0.3
ID_LIST_BYTES = 16 * 1024 * 1024


def row_key() -> Column:
    """A number for each document by its id and text, as ids may repeat or be missing."""
    return F.xxhash64("doc_id", "text")


def without(spark: SparkSession, docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not in a one-column table."""
    listed, _ = materialize(spark, keys.toDF("_dropped").distinct(), "dropped-documents")
    return docs.join(broadcast_if_small(listed, ID_LIST_BYTES), row_key() == F.col("_dropped"), "left_anti")


def one_of_equal_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every distinct row once; only rows that do repeat are shuffled."""
    row = F.xxhash64(*docs.columns)
    repeats = docs.groupBy(row.alias("_repeated")).count().where("count > 1").select("_repeated")
    repeats, _ = materialize(spark, repeats, "repeated-rows")
    listed = broadcast_if_small(repeats, ID_LIST_BYTES)
    again = docs.join(listed, row == F.col("_repeated"), "left_semi").distinct()
    return docs.join(listed, row == F.col("_repeated"), "left_anti").union(again)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows that were loaded twice, and the documents that the quality classifier rejects."""
    docs = one_of_equal_rows(spark, docs)
    labels = jobs.read(spark, tables_dir, "labels").select("doc_id", "quality")
    known = docs.select("doc_id", row_key().alias("key")).join(labels, "doc_id").select(F.col("key").alias("doc_id"), "quality")
    scores = quality.score_quality(spark, docs.select(row_key().alias("doc_id"), "text"), known)
    return without(spark, docs, scores.where(F.col("score") < MIN_QUALITY).select("doc_id"))


def new_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete lines that an earlier document holds; documents with nothing else go."""
    left = lines.drop_repeated_lines(spark, docs)
    left = left.where((F.col("n_lines_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles."""
    rows = docs.select(row_key().alias("key"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("own"), "text")
    groups = shingles.similar_documents(spark, rows, id_col="key", words=5, percent=80)
    members, _ = materialize(spark, groups.select("key", "component_id").join(rows.select("key", "own"), "key"), "similar-groups")
    first = members.groupBy("component_id").agg(F.min(F.struct("own", "key")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return without(spark, docs, members.join(first, "component_id").where("key != kept.key").select("key"))


def mixed_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that each language has its share of tokens; none is lost."""
    labels = jobs.read(spark, tables_dir, "labels").select("doc_id")
    labelled = docs.join(labels, "doc_id", "left_semi").select(row_key().alias("doc_id"), F.col("lang").alias("domain"))
    rates = mixing.mixing_rates(
        spark, docs.select(row_key().alias("doc_id"), "text"), labelled, jobs.LANGUAGE_WEIGHTS, keep_all=True
    )
    more, _ = materialize(
        spark, rates.where("copies > 1").groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("_times")), "repeats"
    )
    repeated = docs.join(broadcast_if_small(more, ID_LIST_BYTES), row_key() == F.col("_key"), "left")
    times = F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)))
    return repeated.withColumn("_copy", F.explode(times)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, ready for training."""
    return tokens.encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_file()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_documents),
    ("line_dedup", new_lines),
    ("similar_documents", distinct_documents),
    ("mixing", mixed_languages),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(spark, stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
