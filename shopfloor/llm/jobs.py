"""Corpus jobs: each takes a session and the folder of the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import licences, lines, mixing, periods, pii, quality, scoring, search, sharding, shingles, tokens, vectors, whitening
from shopfloor.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"


# Rows that a Python worker gets at once; texts are long, and a batch is held several times over.
ARROW_ROWS = 1000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder; from then on the session hands rows to Python in small batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ARROW_ROWS:
        spark.conf.set(setting, ARROW_ROWS)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: cosine of 0.98 or more within a label."""
    return vectors.near_vector_links(spark, read(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    rows = read(spark, tables_dir, "embeddings")
    return search.top_k_vectors(spark, rows, rows.where("vec_id % 50 = 0"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return tokens.token_digests(read(spark, tables_dir, "documents"), tokenizer_file())


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one holds, and how many went."""
    return lines.drop_repeated_lines(spark, read(spark, tables_dir, "documents"))


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return shingles.similar_documents(spark, read(spark, tables_dir, "documents"), words=4, percent=85)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, the spans, and a digest of the basic kinds."""
    base = ("email", "ip", "card", "phone")
    found = pii.personal_data(read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def written(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    basic = f"filter(spans, s -> s.kind in {base})"
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(F.expr(written(basic)), 256).alias("base_sha256"),
        F.expr(written("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(spark, read(spark, tables_dir, "documents"), scratch_path(spark, "slot-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return licences.licence_notices(spark, read(spark, tables_dir, "documents"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: every fifth, by checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    labels = read(spark, tables_dir, "labels").where(~held_out())
    scores = quality.score_quality(spark, read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


# Wanted shares of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates of all documents under which each language has its wanted share of tokens, learned from the labelled ones."""
    docs = read(spark, tables_dir, "documents")
    labelled = docs.join(read(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    return mixing.mixing_rates(spark, docs, labelled.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def run_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The periodic runs of documents: how many, the one with most periods, and digests of all runs and of the text without repeats."""
    found = periods.periodic_runs(spark, docs).withColumn(
        # Of runs with equally many periods the first one counts, then the one with the shorter period.
        "best",
        F.expr("""reduce(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), (b, r) ->
            case when b is null or r.length * b.period > b.length * r.period then r
                 when r.length * b.period = b.length * r.period and (r.start, r.period) < (b.start, b.period) then r
                 else b end)"""),
    )
    by_start = "array_sort(transform(runs, r -> struct(r.start, r.period, r.length)))"
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.expr(f"array_join(transform({by_start}, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """All embeddings on their four strongest components, one row for each, with figures of the fit."""
    rows, model = whitening.whiten(spark, read(spark, tables_dir, "embeddings"), components=components)
    n, sums = (model.n, model.sums) if model else (0, [])
    shares = (model.variances / model.total_variance).tolist() if model else []
    # Exact as long as it fits 64 bits, else NULL.
    off = F.aggregate(
        F.zip_with("x", F.lit(sums).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n).cast("long"), x), s)),
        F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)),
    )
    return rows.withColumn("deviation", off).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(shares).cast("array<double>"), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents under a model of six sevenths of them."""
    other = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = scoring.score_texts(spark, read(spark, tables_dir, "documents"), ~other)
    return scores.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
