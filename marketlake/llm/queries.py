"""Jobs over the landed ``documents`` table: one function of (spark, tables_dir) per result.

Each reads whole tables and whole texts. The functions are thin: the operators of this package do the
work, and here their results are reduced to ids, counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    importance,
    language_id,
    license_scan,
    lm_scoring,
    near_dedup,
    nearest,
    quality,
    token_counts,
)

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
ACCEPTED_QUALITY = 0.7


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def sha256(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicate texts of every document, and which document stands for it."""
    return near_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return license_scan.licenses(table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    with open(tokenizer_file(BYTE_RANKS), "rb") as file:
        ranks = file.read()
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("t")).select(
        "doc_id",
        F.size("t.ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join(F.col("t.ids").cast("array<string>"), " ")).alias("ids_sha256"),
        sha256(F.col("t.decoded")).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.contained_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likeness of every document to the texts labelled good, by cross-entropy difference."""
    wanted = table(spark, tables_dir, "labels").filter("quality = 1")
    return lm_scoring.cross_entropy(table(spark, tables_dir, "documents"), wanted)


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram tokenizer."""
    vocabulary = token_counts.ranked(token_counts.read_vocabulary(tokenizer_file(PIECES)))
    return table(spark, tables_dir, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), vocabulary).alias("n_tokens")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.learn(docs.filter(~held_out(3, 1)))
    return docs.select("doc_id", held_out(3, 1).alias("held_out"), language_id.identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").filter(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    labelled = docs.select("doc_id", "text").join(labels, "doc_id").withColumnRenamed("doc_id", "key")
    model = quality.learn(docs, labelled)
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the first one with an equal text."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts; every document with its weight."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
