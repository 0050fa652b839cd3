"""The corpus pipeline: from landed documents to token ids, one operator per stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, tables_dir), and all but the last return the
columns of ``documents``, so a stage can be left out, repeated or run on its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup, queries
from marketlake.session import run_folder

#: Share of a text's words that must belong to learned languages, to all of them together.
LEAST_KNOWN = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep texts that are mostly in labelled languages, be it one or several; texts without letters go.

    When no document has a label there is no language to tell, and all documents stay.
    """
    model = language_id.learn(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", language_id.identify(docs["text"], model))
    accepted = (F.col("_found.language") != language_id.UNDETERMINED) & (F.col("_found.known") >= LEAST_KNOWN)
    return found.filter(accepted).drop("_found")


def first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the one with the smallest id."""
    return exact_dedup.without_duplicates(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark_items(docs, queries.table(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document, its columns beside its text, and whether the ids decode to the text."""
    with open(queries.tokenizer_file(queries.BYTE_RANKS), "rb") as file:
        ranks = file.read()
    same = F.col("_t.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return (
        docs.withColumn("_t", byte_bpe.round_trip(docs["text"], ranks))
        .withColumn("token_ids", F.col("_t.ids"))
        .withColumn("n_tokens", F.size("_t.ids").cast("bigint"))
        .withColumn("round_trip", same)
        .drop("text", "_t")
    )


STAGES = [
    ("language", known_language),
    ("exact_duplicates", first_copies),
    ("near_duplicates", distinct_texts),
    ("benchmark", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to the shared folder and read again."""
    docs = queries.table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
