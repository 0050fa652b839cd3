"""Benchmark decontamination: find short test items inside long documents.

The search is a MinHash containment search. Each item is represented by the smallest hashes of its
word shingles (a uniform sample of the item, whatever documents look like), and a document is a
candidate when it holds enough of that sample. Sampling only the short side keeps the estimate sharp however
long the document is. Items are partitioned by size, because a short item is sampled whole while a long
one needs a larger sample and more hits for the same certainty. Candidates are then verified by the exact
share of the item's shingles that occur in the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.joins import broadcast_if_small
from marketlake.llm.shingles import shingle_hashes
from marketlake.session import materialize

CONTAINMENT = 0.8

#: Largest item size in shingles, hashes sampled from each item, and how many of them a candidate must
#: hold. A document that contains 0.8 of an item misses the hits with a probability below 1e-6.
SIZE_PARTITIONS = [(16, 16, 1), (256, 16, 4), (2**31 - 1, 48, 20)]


def item_shingles(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per item and distinct shingle: ``item``, ``size`` (distinct shingles), ``hits`` needed,
    ``shingle`` and whether it is ``sampled``."""
    own = (
        items.filter(F.col(item_col).isNotNull())
        .select(F.col(item_col).alias("item"), F.array_sort(F.array_distinct(shingle_hashes(F.col(text_col)))).alias("all"))
        .distinct()
        .withColumn("size", F.size("all"))
    )
    sample, hits = F.lit(None).cast("int"), F.lit(None).cast("int")
    for most, sampled, needed in reversed(SIZE_PARTITIONS):
        sample = F.when(F.col("size") <= most, sampled).otherwise(sample)
        hits = F.when(F.col("size") <= most, needed).otherwise(hits)
    return own.select("item", "size", hits.alias("hits"), sample.alias("sample"), F.posexplode("all").alias("at", "shingle")).select(
        "item", "size", "hits", "shingle", (F.col("at") < F.col("sample")).alias("sampled")
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    item_col: str = "item_id",
    threshold: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and benchmark item it contains: the two ids, ``item_shingles``,
    ``found_shingles`` and ``containment``.

    An item is contained when at least ``threshold`` of its distinct five-word shingles occur anywhere in
    the document. Case, punctuation and white space don't matter. Items or documents of fewer than five
    words, null texts and null ids match nothing; repeated rows of an item or document give one row.
    An empty table on either side gives an empty result, and other columns are not read.
    """
    shingles = materialize(item_shingles(items, item_col))
    sample = shingles.filter("sampled").drop("sampled")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("_text")).filter("doc IS NOT NULL")

    found = texts.select("doc", F.explode(shingle_hashes(F.col("_text"))).alias("shingle"))
    candidates = materialize(
        found.join(broadcast_if_small(sample), "shingle")
        .distinct()
        .groupBy("doc", "item", "hits")
        .agg(F.count("*").alias("held"))
        .filter("held >= hits")
        .select("doc", "item")
    )

    suspects = broadcast_if_small(candidates.select("doc").distinct())
    again = texts.join(suspects, "doc", "left_semi").select(
        "doc", F.explode(F.array_distinct(shingle_hashes(F.col("_text")))).alias("shingle")
    )
    return (
        again.join(broadcast_if_small(shingles.select("item", "size", "shingle")), "shingle")
        .join(broadcast_if_small(candidates), ["doc", "item"], "left_semi")
        .distinct()
        .groupBy("doc", "item", "size")
        .agg(F.count("*").alias("found_shingles"))
        .withColumn("containment", F.col("found_shingles") / F.col("size"))
        .filter(F.col("containment") >= threshold)
        .select(
            F.col("doc").alias(id_col),
            F.col("item").alias(item_col),
            F.col("size").cast("bigint").alias("item_shingles"),
            "found_shingles",
            "containment",
        )
    )


def without_benchmark_items(docs: DataFrame, items: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns; null ids stay."""
    leaks = contained_items(docs, items, text_col, id_col).select(F.col(id_col).alias("_leaking_id")).distinct()
    return docs.join(leaks, docs[id_col] == F.col("_leaking_id"), "left_anti")
