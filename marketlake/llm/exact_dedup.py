"""Exact de-duplication of texts by a tree merge of sorted digest runs.

Every partition starts as one run of text digests. The runs are merged in rounds: in each round a
partition exchanges its run with ``fan_in - 1`` partners, each of which takes one share of the digest
range, and merges what it receives into one sorted run that holds a single row per digest. After the last
round each partition owns one share of the range, merged over the whole corpus. No partition ever
sees all rows, and a text that makes up a third of the corpus shrinks to one row per run in the first
rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
FAN_IN = 4

DUPLICATE_GROUPS_SQL = r"""
WITH t AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM t WINDOW w AS (PARTITION BY norm)
"""


def normalised(text: Column) -> Column:
    """The text as it is compared: null as empty, each run of white space as one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge (``digest``, ``doc_id``) rows into one row per digest: its smallest id and its row count.

    The number of rounds follows from ``spark.sql.shuffle.partitions``, so a job set up for a larger input
    takes more rounds of the same width.
    """
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(partitions, fan_in) - 1e-9))
    slots = fan_in**rounds
    share = F.pmod(F.xxhash64("digest"), F.lit(slots)).cast("int")

    runs = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(slots)).alias("slot"),
        "digest",
        F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id")).alias("first"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    for step in range(rounds):
        place = fan_in**step
        own, wanted = (F.floor(x / place) % fan_in for x in (F.col("slot"), share))
        exchanged = runs.withColumn("slot", (F.col("slot") + (wanted - own) * place).cast("int"))
        runs = (
            exchanged.repartitionById(slots, F.col("slot"))
            .groupBy("slot", "digest")
            .agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))
        )
    return runs.select("digest", F.col("first.id").alias("keep_id"), F.col("copies").alias("group_size"))


def duplicate_groups(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of white space became one space; null counts
    as empty. Equality is decided by SHA-256 and verified by the length and a second, independent hash of
    the text, so the smallest identifier of a group always belongs to an equal text. Of equal texts the
    row with the smallest id is ``kept``. Rows that repeat an id count separately in ``group_size`` and
    are kept or dropped together; a null id never stands for a group that has another id. An empty table
    gives an empty result, and other columns of ``docs`` are not read.
    """
    text = F.col("_text")
    digest = F.struct(
        F.unhex(F.sha2(text, 256)).alias("sha"), F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("check")
    )
    digests = materialize(
        docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("_text")).select(
            "doc_id", digest.alias("digest")
        )
    )
    shared = merge_runs(digests).filter("group_size > 1")
    return digests.join(shared, "digest", "left").select(
        F.col("doc_id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest.sha")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose text has no equal with a smaller id, with all their columns.

    Only the ids of dropped rows are joined back, so texts stay where they are unless the list of dropped
    ids is large.
    """
    dropped = duplicate_groups(docs, text_col, id_col).filter("NOT kept").select(F.col(id_col).alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == F.col("_dropped_id"), "left_anti")
