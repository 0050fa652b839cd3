"""Vector columns: which rows take part, and searches of all rows in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components of all vectors that one task holds at once (32 MB of doubles).
BLOCK_VALUES = 4_000_000
#: Rows that a model of the vectors is fitted on at most.
SAMPLE_ROWS = 16_384
_DRAWS = 2**31

Index = TypeVar("Index")


def all_finite(vector: Column) -> Column:
    """Whether ``vector`` is there, has components, and none of them is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def most_common_length(rows: DataFrame) -> tuple[int, int]:
    """Length of most vectors of ``embedding``, the greater one if two are as common, and how many have it."""
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().collect()
    n, width = max(((r["count"], r["width"]) for r in lengths), default=(0, 0))
    return width, n


def sample_rows(rows: DataFrame, n: int) -> pd.DataFrame:
    """About SAMPLE_ROWS of ``n`` rows, and never over twice as many, drawn by a hash of their id."""
    share = int(_DRAWS * min(1.0, SAMPLE_ROWS / n))
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(_DRAWS)) < share).limit(2 * SAMPLE_ROWS)
    return drawn.toPandas().sort_values("vec_id", ignore_index=True)


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """The vectors of ``column`` as rows of doubles."""
    return np.array(column.to_list(), dtype=np.float64).reshape(len(column), width)


def search_blocks(held: DataFrame, asked: DataFrame, blocks: int, index: Callable[[pd.DataFrame], Index],
                  answer: Callable[[Index, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Answer the ``asked`` rows of every ``block`` (0 to ``blocks`` - 1) from the rows ``held`` there.

    A task reads the held rows of its block first and builds their ``index``; the queries then stream past it, so
    memory holds one block however many queries there are. A lost task is run again from its shuffled rows.
    """
    rows = held.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), True)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, parts, built = None, [], None
        for batch in batches:
            for (block, is_query), group in batch.groupby(["block", "asked"]):
                if block != current:
                    current, parts, built = block, [], None
                if not is_query:
                    parts.append(group)
                    continue
                if parts:
                    built, parts = index(pd.concat(parts, ignore_index=True)), []
                if built is not None:
                    yield answer(built, group)

    placed = rows.repartitionById(blocks, F.col("block").cast("int")).sortWithinPartitions("block", "asked")
    return placed.mapInPandas(search, schema)
