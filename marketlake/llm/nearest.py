"""Nearest neighbours by cosine, found through a few random projections and checked on the whole vectors.

Vectors of length one are projected onto a few normally distributed directions. The squared distance of two
projections, divided by that of the vectors, then follows a chi-square distribution. A kd-tree over the
projections hands out rows by growing projected distance, and each is compared as a whole. Once the next ones are
so far out that a nearer vector would most likely have been met before, the search ends.

The upper levels of the tree, fitted on a bounded sample, deal all rows to cells, and each cell is searched by a
task of its own with the lower levels. A query visits only the cells that the same test leaves open.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.vectors import BLOCK_VALUES, all_finite, matrix, most_common_length, sample_rows, search_blocks
from marketlake.session import materialize

NEAREST = 5
#: Chance, at least, that a neighbour has been met when the search ends.
CONFIDENCE = 0.97
#: Random directions; an even number, for which the chi-square distribution is a short sum.
DIRECTIONS = 16
#: Sampled rows that each query is compared with first, and the fewest sampled rows for a cell of the upper tree.
FIRST_ROWS, LEAST_SAMPLED = 1_024, 8
LEAF_ROWS = 128
QUERIES_AT_ONCE = 256
#: Rounding errors of a cosine, and of a squared distance.
_SLACK = 1e-12
_NEAR_ZERO = 1e-9


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with probability ``p``."""
    low, high = 0.0, 1e4
    for _ in range(200):
        middle = (low + high) / 2
        tail = math.exp(-middle / 2) * sum((middle / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (middle, high) if 1 - tail < p else (low, middle)
    return high


def split_boxes(points: np.ndarray, order: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Halve ``points`` ``depth`` times, each time by the median of the widest direction.

    Returns the direction and the value of every split, parents before children (those of split i are 2i + 1 and
    2i + 2), and the points of every leaf.
    """
    directions, values, level = [], [], [order]
    for _ in range(depth):
        halves = []
        for rows in level:
            along = int(np.ptp(points[rows], axis=0).argmax()) if len(rows) else 0
            middle = float(np.median(points[rows, along])) if len(rows) else 0.0
            above = points[rows, along] > middle
            directions.append(along)
            values.append(middle)
            halves += [rows[~above], rows[above]]
        level = halves
    return np.array(directions, dtype=np.int64), np.array(values), level


class Cells:
    """The upper tree: deals points to cells, and tells how far a point is from each cell."""

    def __init__(self, points: np.ndarray, depth: int):
        self.directions, self.values, _ = split_boxes(points, np.arange(len(points)), depth)
        self.depth = depth
        low = np.full((2 ** (depth + 1) - 1, points.shape[1]), -np.inf)
        high = -low
        for i, (along, value) in enumerate(zip(self.directions, self.values)):
            for child in (2 * i + 1, 2 * i + 2):
                low[child], high[child] = low[i], high[i]
            high[2 * i + 1, along] = low[2 * i + 2, along] = value
        self.low, self.high = low[2**depth - 1 :], high[2**depth - 1 :]

    def of(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            at = 2 * at + 1 + (points[np.arange(len(points)), self.directions[at]] > self.values[at])
        return at - (2**self.depth - 1)


def squared_gaps(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every box."""
    gaps = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        at = points[:, i, None]
        gaps += np.maximum(np.maximum(low[:, i] - at, at - high[:, i]), 0) ** 2
    return gaps


def best_pairs(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best pairs of each query: highest scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


class Block:
    """Vectors of one task under the lower tree, searched by growing projected distance."""

    def __init__(self, rows: pd.DataFrame, width: int, directions: np.ndarray, confidence: float):
        ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["embedding"], width)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        points = (vectors / norms[:, None]) @ directions
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
        leaves = [rows for rows in split_boxes(points, np.arange(len(ids)), depth)[2] if len(rows)]
        order = np.concatenate(leaves) if leaves else np.zeros(0, dtype=np.int64)
        self.ends = np.cumsum([len(rows) for rows in leaves], dtype=np.int64)
        self.starts = self.ends - [len(rows) for rows in leaves]
        self.low = np.array([points[rows].min(axis=0) for rows in leaves]).reshape(-1, directions.shape[1])
        self.high = np.array([points[rows].max(axis=0) for rows in leaves]).reshape(-1, directions.shape[1])
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]
        self.unit = self.vectors / self.norms[:, None]
        self.directions = directions
        self.reach = chi_square_quantile(confidence, directions.shape[1])

    def reach_of(self, least: np.ndarray) -> np.ndarray:
        """Squared projected distance beyond which a vector hardly has a cosine above ``least``."""
        return self.reach * (np.maximum(2 - 2 * least, 0) + _NEAR_ZERO)

    def cosines(self, vectors: np.ndarray, norms: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Cosine of each vector with the row ``at`` its place, the same for equal vectors wherever they lie."""
        return np.einsum("ij,ij->i", vectors, self.vectors[at]) / (norms * self.norms[at])

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
        """Up to ``k`` neighbours of each query that are no farther than its cosine ``least``, if any are."""
        parts = [self._search(ids[i : i + QUERIES_AT_ONCE], vectors[i : i + QUERIES_AT_ONCE],
                              least[i : i + QUERIES_AT_ONCE], k) for i in range(0, len(ids), QUERIES_AT_ONCE)]
        return pd.concat(parts)

    def _search(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> pd.DataFrame:
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        unit, least = vectors / norms[:, None], least.copy()
        gaps = squared_gaps(unit @ self.directions, self.low, self.high)
        order = np.argsort(gaps, axis=1)
        gaps = np.take_along_axis(gaps, order, axis=1)
        query, at, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        done, more = 0, 1
        while done < len(self.ends):
            row, leaf = np.nonzero(gaps[:, done : done + more] <= self.reach_of(least)[:, None])
            if not len(row):
                break
            leaf = order[row, done + leaf]
            by_leaf = np.argsort(leaf, kind="stable")
            leaves, first = np.unique(leaf[by_leaf], return_index=True)
            new_query, new_at = [query], [at]
            for start, end, rows in zip(self.starts[leaves], self.ends[leaves], np.split(row[by_leaf], first[1:])):
                alike = unit[rows] @ self.unit[start:end].T
                alike[ids[rows][:, None] == self.ids[start:end]] = -np.inf
                floor = least[rows]
                if end - start > k:
                    floor = np.maximum(floor, np.partition(alike, -k, axis=1)[:, -k])
                i, j = np.nonzero((alike >= floor[:, None] - _SLACK) & (alike > -np.inf))
                new_query.append(rows[i])
                new_at.append(start + j)
            query, at = np.concatenate(new_query), np.concatenate(new_at)
            new = query[len(scores) :]
            scores = np.concatenate([scores, self.cosines(vectors[new], norms[new], at[len(scores) :])])
            best = best_pairs(query, self.ids[at], scores, k)
            query, at, scores = query[best], at[best], scores[best]
            found = np.bincount(query, minlength=len(ids))
            last = np.cumsum(found) - 1
            full = found == k
            least[full] = np.maximum(least[full], scores[last[full]])
            done, more = done + more, more * 2
        return pd.DataFrame({"query_id": ids[query], "vec_id": self.ids[at], "score": scores})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, confidence: float = CONFIDENCE,
                       block_values: int = BLOCK_VALUES) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, with ``rank`` from 1 and ``score``.

    Both tables hold ``vec_id`` and ``embedding``; a row is no neighbour of a query with its own id. Returns
    ``query_id``, ``rank``, ``vec_id`` and ``score``, equal scores by smaller id; all candidates where there are at
    most ``k``. Vectors that are null, zero, or hold a null or a non-finite component take no part, nor do those of
    another length than most. Repeated rows of one id count once, and an empty table gives no rows. Each neighbour is
    found with a probability of at least ``confidence``, and its score is exact.
    """
    usable = all_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding").filter(usable)
    width, n = most_common_length(rows)
    if not n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("embedding") == width)
    queries = queries.select("vec_id", "embedding").filter(usable & (F.size("embedding") == width))

    sample = sample_rows(rows, n)
    directions = np.random.default_rng(1).standard_normal((width, DIRECTIONS))

    def project(own: np.ndarray) -> np.ndarray:
        return own / np.linalg.norm(own, axis=1, keepdims=True) @ directions

    tasks = min(vectors.sparkSession.sparkContext.defaultParallelism, n / LEAF_ROWS)
    wanted = min(max(n * width / block_values, tasks, 1), max(1, len(sample) / LEAST_SAMPLED))
    cells = Cells(project(matrix(sample["embedding"], width)), math.ceil(math.log2(wanted)))
    first = Block(sample.head(FIRST_ROWS), width, directions, confidence)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(cell=cells.of(project(matrix(batch["embedding"], width))))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compare queries with a few sampled rows, and name the cells that may hold nearer ones."""
        for batch in batches:
            own, ids = matrix(batch["embedding"], width), batch["vec_id"].to_numpy()
            found = first.nearest(ids, own, np.full(len(ids), -np.inf), k)
            pairs: dict[int, list[tuple[int, float]]] = {i: [] for i in ids}
            for query_id, vec_id, score in found.itertuples(index=False):
                pairs[query_id].append((vec_id, score))
            least = np.array([pairs[i][-1][1] if len(pairs[i]) == k else -np.inf for i in ids])
            open_cells = squared_gaps(project(own), cells.low, cells.high) <= first.reach_of(least)[:, None]
            yield batch.assign(least=least, cells=[np.flatnonzero(row) for row in open_cells], found=[pairs[i] for i in ids])

    vector = rows.schema["embedding"].dataType.simpleString()
    dealt = materialize(rows.mapInPandas(deal, f"vec_id long, embedding {vector}, cell int"))
    routed = materialize(queries.mapInPandas(
        route, f"vec_id long, embedding {vector}, least double, cells array<int>, "
        "found array<struct<vec_id: long, score: double>>"))

    # One block a cell, and several for a cell that holds too much, such as one of many equal vectors.
    most = max(LEAF_ROWS, min(block_values // width, math.ceil(2 * n / 2**cells.depth)))
    sizes = {r["cell"]: r["count"] for r in dealt.groupBy("cell").count().collect()}
    blocks = np.array([math.ceil(sizes.get(cell, 0) / most) for cell in range(2**cells.depth)])
    before = F.get(F.lit((np.cumsum(blocks) - blocks).tolist()), F.col("cell"))
    in_cell = F.get(F.lit(blocks.tolist()), F.col("cell"))
    held = dealt.select("vec_id", "embedding", (before + F.pmod(F.xxhash64("vec_id"), in_cell)).alias("block"))
    asked = routed.select("vec_id", "embedding", "least", F.explode("cells").alias("cell")).filter(in_cell > 0)
    asked = asked.select("vec_id", "embedding", "least", F.explode(F.sequence(before, before + in_cell - 1)).alias("block"))

    found = search_blocks(
        held, asked, int(blocks.sum()), lambda rows: Block(rows, width, directions, confidence),
        lambda block, rows: block.nearest(rows["vec_id"].to_numpy(), matrix(rows["embedding"], width), rows["least"].to_numpy(), k),
        "query_id long, vec_id long, score double")
    pairs = found.union(routed.select("vec_id", F.inline("found"))).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
