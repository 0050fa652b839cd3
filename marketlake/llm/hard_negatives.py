"""Hard negatives: rows of another label that resemble an anchor nearly as much as its positives do.

Rows lie in an inverted multi-index. Each half of the vector space has a codebook of its own, and a cell holds the
rows whose halves are nearest to one codeword each. The inner product of an anchor with a half is at most that with
the codeword plus the anchor's length times the codeword's radius, so two such bounds add up to one for a whole
cell. A heap hands out the cells by falling bound, two sorted lists of half bounds being all it needs, until no
later cell can hold a row that belongs into the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.vectors import BLOCK_VALUES, all_finite, matrix, most_common_length, sample_rows, search_blocks
from marketlake.session import materialize

POSITIVES, NEGATIVES = 5, 10
#: Percent of the positive's score that a negative's score lies between.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Components are multiplied by this and rounded down, so that scores are whole numbers and ties are exact.
SCALE = 256
#: Rows that a cell holds on average; the codebooks are sized for it.
CELL_ROWS = 64
#: Rows that are scored at once, cells being taken from the heap until they hold so many.
ROWS_AT_ONCE = 4_096
BLOCK_ROWS = 1_024


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale)


def codebook(half: np.ndarray, codewords: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``codewords`` clusters of the sampled rows, by k-means."""
    words = half[np.linspace(0, len(half) - 1, min(codewords, len(half))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest_word(half, words)
        words = np.array([half[nearest == i].mean(axis=0) if (nearest == i).any() else words[i] for i in range(len(words))])
    return words


def _nearest_word(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    return ((words**2).sum(axis=1) - 2 * half @ words.T).argmin(axis=1)


class MultiIndex:
    """Rows of one task by cell and label."""

    def __init__(self, rows: pd.DataFrame, width: int, scale: int, codebooks: tuple[np.ndarray, np.ndarray]):
        vectors = whole(matrix(rows["embedding"], width), scale)
        self.halves = slice(0, width // 2), slice(width // 2, width)
        self.codebooks, self.radii, words = codebooks, [], []
        for half, book in zip(self.halves, codebooks):
            word = _nearest_word(vectors[:, half], book)
            radii = np.full(len(book), -np.inf)  # codewords without rows stay out of reach
            np.maximum.at(radii, word, np.linalg.norm(vectors[:, half] - book[word], axis=1))
            self.radii.append(radii)
            words.append(word)
        self.labels, label = np.unique(rows["label"].to_numpy(), return_inverse=True)
        key = (words[0] * len(codebooks[1]) + words[1]) * len(self.labels) + label
        order = np.argsort(key, kind="stable")
        self.vectors, self.ids, self.label = vectors[order], rows["vec_id"].to_numpy()[order], label[order]
        n_keys = len(codebooks[0]) * len(codebooks[1]) * len(self.labels)
        self.starts = np.searchsorted(key[order], np.arange(n_keys + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int]]:
        """Upper bound of the scores in each cell, and the cell, by falling bound."""
        bounds, orders = [], []
        for half, book, radii in zip(self.halves, self.codebooks, self.radii):
            bound = book @ anchor[half] + np.linalg.norm(anchor[half]) * np.where(np.isfinite(radii), radii, 0)
            bound[~np.isfinite(radii)] = -np.inf
            orders.append(np.argsort(-bound, kind="stable"))
            bounds.append(bound[orders[-1]])
        first, second = bounds
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap and heap[0][0] < np.inf:
            bound, i, j = heapq.heappop(heap)
            yield -bound, int(orders[0][i] * len(self.codebooks[1]) + orders[1][j])
            if j + 1 < len(second):
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))

    def scores(self, anchor: np.ndarray, label: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places and scores of some more rows, of ``label`` alone if given, and a bound for all rows to come."""
        waiting, n = [], 0
        of_label = None if label is None else int(np.searchsorted(self.labels, label))
        if of_label is not None and (of_label == len(self.labels) or self.labels[of_label] != label):
            return
        for bound, cell in self.cells(anchor):
            if n >= ROWS_AT_ONCE:
                yield *self._scored(anchor, waiting), bound + 1e-6 * abs(bound)
                waiting, n = [], 0
            key = cell * len(self.labels)
            start, end = self.starts[[key, key + len(self.labels)] if of_label is None else [key + of_label, key + of_label + 1]]
            if end > start:
                waiting.append(np.arange(start, end))
                n += end - start
        if waiting:
            yield *self._scored(anchor, waiting), -np.inf

    def _scored(self, anchor: np.ndarray, waiting: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.concatenate(waiting)
        return at, self.vectors[at] @ anchor

    def _best(self, at: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
        """Positions of the ``n`` highest scores, in order, ties by smaller id."""
        if len(at) > n:
            near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
        else:
            near = np.arange(len(at))
        return near[np.lexsort((self.ids[at[near]], -scores[near]))[:n]]

    def positives(self, anchor_id: int, anchor: np.ndarray, label: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``n`` rows of ``label`` with the highest scores, the anchor's own row aside."""
        at, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        for more, their, bound in self.scores(anchor, label):
            other = self.ids[more] != anchor_id
            at, scores = np.append(at, more[other]), np.append(scores, their[other])
            best = self._best(at, scores, n)
            at, scores = at[best], scores[best]
            if len(at) == n and bound < scores[-1]:
                break
        return self.ids[at], scores

    def negatives(self, anchor: np.ndarray, label: int, windows: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (least, most) the ``n`` highest ones in it among rows of other labels."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0)) for _ in windows]
        for more, their, bound in self.scores(anchor, None):
            other = self.labels[self.label[more]] != label
            more, their = more[other], their[other]
            settled = True
            for i, (least, most) in enumerate(windows):
                within = (their >= least) & (their <= most)
                at, scores = np.append(found[i][0], more[within]), np.append(found[i][1], their[within])
                best = self._best(at, scores, n)
                found[i] = at[best], scores[best]
                # Certified: no row to come reaches the window, or the last place in it.
                settled &= bound < (found[i][1][-1] if len(best) == n else least)
            if settled:
                break
        return [(self.ids[at], scores) for at, scores in found]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT, scale: int = SCALE,
                   block_values: int = BLOCK_VALUES) -> DataFrame:
    """The hardest negatives of every anchor and each of its best positives.

    Both tables hold ``vec_id``, ``embedding`` and ``label``. A score is the inner product of two vectors, each
    component multiplied by ``scale`` and rounded down. An anchor's positives are the other rows of its label with the
    highest scores. The negatives of a pair are the rows of other labels with the highest scores among those from
    ``least_percent`` to ``most_percent`` of the positive's score. Returns ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``; ties go by smaller id, and pairs without a
    negative give no row. The result is exact.

    Rows take no part if their label or vector is null, if a component is null or not finite, or if the vector is of
    another length than most. Ids are taken to be unique; of repeated rows each counts. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = all_finite(F.col("embedding")) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").filter(usable)
    width, n = most_common_length(rows)
    if not n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.filter(F.size("embedding") == width)
    anchors = anchors.select("vec_id", "embedding", "label").filter(usable & (F.size("embedding") == width))
    # Rows are dealt by a hash of their id, so no label and no group of equal vectors fills a block.
    blocks = max(-(-n * width // block_values), min(spark.sparkContext.defaultParallelism, -(-n // BLOCK_ROWS)))
    codewords = max(1, math.isqrt(n // blocks // CELL_ROWS))
    sampled = whole(matrix(sample_rows(rows, n)["embedding"], width), scale)
    codebooks = codebook(sampled[:, : width // 2], codewords), codebook(sampled[:, width // 2 :], codewords)
    held = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    def index(rows: pd.DataFrame) -> MultiIndex:
        return MultiIndex(rows, width, scale, codebooks)

    def find_positives(index: MultiIndex, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor_id, anchor, label in zip(asked["vec_id"], whole(matrix(asked["embedding"], width), scale), asked["label"]):
            found += [(anchor_id, *pair) for pair in zip(*index.positives(anchor_id, anchor, label, positives))]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "positive_score"])

    def find_negatives(index: MultiIndex, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor_id, anchor, label, own in zip(asked["vec_id"], whole(matrix(asked["embedding"], width), scale),
                                                 asked["label"], asked["positives"]):
            scores = np.array([p["positive_score"] for p in own])
            windows = np.stack([-(-scores * least_percent // 100), scores * most_percent // 100], axis=1)
            for p, pairs in zip(own, index.negatives(anchor, label, windows, negatives)):
                found += [(anchor_id, p["positive_id"], p["positive_score"], *pair) for pair in zip(*pairs)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = search_blocks(held, anchors.select("*", every_block), blocks, index, find_positives,
                         "vec_id long, positive_id long, positive_score long")
    best = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = near.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = materialize(anchors.join(pairs, "vec_id"))
    found = search_blocks(held, paired.select("*", every_block), blocks, index, find_negatives,
                          "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(hardest)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
