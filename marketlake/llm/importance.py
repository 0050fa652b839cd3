"""Draw documents whose words are spread like those of a target set, by importance resampling.

Words fall into hashed buckets. A bucket's gain says how much commoner it is in the target texts than in all
documents, and a document's weight is the sum of the gains of its words. Weights are added up bit by bit: a
document's bucket counts become bit planes of one bit a bucket, and so do the gains, apart by sign. ANDing two
planes and counting the common bits gives how often one power of two occurs in the sum, so weights are exact
whole numbers and no product is formed for each word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.ordering import global_positions
from marketlake.llm.batches import pieces
from marketlake.session import materialize

BUCKETS = 10_000
LEAST_WORDS = 20
SHARE_PERCENT = 10
SEED = 2024

#: Lower case for A-Z; all of ASCII but letters and digits separates words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or c >= 97 and c <= 122 or c >= 128 else 32 for c in range(256))


def features(text: bytes, longest: int) -> tuple[list[bytes], int]:
    """All runs of 1 to ``longest`` consecutive words of a text, joined by one space, and its number of words."""
    words = text.translate(_LETTERS).split()
    found = list(words)
    for n in range(2, longest + 1):
        found += [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
    return found, len(words)


def _buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every feature of the texts, one text after another, and each text's features and words."""
    hashes, n_features, n_words = [], [], []
    for text in texts:
        found, words = features(text, longest)
        hashes.append(np.fromiter(map(crc32, found), dtype=np.int64, count=len(found)))
        n_features.append(len(found))
        n_words.append(words)
    joined = np.concatenate(hashes) if hashes else np.zeros(0, dtype=np.int64)
    return joined % buckets, np.array(n_features, dtype=np.int64), np.array(n_words, dtype=np.int64)


def _whole_text() -> Column:
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the ``text`` column fall into each bucket; null texts have none.

    Each task adds its own up first, so at most one row a task and bucket is shuffled.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch["text"]):
                total += np.bincount(_buckets(piece, longest, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    rows = texts.select(_whole_text()).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's share in the target and in the source, each count plus one."""
    source_all, target_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = (target + 1.0) * source_all / ((source + 1.0) * target_all)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``b`` of plane ``k`` is bit ``k`` of ``values[b]``; one row of 64-bit words for each plane."""
    n_planes = int(values.max(initial=0)).bit_length()
    bits = (values[None, :] >> np.arange(n_planes)[:, None] & 1).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, -len(values) % 64)))
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def weigh(buckets: np.ndarray, sizes: np.ndarray, planes: tuple[np.ndarray, np.ndarray], n_buckets: int) -> np.ndarray:
    """Sum of the gains of each text's features, from the bit planes of the positive and the negative gains."""
    width = -(-n_buckets // 64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    cells, counts = np.unique(text * (width * 64) + buckets, return_counts=True)
    words, bits = cells >> 6, np.uint64(1) << (cells & 63).astype(np.uint64)
    weights = np.zeros(len(sizes), dtype=np.int64)
    for k in range(int(counts.max(initial=0)).bit_length()):
        has = (counts >> k & 1).astype(bool)
        if not has.any():
            continue
        # Cells are sorted and distinct, so adding the bits of one word sets each of them once.
        at, first = np.unique(words[has], return_index=True)
        texts, row = np.unique(at // width, return_inverse=True)
        plane = np.zeros((len(texts), width), dtype=np.uint64)
        plane[row, at % width] = np.add.reduceat(bits[has], first)
        for sign, gains in zip((1, -1), planes):
            for j, gain in enumerate(gains):
                common = np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
                weights[texts] += sign * (common << (k + j))
    return weights


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document; null and empty texts weigh 0."""
    planes = bit_planes(np.maximum(gains, 0)), bit_planes(np.maximum(-gains, 0))
    n_buckets = len(gains)

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for piece in pieces(batch["text"]):
                found, n_features, n_words = _buckets(piece, longest, n_buckets)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[done : done + len(piece)],
                    "n_words": n_words,
                    "n_features": n_features,
                    "weight": weigh(found, n_features, planes, n_buckets),
                })
                done += len(piece)

    rows = docs.select("doc_id", _whole_text())
    return rows.mapInPandas(weights, "doc_id long, n_words long, n_features long, weight long")


def random_score(doc_id: Column, seed: int = SEED) -> Column:
    """A random number for each id, in thousandths, spread so that adding it to log weights makes the greatest
    sums a draw in proportion to the weights (Gumbel's distribution)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``share_percent`` of the documents with at least ``least_words`` words, like ``target`` in their words.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; only drawn ones have a
    rank, 1 for the highest score, and equal scores go by the smaller id. Null and empty texts have no features and
    weight 0. Repeated rows each count and each get a row. Without target texts, rarer buckets gain most; an empty
    table gives no rows. Of other columns none is read. Only the bucket counts, of fixed number, reach the driver.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighted = importance_weights(docs, gains, longest).withColumns({
        "score": F.col("weight") + random_score(F.col("doc_id"), seed),
        "eligible": F.col("n_words") >= least_words,
    })
    # Kept, because ordering the rows reads them twice and the texts are far larger.
    scored = materialize(weighted)
    placed = global_positions(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")], "place", "long")
    drawn = placed.filter("eligible").count() * share_percent // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
