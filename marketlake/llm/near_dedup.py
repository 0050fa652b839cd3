"""Near-duplicate texts by improved consistent weighted sampling over TF-IDF shingles.

Five-word shingles weigh their count in the text times their inverse document frequency over the corpus, so
boilerplate that many documents carry says little. Consistent weighted sampling turns a text into a
few samples, two of which agree with the probability of the weighted Jaccard similarity of their
texts. Bands of samples give candidates, and the candidates' own weighted Jaccard similarity decides.

Copies of one text, edited in many ways, are like the original but seldom like each other. Each text is compared with
the most shared text of its bands, which is that original. A template filled in many ways crowds a band with texts that
are all a little alike. There each text is also compared with the band's shortest text, which is nearest to all that
share no more than the template, and texts that share more are found by the shingles that only they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import pieces
from marketlake.llm.components import components
from marketlake.llm.hashing import mixed, powers, shingles, word_hashes
from marketlake.llm.joins import broadcast_if_small
from marketlake.llm.shingles import SHINGLE_WORDS
from marketlake.session import materialize

SIMILARITY = 0.8

#: Bands and samples in each: two texts of similarity 0.8 share a band with probability 0.9998.
BANDS, ROWS = 12, 3

#: Bands are also joined in twos and fours, so that a crowded band is told apart further.
JOINED = (1, 2, 4)

#: Document frequencies are counted in hashed features. A shingle in less than this share of the
#: documents counts as rare and has full weight.
FEATURES = 2**15
RARE = 0.05

#: Texts are sketched in pieces whose arrays fit the processor's cache.
PIECE_CHARS = 200_000


def _features(shingle: np.ndarray) -> np.ndarray:
    return (shingle >> np.uint64(40)).astype(np.int64) % FEATURES


def _distinct(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles text by text, their counts, distinct shingles per text, and the texts' word hashes and counts."""
    hashes, counts = word_hashes(texts)
    flat, runs = shingles(hashes, counts, SHINGLE_WORDS)
    # One sort by text and shingle: 16 bits for the text, 48 for the shingle.
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), runs)
    key = np.sort(text << np.uint64(48) | flat >> np.uint64(16))
    first = np.ones(len(key), dtype=bool)
    first[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(first)
    distinct = np.bincount((key[at] >> np.uint64(48)).astype(np.int64), minlength=len(texts))
    return mixed(key[at] & np.uint64(2**48 - 1)), np.diff(at, append=len(key)), distinct, hashes, counts


def document_weights(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weight of each hashed feature: 1 + ln(documents / documents with it), at most 1 + ln(1 / RARE).

    Counts cover every document. Each task hands over one row per feature, so what is shuffled and what
    the driver receives (at most FEATURES rows) is bounded whatever the corpus holds.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for piece in pieces(batch["text"], PIECE_CHARS):
                total += np.bincount(_features(_distinct(piece)[0]), minlength=FEATURES)
                rows += len(piece)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"feature": np.append(at, -1), "documents": np.append(total[at], rows)})

    found = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(counts, "feature long, documents long")
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
        .set_index("feature")["documents"]
    )
    everything = max(1, int(found.get(-1, 1)))
    frequency = np.zeros(FEATURES)
    known = found[found.index >= 0]
    frequency[known.index] = known / everything
    return (1 - np.log(np.clip(frequency, RARE, 1))).astype(np.float32)


#: Values at evenly spaced probabilities of the two random numbers of the sampling scheme, which both follow
#: a gamma distribution of shape 2.
def _gamma_quantiles(n: int) -> np.ndarray:
    grid = np.concatenate([np.geomspace(1e-5, 0.1, 4000), np.linspace(0.1, 30, 40000)])
    return np.interp((np.arange(n) + 0.5) / n, 1 - np.exp(-grid) * (1 + grid), grid).astype(np.float32)


_STEP = _gamma_quantiles(2**12)
_LOG_COST = np.log(_gamma_quantiles(2**16))


def samples(shingle: np.ndarray, weight: np.ndarray, per_text: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent weighted samples of each text that has shingles, as an array (texts, n) of 32-bit hashes.

    A shingle of weight w draws, for each sample, a step r, a cost c and an offset b from its hash alone.
    With t = floor(ln w / r + b) it costs c / exp(r (t - b + 1)); the cheapest shingle and its t are the sample.
    """
    filled = per_text[per_text > 0]
    starts = np.concatenate([[0], np.cumsum(filled)[:-1]])
    log_weight = np.log(weight).astype(np.float32)
    out = np.empty((len(filled), n), dtype=np.uint64)
    for k, seed in enumerate(mixed(np.arange(1, n + 1, dtype=np.uint64))):
        x = mixed(shingle ^ seed)
        step = _STEP[(x >> np.uint64(52)).astype(np.int32)]
        offset = ((x >> np.uint64(28)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2**-24)
        level = np.floor(log_weight / step + offset)
        cost = _LOG_COST[(x & np.uint64(0xFFFF)).astype(np.int32)] - step * (level - offset + np.float32(1))
        bits = cost.view(np.uint32)
        ordered = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(2**31)).astype(np.uint64)
        name = (x >> np.uint64(16)) + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)
        out[:, k] = np.minimum.reduceat(ordered << np.uint64(32) | (name & np.uint64(0xFFFFFFFF)), starts)
    return out & np.uint64(0xFFFFFFFF)


def _fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each text's whole word sequence, as an array (texts, 2)."""
    out = np.zeros((len(counts), 2), dtype=np.uint64)
    filled = counts > 0
    if filled.any():
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        place = np.arange(len(hashes)) - np.repeat(starts, counts)
        for k, base in enumerate((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
            terms = hashes * powers(base, int(counts.max()))[place]
            out[filled, k] = mixed(np.add.reduceat(terms, starts[filled]))
    return out


def _bands(sample: np.ndarray) -> np.ndarray:
    """Band keys of each text: every band alone, then neighbouring bands joined."""
    keys = []
    for joined in JOINED:
        width = joined * ROWS
        for k in range(BANDS // joined):
            part = sample[:, k * width : (k + 1) * width]
            keys.append(mixed((part * powers(0xD6E8FEB86659FD93, width)).sum(axis=1, dtype=np.uint64) + np.uint64(joined * 100 + k)))
    return np.stack(keys, axis=1)


def sketches(docs: DataFrame, weights: np.ndarray, text_col: str, id_col: str) -> DataFrame:
    """One row per document: ``doc``, the fingerprint ``f1``, ``f2`` of its words, its number of ``words`` and its ``bands`` (none below five words)."""

    @F.pandas_udf("f1 long, f2 long, words long, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for piece in pieces(texts, PIECE_CHARS):
                shingle, count, distinct, hashes, words = _distinct(piece)
                prints = _fingerprints(hashes, words).view(np.int64)
                bands: list = [np.zeros(0, dtype=np.int64)] * len(piece)
                if len(shingle):
                    found = _bands(samples(shingle, count * weights[_features(shingle)], distinct, BANDS * ROWS))
                    for at, keys in zip(np.flatnonzero(distinct), found.view(np.int64), strict=True):
                        bands[at] = keys
                rows.append(pd.DataFrame({"f1": prints[:, 0], "f2": prints[:, 1], "words": words, "bands": bands}))
            yield pd.concat(rows, ignore_index=True) if rows else pd.DataFrame({"f1": [], "f2": [], "words": [], "bands": []})

    return docs.select(F.col(id_col).alias("doc"), sketch(text_col).alias("s")).select("doc", "s.*")


def similarity(a: str, b: str, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts: shared weight over total weight."""
    shingle, count, distinct, _, _ = _distinct([a, b])
    weight = count * weights[_features(shingle)].astype(np.float64)
    cut = distinct[0]
    _, at_a, at_b = np.intersect1d(shingle[:cut], shingle[cut:], assume_unique=True, return_indices=True)
    shared = np.minimum(weight[:cut][at_a], weight[cut:][at_b]).sum()
    total = weight.sum() - shared
    return float(shared / total) if total else 0.0


def _ordered(first: str, second: str) -> Column:
    """The pair of two columns with the smaller id as ``a``."""
    return F.struct(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))


def candidate_pairs(bands: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each text (``doc``, ``words``, ``bands``) with the shortest and the most shared text of each of its bands.

    The most shared text is the one that meets most texts in all its bands together. ``crowded`` tells pairs of a band with
    other texts besides. A band with n texts gives 2 n pairs at most.
    """
    # Length and share first; equal ones are told apart by a hash, so that every run takes the same text.
    tie = F.xxhash64("doc").bitwiseAND(2**20 - 1)
    keys = bands.select("doc", (F.shiftleft("words", 20) + tie).alias("length"), F.explode("bands").alias("key"))
    sizes = keys.groupBy("key").agg(F.count("*").alias("texts")).filter("texts > 1")
    met = keys.join(sizes, "key")
    shares = met.groupBy("doc").agg(F.sum("texts").alias("share"))
    shared = met.join(shares, "doc").withColumn("share", F.shiftleft("share", 20) + tie)
    ends = shared.groupBy("key").agg(F.min_by("doc", "length").alias("shortest"), F.max_by("doc", "share").alias("central"))
    return (
        met.join(ends, "key")
        .select((F.col("texts") > 2).alias("crowded"), F.explode(F.array(_ordered("shortest", "doc"), _ordered("central", "doc"))).alias("p"))
        .filter("p.a < p.b")
        .groupBy("p.a", "p.b")
        .agg(F.max("crowded").alias("crowded"))
    )


def unsettled(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Texts (``doc``) that may have a partner in a crowded band which ``pairs`` don't hold.

    These are the texts of crowded pairs that proved unlike, and the texts linked to one of them.
    """
    unlike = pairs.filter("crowded").join(links, ["a", "b"], "left_anti")
    texts = unlike.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    both = links.select("a", "b").union(links.select("b", "a")).toDF("doc", "near")
    return texts.union(both.join(texts, "doc", "left_semi").select("near")).distinct()


def sharing_pairs(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Pairs (``a``, ``b``) of texts that have a shingle in common: two texts for every shingle, drawn by hash.

    A shingle of two texts gives that pair. Texts that share a passage share many shingles, each of which draws
    another pair of them, so they end up linked without listing all pairs: there are fewer pairs than shingles.
    """

    @F.pandas_udf("array<long>")
    def distinct_shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows: list[np.ndarray] = []
            for piece in pieces(texts, PIECE_CHARS):
                shingle, _, distinct, _, _ = _distinct(piece)
                rows += np.split(shingle.view(np.int64), np.cumsum(distinct)[:-1])
            yield pd.Series(rows, dtype="object")

    shared = docs.select(F.col(id_col).alias("doc"), F.explode(distinct_shingles(text_col)).alias("shingle"))
    draw = F.xxhash64("doc", "shingle")
    return (
        shared.groupBy("shingle")
        .agg(F.min_by("doc", draw).alias("x"), F.max_by("doc", draw).alias("y"))
        .filter("x != y")
        .select(_ordered("x", "y").alias("p"))
        .select("p.*")
        .distinct()
    )


def similar_pairs(docs: DataFrame, pairs: DataFrame, weights: np.ndarray, text_col: str, id_col: str, threshold: float) -> DataFrame:
    """The candidate pairs whose texts are at least ``threshold`` similar, with their ``similarity``."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similarity(x, y, weights) for x, y in zip(a, b, strict=True)], dtype="float64")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(broadcast_if_small(involved), "doc", "left_semi")
    left, right = (texts.select(F.col("doc").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return both.select("a", "b", compared("text_a", "text_b").alias("similarity")).filter(F.col("similarity") >= threshold)


def near_duplicate_groups(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", threshold: float = SIMILARITY
) -> DataFrame:
    """One row per row of ``docs``: its id, ``group_id`` (the smallest id of its group) and ``kept``.

    Texts belong to one group when a chain of texts links them, each at least ``threshold`` similar to the next.
    Texts with the same words in the same order are always one group, also those of fewer than
    five words, and so are all texts without words, null included. Case, punctuation and white space don't
    matter. Rows that repeat an id are kept or dropped together; rows without an id are their own group and
    kept. An empty table gives an empty result; other columns are not read.
    """
    identified = docs.filter(F.col(id_col).isNotNull())
    weights = document_weights(identified, text_col)
    sketched = materialize(sketches(identified, weights, text_col, id_col))

    # Copies first: one text of each word sequence goes on.
    firsts = materialize(sketched.groupBy("f1", "f2").agg(F.min("doc").alias("first"), F.count("*").alias("copies")))
    repeated = firsts.filter("copies > 1").drop("copies")
    members = sketched.select("doc", "f1", "f2").join(repeated, ["f1", "f2"], "left").select("doc", F.coalesce("first", "doc").alias("first"))
    members = materialize(members)
    single = sketched.join(members.filter("doc = first").select("doc").distinct(), "doc", "left_semi")

    pairs = materialize(candidate_pairs(single.select("doc", "words", "bands")))
    links = materialize(similar_pairs(identified, pairs, weights, text_col, id_col, threshold).select("a", "b"))
    open_texts = materialize(unsettled(pairs, links).withColumnRenamed("doc", id_col))
    crowd = identified.join(broadcast_if_small(open_texts), id_col, "left_semi")
    further = materialize(sharing_pairs(crowd, text_col, id_col).join(pairs, ["a", "b"], "left_anti"))
    found = similar_pairs(identified, further, weights, text_col, id_col, threshold)
    groups = components(links.union(found.select("a", "b"))).select(F.col("node").alias("first"), "component")
    grouped = members.join(groups, "first", "left").select(
        F.col("doc").alias(id_col), F.coalesce("component", "first").alias("group_id")
    )
    rest = docs.filter(F.col(id_col).isNull()).select(id_col, F.col(id_col).alias("group_id"))
    return grouped.union(rest).withColumn("kept", F.col(id_col).eqNullSafe(F.col("group_id")))


def without_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stand for their group, with all their columns."""
    dropped = near_duplicate_groups(docs, text_col, id_col).filter("NOT kept").select(F.col(id_col).alias("_dropped_id"))
    return docs.join(dropped, docs[id_col] == F.col("_dropped_id"), "left_anti")
