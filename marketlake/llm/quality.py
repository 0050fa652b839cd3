"""Text quality by a vote of the nearest labelled texts.

Texts become TF-IDF vectors over hashed character trigrams and a few terms that count repetition, and a
truncated singular value decomposition maps them to a small latent space. The labelled vectors travel to every task, where
each document's exact cosine similarity to all of them is one blocked matrix product; the nearest
ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import pieces
from marketlake.llm.hashing import shingles, word_hashes
from marketlake.llm.labelled import labelled_sample

#: Labelled texts that vote, per label, and the longest of them.
TEXTS_PER_LABEL = 1500
LONGEST_TEXT = 50_000

TRIGRAMS = 4096
REPEATS = ("next word", "word", "three words")
TERMS = TRIGRAMS + len(REPEATS)
DIMENSIONS = 64
NEIGHBOURS = 15
SHARPNESS = 8

#: Weight of the repetition terms against a text's whole trigram vector.
REPEAT_WEIGHT = 1.0


class Model(NamedTuple):
    """``idf`` of each trigram, ``latent`` axes (TERMS, dimensions), the labelled ``vectors``, their
    ``votes`` (0 or 1) and ``worth`` (rows of the corpus that each stands for)."""

    idf: np.ndarray
    latent: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    worth: np.ndarray


def trigram_counts(texts: list[str]) -> np.ndarray:
    """Counts of each text's hashed byte trigrams, (texts, TRIGRAMS)."""
    encoded = [text.encode("utf-8", "replace") for text in texts]
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    data = np.frombuffer(b"".join(encoded) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    codes = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B) + data[2:] * np.uint32(0xC2B2AE35)
    codes = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(20)
    inner = np.ones(len(codes), bool)  # trigrams that would reach into the next text
    for k in (1, 2):
        inner[(np.cumsum(sizes) - k)[sizes >= k]] = False
    cells = np.repeat(np.arange(len(texts)) * TRIGRAMS, sizes)[inner] + codes[inner]
    return np.bincount(cells, minlength=len(texts) * TRIGRAMS).reshape(len(texts), TRIGRAMS)


def repeat_shares(texts: list[str]) -> np.ndarray:
    """Share of each text's words that repeat the word before, of words and of word triples seen before in it."""
    hashes, counts = word_hashes(texts)
    out = np.zeros((len(texts), len(REPEATS)), np.float32)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    same = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    out[:, 0] = np.bincount(text[1:][same].astype(np.int64), minlength=len(texts)) / np.maximum(counts, 1)
    for column, (flat, runs) in ((1, (hashes, counts)), (2, shingles(hashes, counts, 3))):
        owner = np.repeat(np.arange(len(texts), dtype=np.uint64), runs)
        distinct = np.unique(owner << np.uint64(48) | flat >> np.uint64(16)) >> np.uint64(48)
        out[:, column] = (runs - np.bincount(distinct.astype(np.int64), minlength=len(texts))) / np.maximum(runs, 1)
    return out


def weighted_terms(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of each text with its repetition terms; all zero for an empty text."""
    terms = np.log1p(trigram_counts(texts)).astype(np.float32) * idf
    terms /= np.maximum(np.linalg.norm(terms, axis=1, keepdims=True), 1e-9)
    return np.hstack([terms, REPEAT_WEIGHT * repeat_shares(texts)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def trigram_idf(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Inverse document frequency of each hashed trigram, counted over every document."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(TRIGRAMS, np.int64), 0
        for batch in batches:
            for piece in pieces(batch["text"]):
                total += (trigram_counts(piece) > 0).sum(axis=0)
                rows += len(piece)
        yield pd.DataFrame({"term": np.arange(-1, TRIGRAMS), "documents": np.concatenate([[rows], total])})

    found = (
        docs.select(F.col(text_col).alias("text"))
        .mapInPandas(counts, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
        .set_index("term")["documents"]
        .reindex(range(-1, TRIGRAMS), fill_value=0)
        .to_numpy()
    )
    return np.log((1 + found[0]) / (1 + found[1:])).astype(np.float32) + 1


def fit(texts: pd.DataFrame, idf: np.ndarray, shares: dict[int, float]) -> Model:
    """A model whose voters are ``texts`` (``text``, ``label`` 0 or 1); ``shares`` are the labels' shares in the corpus."""
    votes = texts["label"].to_numpy(np.float32)
    if not len(texts):
        return Model(idf, np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), votes, votes)
    terms = np.vstack([weighted_terms(piece, idf) for piece in pieces(texts["text"])])
    # The leading right singular vectors, by randomised subspace iteration.
    axes = np.linalg.qr(terms.T @ np.random.default_rng(7).normal(size=(len(terms), min(DIMENSIONS, len(terms)))))[0]
    for _ in range(4):
        axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
    latent = axes.astype(np.float32)
    worth = np.array([shares[int(x)] / max(1, (votes == x).sum()) for x in votes], np.float32)
    return Model(idf, latent, _unit(terms @ latent), votes, worth)


def learn(docs: DataFrame, labelled: DataFrame, text_col: str = "text") -> Model:
    """A model whose IDF covers all ``docs`` and whose voters are a bounded sample of ``labelled`` (``key``, ``label``, ``text``)."""
    rows = labelled.filter("label IN (0, 1)").withColumn("label", F.col("label").cast("int"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    shares = {label: count / sum(counts.values()) for label, count in counts.items()}
    sample = labelled_sample(rows.filter(F.length("text") <= LONGEST_TEXT), TEXTS_PER_LABEL)
    return fit(sample, trigram_idf(docs, text_col), shares)


def votes(vectors: np.ndarray, model: Model) -> np.ndarray:
    """Weighted share of label 1 among each vector's nearest labelled vectors.

    Equal similarities are all near; a vector without length hears every voter alike.
    """
    cosine = vectors @ model.vectors.T
    k = min(NEIGHBOURS, cosine.shape[1])
    least = np.partition(cosine, -k, axis=1)[:, -k, None]
    weight = np.where(cosine >= least, np.maximum(cosine, 0) ** SHARPNESS + 1e-6, 0) * model.worth
    return (weight @ model.votes) / weight.sum(axis=1)


def score(text: Column, model: Model) -> Column:
    """Probability-like score (0 to 1) of each whole text; higher means label 1 is likelier.

    Null and empty texts get the share of label 1 among all voters; without voters every score is 0.5.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [np.zeros(0)]
            for piece in pieces(texts):
                if len(model.vectors):
                    found.append(votes(_unit(weighted_terms(piece, model.idf) @ model.latent), model))
                else:
                    found.append(np.full(len(piece), 0.5))
            yield pd.Series(np.clip(np.concatenate(found), 0, 1).astype("float64"))

    return scored(text)
