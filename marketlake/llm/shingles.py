"""Word shingles as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits of ``text`` in order; an empty array for null or wordless text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash for each run of ``size`` words, repeats included; empty when there are fewer words.

    Words are hashed once and shingles combine the word hashes, which costs half of hashing word slices.
    """
    hashes = F.transform(words(text), lambda word: F.xxhash64(word))
    return F.transform(
        F.array(hashes),
        lambda w: F.when(
            F.size(w) >= size,
            F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[w[i + k] for k in range(size)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )[0]
