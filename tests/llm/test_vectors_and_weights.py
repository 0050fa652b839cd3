"""Vector searches and importance resampling against brute force, on small rows made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from marketlake.llm import hard_negatives, importance, nearest

VECTORS = "vec_id long, embedding array<double>, label int, score double, block string, least string"
#: Vectors that take no part: null, empty, with a null, infinite or undefined component, and too short.
UNUSABLE = [None, [], [None, 1.0] + [0.0] * 10, [math.inf] * 12, [math.nan] * 12, [1.0, 2.0]]


def vector_table(spark, vectors, labels=None):
    """Rows with columns whose names the searches also use inside."""
    labels = labels or [0] * len(vectors)
    rows = [(i, v, label, -1.0, "own", "own") for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows, VECTORS)


def made_up_vectors(n=3000, copies=700, width=12):
    """Clustered vectors, of which nearly a quarter equal each other."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, width))
    vectors = centres[rng.integers(0, 20, n)] + 0.5 * rng.standard_normal((n, width))
    vectors[rng.permutation(n)[:copies]] = vectors[0]
    return vectors


def test_nearest_neighbours_match_brute_force(spark):
    vectors = made_up_vectors()
    table = vector_table(spark, [*vectors.tolist(), *UNUSABLE, [0.0] * 12])
    queries = table.filter("vec_id % 50 = 0 OR vec_id >= 3000")
    found = nearest.nearest_neighbours(table, queries, block_values=6000).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        want = np.lexsort((np.arange(3000), -cosines))[:5]
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
        assert all(math.isclose(r.score, unit[query] @ unit[r.vec_id], abs_tol=1e-9) for r in rows)
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & set(want.tolist()))
    assert len(found) == 300 and hits >= 0.95 * 300


def test_few_vectors_are_all_neighbours(spark):
    table = vector_table(spark, [[1.0, 0.0], [1.0, 1.0], [2.0, 0.0], None])
    found = nearest.nearest_neighbours(table, table).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 2), (0, 1), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest.nearest_neighbours(table, table.limit(0)).count() == 0


def test_hard_negatives_match_brute_force(spark):
    vectors = made_up_vectors() / 3
    labels = [int(i % 7 > 3) + int(i % 11 == 0) for i in range(len(vectors))]
    table = vector_table(spark, [*vectors.tolist(), *UNUSABLE, [0.1] * 12], [*labels, *[1] * len(UNUSABLE), None])
    got = hard_negatives.hard_negatives(table, table.filter("vec_id % 100 = 0 OR vec_id >= 3000"), block_values=9000)
    whole, ids, labels = np.floor(vectors * 256).astype(int), np.arange(3000), np.array(labels)
    want = set()
    for anchor in range(0, 3000, 100):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for positive in same:
            within = (30 * scores[positive] <= 100 * scores) & (100 * scores <= 90 * scores[positive])
            other = [i for i in order if labels[i] != labels[anchor] and within[i]][:10]
            want |= {(anchor, positive, n + 1, i, scores[positive], scores[i]) for n, i in enumerate(other)}
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0


def test_importance_resampling_matches_plain_sums(spark):
    words = ["alpha", "Beta", "gamma's", "ünï", "日本語", "x1", "delta"]
    texts = [" ".join(words[(i * k) % 7] for k in range(i % 40)) for i in range(300)] + [None, "", "- !", "beta " * 70_000, "Ａ A\x7fa"]
    target = ["alpha beta", None, "x1 x1 ünï"]
    docs = spark.createDataFrame([(i, t, "own", -1) for i, t in enumerate(texts)], "doc_id long, text string, weight string, place int")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def buckets(text):
        found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return [zlib.crc32(word.encode()) % 10_000 for word in found]

    source, wanted = (Counter(b for text in all_texts for b in buckets(text)) for all_texts in (texts, target))
    n_source, n_wanted = sum(source.values()), sum(wanted.values())
    want = {}
    for i, text in enumerate(texts):
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (n_source + 10_000) / ((source[b] + 1) * (n_wanted + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    long_enough = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][2], i))
    drawn = {i: place + 1 for place, i in enumerate(long_enough[: len(long_enough) // 10])}
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == {i: (*want[i], drawn.get(i)) for i in want}
    assert importance.resample(docs.limit(0), docs).count() == 0


def test_features_are_runs_of_words():
    assert importance.features("One, two\tTHREE".encode(), 2) == ([b"one", b"two", b"three", b"one two", b"two three"], 3)
