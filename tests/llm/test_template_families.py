"""Near duplicates within one template filled in many ways, against comparing all texts with all."""

from itertools import combinations

import numpy as np

from marketlake.llm import near_dedup

FILLED, PAIRS = 240, 30


def family() -> list[str]:
    """Made-up texts of one template with a few words of their own; the first ones have an edited copy each."""
    rng = np.random.default_rng(5)
    template = [f"form{i}" for i in range(400)]
    own = [[f"fill{rng.integers(10**9)}" for _ in range(rng.integers(11, 15))] for _ in range(FILLED)]
    copies = [[*words[:5], "edited", *words[6:]] for words in own[:PAIRS]]
    return [" ".join([*template[:200], *words, *template[200:]]) for words in own + copies]


def brute_force_groups(texts: list[str], weights: np.ndarray) -> list[int]:
    names = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if names[a] != names[b] and near_dedup.similarity(texts[a], texts[b], weights) >= near_dedup.SIMILARITY:
            low, high = sorted((names[a], names[b]))
            names = [low if name == high else name for name in names]
    return names


def test_copies_within_a_template_are_found(spark):
    texts = family()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    expected = brute_force_groups(texts, near_dedup.document_weights(docs))
    assert len(set(expected)) > FILLED / 2  # most texts of the family are no near duplicates
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2) if expected[a] == expected[b]]
    assert len(linked) >= PAIRS
    assert sum(found[a] == found[b] for a, b in linked) >= 0.97 * len(linked)
    assert all(expected[i] == expected[group] for i, group in found.items())


def test_edited_copies_of_one_text_are_one_group(spark):
    """Each made-up copy is like the original, but few are like each other."""
    rng = np.random.default_rng(3)
    original = [f"word{i}" for i in range(400)]
    texts = [" ".join(original)]
    for _ in range(400):
        copy = original.copy()
        for at in rng.choice(80, 8, replace=False) * 5:
            copy[at] = f"edit{rng.integers(10**9)}"
        texts.append(" ".join(copy))
    others = [" ".join(f"other{rng.integers(10**9)}" for _ in range(100)) for _ in range(9000)]
    docs = spark.createDataFrame(list(enumerate(texts + others)), "doc_id long, text string").repartition(8)
    weights = near_dedup.document_weights(docs)
    alike = [i for i, text in enumerate(texts) if near_dedup.similarity(texts[0], text, weights) >= near_dedup.SIMILARITY]
    assert len(alike) > 300
    assert np.mean([near_dedup.similarity(texts[i], texts[i + 1], weights) >= near_dedup.SIMILARITY for i in range(1, 400)]) < 0.1
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert all(found[i] == 0 for i in alike)
    assert all(found[i] == i for i in range(len(texts), len(texts + others)))
