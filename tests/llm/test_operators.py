"""Operators on small rows made up for the tests, odd ones included."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    lm_scoring,
    near_dedup,
    quality,
)

SCHEMA = "doc_id long, text string, lang string, digest string, keep_id long"
WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("n", "st", "rd")]
ODD_TEXTS = [None, "", " ", "  a  b \n\n c\t", "naïve 日本語 🎉🎉 <|endoftext|>", "\x00\x1c a\x7f", "don't I'LL 1234 ½ ٣", "x" * 50_000]


def prose(seed: int, n: int = 80) -> list[str]:
    return [WORDS[(seed * 7919 + i * i * 31 + i * seed) % len(WORDS)] for i in range(n)]


def table(spark, texts, langs=None):
    """Rows with columns whose names the operators also use inside."""
    rows = [(i, text, langs[i] if langs else None, "own", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_equal_texts_keep_their_smallest_id(spark):
    docs = table(spark, ["a  b", "b", "a\t\nb", None, "", " ", "a b"])
    found = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    assert [found[i].keep_id for i in range(7)] == [0, 1, 0, 3, 3, 5, 0]
    assert found[2].group_size == 3 and not found[2].kept and found[5].kept
    assert found[6].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5]
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 200)
    edited = [*base[:100], "new", *base[101:]]
    other = [*base[:60], *prose(11, 140)]
    texts = [" ".join(base), " ".join(edited).upper() + "!", " ".join(other), None, "", "two words", "Two, words"]
    docs = table(spark, texts)

    def counted(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    def jaccard(a, b):
        return len(counted(a) & counted(b)) / len(counted(a) | counted(b))

    assert jaccard(base, edited) >= 0.8 > jaccard(base, other)
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5}
    assert near_dedup.near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_dedup.without_near_duplicates(docs).columns == docs.columns


def test_a_benchmark_item_is_found_inside_a_long_text(spark):
    item = prose(5, 30)
    texts = [" ".join(prose(8, 3000) + item + prose(9, 3000)), " ".join(item[:10]), None, ""]
    items = spark.createDataFrame([(1, " ".join(item).title() + "."), (1, " ".join(item).title() + "."), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.contained_items(table(spark, texts), items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(0, 1, 1.0)]
    assert decontamination.contained_items(table(spark, texts), items.limit(0)).count() == 0
    assert sorted(r.doc_id for r in decontamination.without_benchmark_items(table(spark, texts), items).collect()) == [1, 2, 3]


def test_license_notices_are_recognised_by_their_sentences(spark):
    wrapped = (
        "# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and\n"
        '# associated documentation files (the "Software"), to deal in the Software without restriction, including\n'
        "# without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "# copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the\n"
        "# following conditions:"
    )
    texts = [wrapped, "text\nLicensed under CC BY-NC 4.0\nmore", "a licence is needed", None, "Released under the MIT License. Released under the MIT License."]
    found = {r.doc_id: r for r in license_scan.licenses(table(spark, texts)).collect()}
    assert [found[i].licenses for i in range(5)] == [["MIT"], ["CC-BY-NC-4.0"], [], [], ["MIT"]]
    assert found[4].sentences == ["MITRef", "MITRef"]


def test_names_versions_and_narrow_columns_dont_hide_a_license(spark):
    wording = dict(license_scan.LICENSE_SENTENCES)
    bsd = ". ".join(wording[x] for x in ("BSDRedistribute", "BSDSource", "BSDBinary", "BSDEndorse"))
    gnu = "# Foo is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    cases = [
        (bsd.replace("{name}", "Google Inc."), ["BSD-3-Clause"]),
        (gnu.format("General", 3), ["GPL-3.0-or-later"]),
        (gnu.format("Lesser General", 2.1), ["LGPL-2.1-or-later"]),
        (gnu.format("Affero General", 3), ["AGPL-3.0-or-later"]),
        ("Foo is released under the MIT License.", ["MIT"]),
        ("Foo is not released under the MIT License.", []),
        (wording["ISCGrant"], ["ISC"]),
        (wording["BoostGrant"] + ":", ["BSL-1.0"]),
        (wording["EPL1Ref"], ["EPL-1.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("\n * ".join(wording["MITGrant"].split()), ["MIT"]),
    ]
    found = license_scan.licenses(table(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [licenses for _, licenses in cases]


def test_byte_tokens_equal_the_tokenizer_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, " ".join(prose(1))]
    with open(path, "rb") as file:
        content = file.read()
    docs = table(spark, texts).withColumn("ids", byte_bpe.encode(F.col("text"), content))
    docs = docs.withColumn("decoded", byte_bpe.decode(F.col("ids"), content)).withColumn("both", byte_bpe.round_trip(F.col("text"), content))
    for row in docs.collect():
        text = row.text or ""
        assert row.ids == row.both.ids == known.encode_ordinary(text)
        assert row.decoded == row.both.decoded == text.encode()


def test_languages_are_told_apart_on_unseen_texts_and_within_one(spark):
    syllables = {"one": ["thin", "shor", "whel"], "two": ["ción", "ador", "illa"]}
    def text(lang, seed):
        parts = syllables[lang]
        return " ".join(parts[(seed + i) % 3] + parts[(seed * i) % 3] for i in range(60))

    langs = [("one", "two")[i % 2] for i in range(40)]
    docs = table(spark, [text(lang, i) for i, lang in enumerate(langs)], langs)
    model = language_id.learn(docs)
    unseen = [text("one", 101), text("two", 102), text("one", 103) + " " + text("two", 104), None, "", "12 34", "½ ² ① Ⅷ"]
    found = table(spark, unseen).select("doc_id", language_id.identify(F.col("text"), model).alias("p")).orderBy("doc_id").collect()
    assert [r.p.language for r in found[:2]] == ["one", "two"]
    assert found[2].p.run_languages == ["one", "two"] and abs(found[2].p.run_words[0] - 60) <= 3
    assert [(r.p.language, r.p.score) for r in found[3:]] == [("und", 0.0)] * 4
    nothing = language_id.learn(docs.limit(0))
    assert table(spark, ["text"]).select(language_id.identify(F.col("text"), nothing).alias("p")).first().p.language == "und"


def test_quality_votes_and_language_model_scores_follow_the_labels(spark):
    good = [" ".join(prose(i)) for i in range(30)]
    bad = ["!! ".join(prose(i)[:4] * 20).upper() for i in range(30)]
    docs = table(spark, good + bad + [None, ""])
    labels = docs.filter("doc_id % 3 != 0 AND doc_id < 60").select(F.col("doc_id").alias("key"), (F.col("doc_id") < 30).cast("int").alias("label"), "text")
    model = quality.learn(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(F.col("text"), model).alias("s")).collect()}
    assert min(scores[i] for i in range(0, 30, 3)) > 0.7 > max(scores[i] for i in range(30, 60, 3))
    assert 0 <= scores[60] <= 1 and scores[60] == scores[61]
    empty = quality.learn(docs.limit(0), labels.limit(0))
    assert docs.limit(1).select(quality.score(F.col("text"), empty).alias("s")).first().s == 0.5

    likeness = {r.doc_id: r for r in lm_scoring.cross_entropy(docs, docs.filter("doc_id < 30 AND doc_id % 3 != 0")).collect()}
    assert min(likeness[i].score for i in range(0, 30, 3)) > max(likeness[i].score for i in range(30, 60))
    assert likeness[0].tokens == len(prose(0)) + 1 and likeness[60].tokens == likeness[61].tokens == 1


@pytest.mark.parametrize("groups", [1, lm_scoring.LEAST_GROUPS])
@pytest.mark.parametrize("one_in", [1, 20, lm_scoring.FREQUENT])
def test_losses_equal_a_plain_bigram_model_in_any_script(spark, monkeypatch, one_in, groups):
    """However few words and bigrams count as frequent, the models hold all of them."""
    monkeypatch.setattr(lm_scoring, "FREQUENT", one_in)
    monkeypatch.setattr(lm_scoring, "LEAST_GROUPS", groups)
    rare = [chr(0x4E00 + i) for i in range(400)]
    split = [["a", "b", ",", "a", "b"], ["a", "c"], rare[:200], rare[200:] + rare[200:], [], ["a", "c"]]
    texts = ["a b, a  b", "a c", "".join(rare[:200]), "".join(rare[200:] * 2), None, "a c"]
    docs = table(spark, texts)
    docs = docs.union(docs.filter("doc_id = 1"))
    split = [*split, split[1]]
    target = [0, 2]
    everything = [*range(7)]
    words = {x for text in split for x in text} | {""}

    def pairs_of(k):
        return list(zip(["", *split[k]], [*split[k], ""], strict=True))

    tokens = sum(len(pairs_of(k)) for k in everything)
    scale = sum(len(split[k]) + 1 for k in target) / tokens

    def loss(k, chosen, scale):
        """Of text ``k`` by a plain model of the other chosen texts."""
        pairs = Counter(p for i in chosen if i != k for p in pairs_of(i))
        single = Counter(p[1] for p in pairs.elements())

        def one(a, b):
            alone = (single[b] * scale + lm_scoring.LEAST_COUNT) / (single.total() * scale + lm_scoring.LEAST_COUNT * len(words))
            before = sum(n for p, n in pairs.items() if p[0] == a) * scale
            return -math.log((pairs[a, b] * scale + lm_scoring.SMOOTHING * alone) / (before + lm_scoring.SMOOTHING))

        return sum(one(a, b) for a, b in pairs_of(k)) / len(pairs_of(k))

    found = lm_scoring.cross_entropy(docs, docs.filter(F.col("doc_id").isin(target))).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == [0, 1, 1, 2, 3, 4, 5]
    for r in found:
        assert r.tokens == len(split[r.doc_id]) + 1
        assert r.target_loss == pytest.approx(loss(r.doc_id, target, 1), abs=1e-5)
        assert r.background_loss == pytest.approx(loss(r.doc_id, everything, scale), abs=1e-5)
    assert lm_scoring.cross_entropy(docs.limit(0), docs).count() == 0


def test_texts_like_the_targets_score_as_the_targets_do(spark):
    """Half of the good texts are targets; the other half must not be told apart from them, bad texts must."""
    good = [" ".join(prose(i, 60)[:40] + WORDS[:20]) for i in range(40)]
    bad = [" ".join(f"{word}%%" for word in prose(i + 50, 60)) for i in range(40)]
    docs = table(spark, [*good, *bad])
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy(docs, docs.filter("doc_id < 40 AND doc_id % 2 = 0")).collect()}
    targets, others, worst = (np.median([scores[i] for i in ids]) for ids in (range(0, 40, 2), range(1, 40, 2), range(40, 80)))
    assert others > worst and abs(targets - others) < 0.2 * (others - worst)


def test_shingles_of_both_implementations_agree_on_words(spark):
    from marketlake.llm.hashing import shingles, word_hashes
    from marketlake.llm.shingles import shingle_hashes

    texts = ["One, two—three four five six", "a b", "", "é É é É é É é"]
    hashes, counts = word_hashes(texts)
    _, runs = shingles(hashes, counts, 5)
    native = [r.n for r in table(spark, texts).orderBy("doc_id").select(F.size(shingle_hashes(F.col("text"))).alias("n")).collect()]
    assert runs.tolist() == native == [max(0, len(re.findall(r"\w+", x)) - 4) for x in texts]
