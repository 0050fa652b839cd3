"""The corpus pipeline on the sample tables, and exact groups against reference SQL."""

import os

import duckdb
import pytest

import corpus_pipeline
from marketlake.llm import exact_dedup, queries


def test_every_stage_keeps_the_columns_and_only_drops_rows(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == columns, name
    tokens = corpus_pipeline.run(spark, sf0001)
    assert 0 < tokens.count() <= rows
    assert tokens.filter("NOT round_trip OR n_tokens != size(token_ids)").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_exact_groups_equal_reference_sql(spark, sf0001, folder):
    path = os.path.join(os.path.dirname(sf0001), folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    wanted = con.execute(exact_dedup.DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, queries.exact_duplicates(spark, path).collect())) == sorted(wanted)


def test_texts_of_several_learned_languages_stay_and_unlearned_ones_go(spark, sf0001):
    # Made-up languages, each with its own syllables.
    syllables = {"one": ["thin", "shor", "whel"], "two": ["cion", "ador", "illa"], "three": ["kje", "sky", "fjo"], "none": ["zub", "qax", "vuv"]}

    def text(lang, seed, n):
        parts = syllables[lang]
        return " ".join(parts[(seed + i) % 3] + parts[(seed * i + i // 3) % 3] for i in range(n))

    rows = [(i, text(lang, i, 60), lang) for i, lang in enumerate(["one", "two", "three"] * 20)]
    mixed = " ".join([text("one", 101, 40), text("two", 102, 35), text("three", 103, 25)])
    rows += [(100, mixed, None), (101, text("none", 5, 60), None), (102, "12 34", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, sf0001).collect()}
    assert kept == {*range(60), 100}
