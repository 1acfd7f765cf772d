"""Language identification: accuracy on documents held out of the learning, and odd rows."""

from pyspark.sql import functions as F
from absentia.llm.language import PROFILE, identify_language, learn_profiles, ranked_grams, with_known_language

SCHEMA = "doc_id bigint, text string, lang string, score string"


def test_held_out_accuracy(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = learn_profiles(docs.filter(~held_out))
    found = identify_language(docs.filter(held_out), profiles).filter("lang_pred <> 'und'")
    right, n = found.join(docs, "doc_id").filter("lang is not null").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 20 and right > 0.9


def test_distance_to_each_profile_is_added_up_place_by_place(spark):
    labelled = spark.createDataFrame([(1, "abab abab cab", "one", ""), (2, "bcb bcb dcb acd", "two", "")], SCHEMA)
    profiles = learn_profiles(labelled)
    texts = ["abc abc dab", "bcd cab", "dd dd", "a"]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), profiles).collect()}
    for i, text in enumerate(texts):
        apart = {}
        for lang, profile in profiles.items():
            places = [abs(k - profile.index(g)) if g in profile else PROFILE for k, g in enumerate(ranked_grams(text)[0].tolist())]
            apart[lang] = sum(places)
        best = min(sorted(apart), key=apart.get)
        assert got[i].lang_pred == best
        assert abs(got[i].score - (1 - min(apart.values()) / max(apart.values()))) < 1e-12


def test_sample_of_a_large_language(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "'the house and the river' as text", "if(id < 5, 'rare', 'large') as lang")
    assert set(learn_profiles(docs, sample=20)) == {"rare", "large"}


def test_odd_rows(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate([
        ("the house and the river that flows there", "en"), ("das Haus und der Fluss der dort ist", "de"),
        (None, "en"), ("", "de"), ("12 + 34 = ?!", None), ("the river " * 20_000, None), ("a", None),
    ])]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = learn_profiles(docs)
    assert set(profiles) == {"de", "en"}
    got = {r.doc_id: r for r in identify_language(docs, profiles).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = with_known_language(docs, profiles)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 5, 6]
    assert {r.doc_id: r.lang for r in kept.collect() if r.doc_id < 6} == {0: "en", 1: "de", 5: "en"}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn_profiles(empty) == {}
    assert identify_language(empty, {}).collect() == []
    got = identify_language(spark.createDataFrame([(1, "some text", None, None)], SCHEMA), {}).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]
