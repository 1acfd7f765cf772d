"""Fuzzy term matching against edit distances, and toxicity on held-out labels."""

import os
import random

from pyspark.sql import functions as F

from absentia.llm.fuzzy_terms import FuzzyTerms
from absentia.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, score string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_edit_distances():
    rng = random.Random(7)
    terms = ["".join(rng.choices("abc", k=n)) for n in (3, 4, 5, 6, 7, 8, 9)]
    found = FuzzyTerms(terms)
    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randrange(1, 11)))
        exact = any(word.startswith(t) for t in terms)
        near = any(distance(word, t) <= (0 if len(t) < 5 else 1 if len(t) < 8 else 2) for t in terms)
        match = found.find(word)
        assert bool(match) == (exact or near), word
        if match:
            assert (match[1] == 0) == exact, word


def test_held_out_labels(spark, small_root):
    root = os.path.join(os.path.dirname(small_root), "sf0.1")  # enough labels to learn rare terms
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_toxicity(docs, learn_toxicity(docs, labels.filter(~held_out)))
    assert scores.count() == docs.count()
    rows = scores.join(labels.filter(held_out & F.col("toxic").isNotNull()), "doc_id").select("toxic", "score").collect()
    toxic, clean = [r.score for r in rows if r.toxic == 1], [r.score for r in rows if r.toxic == 0]
    better = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean) / (len(toxic) * len(clean))
    assert better > 0.9
    assert sum(c >= 0.5 for c in clean) <= 0.05 * len(clean)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", None), (3, "some words", "x"), (3, "some words", "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id bigint, toxic bigint")
    got = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    assert [r.score for r in got] == [0.5] * 4
    assert score_toxicity(docs.limit(0), learn_toxicity(docs, labels)).collect() == []
