"""Source mixing: targets by hand, words taken near them, stable reruns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from absentia.llm.mixing import apply_mix, mix_sources

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, size string"


def targets(sizes, weights=(1, 2, 3), most=3.0):
    """Shares by weight with a ceiling; sources by code point, null last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in order if s not in fixed]
        left, by = total - sum(fixed.values()), sum(weight[s] for s in rest)
        above = [s for s in rest if left * weight[s] / by > most * sizes[s]]
        if not above:
            return fixed | {s: left * weight[s] / by for s in rest}
        fixed |= {s: most * sizes[s] for s in above}


def made_up_documents():
    rng = random.Random(4)
    rows = []
    for source, n in (("b", 700), ("a", 40), (None, 90), ("Z", 12), ("ä", 300)):
        for _ in range(n):
            text = " ".join(["w"] * rng.choice([1, 5, 30, 31, 200]))
            rows.append((len(rows), text, source, len(text), "x"))
    return rows + [(5000, None, "a", None, None), (5001, "", "only empty", 0, None), (5002, " \n", None, 2, None)]


def test_words_taken_come_near_the_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = Counter(), Counter()
    for doc, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    want = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 1
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)


def test_mix_holds_whole_texts_as_often_as_was_decided(spark):
    rows = [(i, text and text.replace("w w", "w\nw"), *rest) for i, text, *rest in made_up_documents()]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = apply_mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(tuple(r) for r in mixed.collect())
    assert set(copies) <= set(rows)
    by_id, in_part = {row[0]: n for row, n in copies.items()}, Counter()
    key = F.xxhash64("doc_id", "text")
    decided = mix_sources(docs.withColumn("key", key), "key").withColumnRenamed("doc_id", "key")
    for r in docs.select("doc_id", key.alias("key")).join(decided, "key").collect():
        whole, part = divmod(r.taken, r["size"]) if r["size"] else (0, 0)
        assert by_id.get(r.doc_id, 0) in ({whole, whole + 1} if part else {whole})
        in_part[r.source] += part > 0
    assert max(in_part.values()) == 1


def test_part_of_a_document_is_the_chance_of_a_copy(spark):
    docs = spark.createDataFrame([(1, "a\nb c d", "a", 7, None), (2, "e f\ng h", "b", 7, None)], SCHEMA)  # 8/3 and 16/3 words wanted
    drawn = [Counter(r.text for r in apply_mix(docs, seed=seed).collect()) for seed in range(12)]
    assert {n for c in drawn for n in (c["a\nb c d"],)} == {0, 1}
    assert {n for c in drawn for n in (c["e f\ng h"],)} == {1, 2}


def test_empty_table_and_empty_texts(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    got = mix_sources(spark.createDataFrame([(1, None, None, None, None)], SCHEMA)).collect()
    assert [(r.doc_id, r["size"], r.target, r.taken) for r in got] == [(1, 0, 0.0, 0)]
    assert apply_mix(spark.createDataFrame([], SCHEMA)).collect() == []
