"""Fingerprints: edited texts by hand, likeness against full shingle sets."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from absentia.llm.fingerprints import containment, fingerprint, fingerprint_edits, likeness, merge

SCHEMA = "doc_id bigint, text string, fingerprint string"


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def made_up_text(rng, n):
    return " ".join(rng.choice(["é", "ab", "\U0001f600x", "Wort"]) + str(rng.randrange(3000)) for _ in range(n))


def test_edited_texts_and_likeness(spark):
    rng = random.Random(8)
    rows = [(i * 3, made_up_text(rng, rng.choice([0, 1, 4, 20, 60, 3000])), None) for i in range(50)]
    rows += [(-5, None, None), (777, "", None), (778, "ab", None), (779, rows[0][1], None)]
    got = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(rows)
    down = sorted(rows, reverse=True)
    for i, (doc, text, _) in enumerate(down):
        text, other = text or "", down[(i + 1) % len(down)][1] or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        r = got[doc]
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if len(shingles(text)) > 1000:
            assert r.near_edited == pytest.approx(jaccard(text, edited), abs=0.05)
        if text == edited:
            assert r.near_edited == 1
    same = [r.fingerprint for r in got.values() if r.doc_id in (0, 779)]
    assert same[0] == same[1]


@pytest.mark.parametrize("words,mean_error", [((6, 20), 0.2), ((20, 60), 0.1), ((60, 110), 0.06), ((400, 600), 0.03)])
def test_error_by_length_of_text(spark, words, mean_error):
    """Short texts keep few hashes and are compared less exactly; fingerprints stay shorter than the texts."""
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, rng.randrange(*words)), None) for i in range(400)]
    texts = dict(row[:2] for row in rows)
    off, size = [], 0
    for r in fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect():
        text, other = texts[r.doc_id], texts[(r.doc_id - 1) % len(rows)]
        cut = len(text) // 3
        off.append(abs(r.near_edited - jaccard(text, text[: len(text) - cut] + other[:cut])))
        size += len(r.fingerprint)
    assert sum(off) / len(off) < mean_error
    assert size < 0.6 * sum(map(len, texts.values()))


def test_containment_and_merge(spark):
    rng = random.Random(9)
    whole = made_up_text(rng, 6000).split()
    rows = [(" ".join(whole), " ".join(whole[:1500]), " ".join(whole[1500:]))]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(*[fingerprint(F.col(c)).alias(c) for c in "abc"])
    r = df.select(
        containment(F.col("b"), F.col("a")).alias("part"),
        containment(F.col("a"), F.col("b")).alias("whole"),
        likeness(merge(F.col("b"), F.col("c")), F.col("a")).alias("merged"),
    ).first()
    assert r.part == 1.0
    assert r.whole == pytest.approx(0.25, abs=0.07)
    assert r.merged > 0.98


def test_odd_tables(spark):
    assert fingerprint_edits(spark.createDataFrame([], SCHEMA)).collect() == []
    one = fingerprint_edits(spark.createDataFrame([(1, "abc def", None)], SCHEMA)).collect()
    assert [(r.doc_id, r.n_chars, r.near_next) for r in one] == [(1, 7, 1.0)]
    assert one[0].edited_sha256 == hashlib.sha256(b"abc dab").hexdigest()
    repeated = fingerprint_edits(spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "b", None)], SCHEMA))
    assert [r.doc_id for r in repeated.collect()] == [1, 1]
