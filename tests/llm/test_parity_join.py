"""Links of the parity-sketch join against a comparison of all pairs of shingle sets."""

import random

import numpy as np

from absentia.llm.parity_join import Bands, join_similar, part_keys

from .test_near_duplicates import SCHEMA, brute_force, made_up_documents


def check(spark, rows, width, percent):
    got = join_similar(spark.createDataFrame(rows, SCHEMA).repartition(3), width=width, percent=percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, percent)


def test_groups_equal_all_pairs(spark):
    rows = made_up_documents(seed=11)
    check(spark, rows, 5, 80)
    check(spark, rows, 3, 85)


def test_chain_common_passage_and_long_text(spark):
    """A chain whose ends share little, documents with a common passage, and one very long text with a near copy."""
    rng = random.Random(2)
    words = [f"c{i}" for i in range(260)]
    rows = [(i, " ".join(words[6 * i : 6 * i + 140]), None) for i in range(20)]
    passage = " ".join(f"p{i}" for i in range(60))
    for i in range(100, 160):
        own = " ".join(f"w{rng.randrange(10**6)}" for _ in range(rng.choice([5, 14, 40])))
        rows.append((i, f"{passage} {own}", None))
    long = [f"l{rng.randrange(10**6)}" for _ in range(30_000)]
    rows += [(200, " ".join(long), None), (201, " ".join(long[:25_000]), None), (202, " ".join(long[:18_000]), None)]
    check(spark, rows, 5, 80)


def test_repeated_and_null_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a b c d e f", None), (3, None, None), (4, "A b c d e f", None)]
    got = join_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in got) == [("1", "1"), ("1", "1"), ("3", "3"), ("4", "1"), ("None", "None")]
    assert join_similar(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_sets_always_share_a_key():
    """Pairs exactly at the threshold, of all sizes, made by exchanging shingles or leaving some out."""
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        bands = Bands(percent, 4000)
        for size in [*range(1, 130), 400, 1500, 4000]:
            for _ in range(4):
                union = size
                common = -(-percent * union // 100)
                values = rng.integers(0, 1 << 63, union).astype(np.uint64)
                left = common + int(rng.integers(0, union - common + 1))
                a, b = values[:left], np.concatenate([values[:common], values[left:]])
                if not len(b):
                    continue
                keys, owners = part_keys(np.concatenate([a, b]), np.array([len(a), len(b)]), bands)
                assert np.intersect1d(keys[owners == 0], keys[owners == 1]).size
