"""Highest inner products against a comparison with every vector."""

import math
import random

from absentia.llm.nearest_vectors import highest_inner_products

SCHEMA = "vec_id bigint, embedding array<double>, score string"


def brute_force(rows, k):
    usable = {}
    for vec, x, _ in rows:
        if vec is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            usable[vec] = [math.floor(1024 * v) for v in x]
    out = []
    for q in usable:
        if q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(usable[q], x)), vec) for vec, x in usable.items() if vec != q]
            out += [(q, rank, vec, -score) for rank, (score, vec) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def search(spark, rows, k):
    found = highest_inner_products(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 5 = 0", k)
    return sorted(tuple(r) for r in found.collect())


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, rng.choice([0.1, 1, 4])) for _ in range(6)], None) for i in range(400)]
    rows += [(400 + i, rows[i % 3][1], "copy") for i in range(60)]
    rows += [
        (900, None, None), (905, [1.0, None, 0.0, 0.0, 0.0, 0.0], None), (910, [float("nan")] * 6, None),
        (915, [float("inf")] + [0.0] * 5, None), (920, [0.0] * 6, None), (None, [1.0] * 6, None),
    ]
    assert search(spark, rows, 10) == brute_force(rows, 10)


def test_vectors_of_unequal_length_and_repeated_rows(spark):
    """Half of the vectors are ten times as long as the others; some rows, queries too, occur many times."""
    rng = random.Random(8)
    rows = []
    for i in range(500):
        x = [rng.gauss(0, 1) for _ in range(8)]
        length = math.sqrt(sum(v * v for v in x)) * (1 if i % 2 else 10)
        rows.append((i, [v / length for v in x], None))
    assert search(spark, rows + rows[:40] * 15, 10) == brute_force(rows, 10)


def test_fewer_candidates_than_asked_for(spark):
    rows = [(0, [1.0, 2.0], None), (1, [0.5, 0.5], None), (2, [-1.0, 0.0], None)]
    assert search(spark, rows, 10) == brute_force(rows, 10)
    assert search(spark, rows[:1], 10) == []


def test_empty_table_and_no_queries(spark):
    assert search(spark, [], 10) == []
    assert search(spark, [(1, [1.0], None), (2, [1.0], None)], 10) == []
