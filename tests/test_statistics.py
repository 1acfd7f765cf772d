"""Statistics that a plain formula gets wrong: constant columns, gaps, lopsided groups."""

import math

import numpy as np
import pytest

from absentia.operators.stats import box_stats, correlation_matrix


def test_constant_columns_have_no_correlation(spark):
    rows = [(math.log(6), float(i), 1e9 + i % 7, None if i % 3 else 2.5) for i in range(1000)]
    df = spark.createDataFrame(rows, "constant double, line double, far double, gaps double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, df.columns).collect()}
    assert len(got) == 16
    assert all(r is None for pair, r in got.items() if {"constant", "gaps"} & set(pair))
    assert got["line", "line"] == got["far", "far"] == 1.0
    want = np.corrcoef([r[1] for r in rows], [r[2] for r in rows])[0, 1]
    assert got["line", "far"] == got["far", "line"] == pytest.approx(want, abs=1e-9)


def test_correlation_uses_shared_rows_only(spark):
    rows = [(1.0, 5.0), (2.0, None), (3.0, 9.0), (None, 1.0), (4.0, 2.0)]
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(spark.createDataFrame(rows, "a double, b double"), ["a", "b"]).collect()}
    assert got["a", "b"] == pytest.approx(np.corrcoef([1, 3, 4], [5, 9, 2])[0, 1])


def test_box_of_a_group_with_most_rows(spark):
    rows = [("large" if i % 10 else "small", float(i % 13 if i % 50 else 500), None) for i in range(4000)]
    got = box_stats(spark.createDataFrame(rows, "g string, v double, none double"), ["v", "none"], "g").collect()
    assert [(r.g, r.column_name) for r in sorted(got)] == [("large", "v"), ("small", "v")]
    for r in got:
        x = np.array([v for g, v, _ in rows if g == r.g])
        q1, median, q3 = np.percentile(x, [25, 50, 75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert (r.n, r.q1, r.median, r.q3) == (len(x), q1, median, q3)
        assert (r.low_whisker, r.high_whisker, r.outliers) == (inside.min(), inside.max(), len(x) - len(inside))
