"""Effect of repeated raw rows, and safety margins, against plain-Python versions on built rows."""

from __future__ import annotations

import math
import random

import pytest

from absentia.operators.columns import KEYS, NUMERIC_FEATURES
from absentia.plans import repeats, validation
from absentia.sources.tables import RawTables


def copy_tables(spark, root, folder, again):
    """A copy of the raw tables in which the first rows of the tables in ``again`` occur twice."""
    tables = RawTables(spark, root)
    for name in ("player_injuries", "player_performances", "player_profiles"):
        rows = tables.table(name)
        copies = rows.orderBy(*rows.columns).limit(40) if name in again else rows.limit(0)
        rows.union(copies).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_no_change_without_repeated_rows(spark, small_root, tmp_path):
    tables = RawTables(spark, small_root)
    for name in ("player_injuries", "player_performances", "player_profiles"):
        tables.table(name).distinct().write.parquet(f"{tmp_path}/{name}.parquet")
    rows = repeats.repeated_row_impact(spark, str(tmp_path)).collect()
    assert [r.column_name for r in rows] == list(NUMERIC_FEATURES)
    assert all(r.changed_rows == 0 and math.isclose(r.given_mean, r.distinct_mean, abs_tol=1e-12) for r in rows)


def test_repeated_rows_show(spark, small_root, tmp_path):
    root = copy_tables(spark, small_root, tmp_path, {"player_performances"})
    rows = {r.column_name: r for r in repeats.repeated_row_impact(spark, root).collect()}
    assert rows["nb_in_group"].changed_rows > 0 and rows["nb_in_group"].given_mean > rows["nb_in_group"].distinct_mean


def test_repeated_profile_stops_the_job(spark, small_root, tmp_path):
    root = copy_tables(spark, small_root, tmp_path, {"player_profiles"})
    first = RawTables(spark, small_root).profiles.agg({"player_id": "min"}).first()[0]
    with pytest.raises(ValueError, match=rf"more than once: {first}\b"):
        repeats.repeated_row_impact(spark, root)


def test_changes_of_hand_made_tables(spark):
    schema = "player_id bigint, season_id int, " + ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    table = lambda rows: spark.createDataFrame([(k, 2020, *[v] * len(NUMERIC_FEATURES)) for k, v in rows], schema)
    got = repeats.column_changes(
        table([(1, 1.0), (2, None), (3, 5.0), (4, None)]), table([(1, 1.0000001), (2, None), (3, None), (5, 2.0)])
    ).collect()
    assert len(got) == len(NUMERIC_FEATURES) and {r.changed_rows for r in got} == {3}
    assert {r.given_mean for r in got} == {3.0}


def test_margins_equal_sorted_lists(spark):
    rng = random.Random(11)
    sizes = {"Defender": (200, 90), "Goalkeeper": (8, 5), "Midfield": (9, 0), "Attack": (0, 7)}
    rows = []
    for group, counts in sizes.items():
        for split, n in zip(("validation", "test"), counts):
            rows += [(len(rows) + i, 2020, split, group, float(rng.randint(-20, 60))) for i in range(n)]
    rows += [(90000 + i, 2010, "train", "Defender", 1e6) for i in range(50)]
    schema = f"{KEYS[0]} bigint, {KEYS[1]} int, split string, position_group string, excess double"
    got = {r.position_group: tuple(r)[1:] for r in validation.safety_margins(spark.createDataFrame(rows, schema)).collect()}
    want = {}
    for group, (n, later) in sizes.items():
        if n:
            ordered = sorted(r[4] for r in rows if r[2:4] == ("validation", group))
            k = -(-9 * (n + 1) // 10)
            margin = ordered[k - 1] if k <= n else None
            inside = [r[4] <= margin for r in rows if r[2:4] == ("test", group)] if margin is not None else []
            want[group] = (n, margin, later, sum(inside) / len(inside) if inside else None)
    assert got == want


def test_every_feature_row_gets_its_upper_forecast(spark, small_root, tmp_path):
    margins = {r.position_group: r.margin_days for r in validation.forecast_safety_margins(spark, small_root, f"{tmp_path}/upper").collect()}
    written = spark.read.parquet(f"{tmp_path}/upper").collect()
    assert margins and len({(r.player_id, r.season_id) for r in written}) == len(written) > 0
    for r in written:
        margin = margins.get(r.position_group)
        assert (r.upper_days is None) if margin is None else r.upper_days >= margin - 1e-9
