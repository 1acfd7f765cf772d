"""Periods of absence and recurrences against plain-Python versions on built spells, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from absentia.plans import absences
from absentia.plans.pipeline import FeaturePipeline

from .compare import assert_same

D = dt.date
SCHEMA = "player_id bigint, season_id int, injury_group string, from_date date, end_date date, days_missed double"


def built_spells():
    """Spells that touch, nest, repeat, lack an end or end too early; player 9 holds most rows."""
    rows = [
        (1, 2019, "muscle", D(2020, 1, 1), D(2020, 1, 10), 9.0),
        (1, 2019, "tendon", D(2020, 1, 10), D(2020, 1, 12), 2.0),  # shares the last day
        (1, 2019, "muscle", D(2020, 1, 13), D(2020, 1, 13), 0.0),  # the day after: a new period
        (1, 2019, "muscle", D(2020, 1, 13), D(2020, 1, 13), 0.0),  # exact repeat
        (2, 2019, "muscle", D(2020, 1, 1), D(2020, 6, 1), 152.0),
        (2, 2019, "muscle", D(2020, 2, 1), D(2020, 2, 3), 2.0),  # inside the one before
        (2, 2020, "muscle", D(2020, 5, 30), None, 10.9),  # no end: ten days
        (2, 2020, "muscle", D(2020, 8, 30), D(2020, 8, 29), 5.0),  # ends before it starts
        (2, 2020, "muscle", D(2020, 11, 27), D(2020, 11, 30), 3.0),  # 90 days after that end
        (3, 2020, "muscle", D(2020, 3, 1), None, -3.0),  # no end and negative days
        (3, 2020, "muscle", D(2020, 3, 1), D(2020, 3, 1), 0.0),
        (None, 2020, "muscle", D(2020, 3, 1), D(2020, 3, 9), 8.0),
    ]
    rng = random.Random(5)
    for i in range(900):
        player = 9 if i % 3 else rng.randint(10, 25)
        start = D(2010, 1, 1) + dt.timedelta(days=rng.randint(0, 3600))
        end = rng.choice([None, start + dt.timedelta(days=rng.randint(-2, 40))])
        rows.append((player, start.year, rng.choice(["muscle", "tendon"]), start, end, float(rng.randint(0, 30)) + 0.5))
    return rows


def last_day(row):
    return row[4] or row[3] + dt.timedelta(days=int(row[5]))


def test_periods_equal_days_coloured_one_by_one(spark):
    rows = built_spells()
    got = absences.merged_absences(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want = []
    for player in {r[0] for r in rows if r[0]}:
        spells = [r for r in rows if r[0] == player and last_day(r) >= r[3]]
        covered = sorted({r[3].toordinal() + k for r in spells for k in range((last_day(r) - r[3]).days + 1)})
        # Touching periods stay apart unless a spell covers both sides of the seam.
        joined = {r[3].toordinal() + k for r in spells for k in range(1, (last_day(r) - r[3]).days + 1)}
        starts = [d for d in covered if d not in joined]
        for start, following in zip(starts, [*starts[1:], 10**9]):
            end = max(d for d in covered if d < following)
            inside = [r for r in spells if start <= r[3].toordinal() <= end]
            want.append((player, D.fromordinal(start), D.fromordinal(end), end - start, len(inside), sum(r[5] for r in inside)))
    assert sorted(tuple(r) for r in got) == sorted(want)


@pytest.mark.parametrize("window", [0, 7, 90])
def test_recurrences_equal_all_pairs(spark, window):
    rows = built_spells()
    got = absences.season_recurrences(spark.createDataFrame(rows, SCHEMA).repartition(4), window).collect()
    want = {}
    for r in {r[:5] for r in rows}:
        again = any(
            o[0] == r[0] and r[0] is not None and o[2] == r[2] and o[3] < r[3] and o[4] and 0 <= (r[3] - o[4]).days <= window
            for o in rows
        )
        n, before = want.get(r[:3], (0, False))
        want[r[:3]] = (n + 1, before or again)
    assert {(r.player_id, r.season_id, r.injury_group): (r.spells, r.recurrent) for r in got} == want


def test_lift_of_hand_made_seasons(spark):
    seasons = spark.createDataFrame(
        [(1, 2019, "muscle", 2, True), (2, 2019, "muscle", 1, False), (3, 2019, "muscle", 3, False),
         (1, 2019, "tendon", 1, False), (4, 2019, "bone", 1, True), (5, 2019, "back", 1, False)],
        "player_id bigint, season_id int, injury_group string, spells bigint, recurrent boolean",
    )
    predictions = spark.createDataFrame(
        [(1, 2019, 30.0), (2, 2019, 10.0), (3, 2019, 99.0), (4, 2019, 8.0)],
        "player_id bigint, season_id int, predicted_days_missed double",
    )
    got = {r[0]: tuple(r)[1:] for r in absences.risk_lift(seasons, predictions).collect()}
    assert got == {
        "muscle": (1, 1, 30.0, 10.0, 3.0), "tendon": (0, 1, None, 30.0, None), "bone": (1, 0, 8.0, None, None),
    }


def test_periods_match_reference_sql(spark, small_root):
    assert_same(absences.absence_periods(spark, small_root), absences.ABSENCE_PERIODS_SQL, small_root)


def test_recurrences_match_reference_sql(spark, small_root):
    spells = FeaturePipeline(spark, small_root).spells
    assert_same(absences.season_recurrences(spells), absences.SEASON_RECURRENCES_SQL, small_root)


def test_risk_lift_runs_over_all_groups(spark, small_root):
    rows = absences.recurrence_risk_lift(spark, small_root).collect()
    assert rows and all(r.recurrent_rows + r.single_rows > 0 for r in rows)
