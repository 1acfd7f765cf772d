"""Recurrence, risk trend, weekly risk shares and per-group top rows against plain-Python versions on built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from absentia.operators.sequence import with_next
from absentia.plans.monitoring import level_shares, recurrence_by_group, risk_trend, spell_recurrences, top_per_group

D = dt.date


def _spells(spark, rows):
    return spark.createDataFrame(
        rows, "player_id bigint, injury_group string, from_date date, end_date date, days_missed double"
    )


def _brute_recurrence(rows, window):
    """Distinct (player, group, start) spells, latest end kept; next start of the same player and group."""
    spells = {}
    for player, group, start, end, _ in rows:
        if player is None:
            continue
        key = (player, group, start)
        if key not in spells or (end is not None and (spells[key] is None or end > spells[key])):
            spells[key] = end
    out = {}
    for (player, group, start), end in spells.items():
        later = [s for (p, g, s) in spells if p == player and g == group and s > start]
        nxt = min(later) if later else None
        gap = (nxt - (end or start)).days if nxt else None
        out[(player, group, start)] = (nxt, gap, gap is not None and gap <= window)
    return out


def test_with_next_matches_brute_force_with_one_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    # One player holds most rows, so its group spans several range partitions.
    for i in range(300):
        rows.append((1, "muscle", D(2010, 1, 1) + dt.timedelta(days=3 * i), None, 1.0))
    for p in range(2, 30):
        for _ in range(rnd.randint(1, 6)):
            start = D(2005, 1, 1) + dt.timedelta(days=rnd.randint(0, 4000))
            rows.append((p, rnd.choice(["muscle", "tendon"]), start, None, 1.0))
    df = _spells(spark, rows).dropDuplicates(["player_id", "injury_group", "from_date"])
    got = with_next(df, ["player_id", "injury_group"], ["from_date"], ["from_date"], partitions=4).collect()
    keys = {(r[0], r[1], r[2]) for r in rows}
    for r in got:
        later = [s for (p, g, s) in keys if p == r.player_id and g == r.injury_group and s > r.from_date]
        assert r.next_from_date == (min(later) if later else None)
    assert len(got) == len(keys)


def test_spell_recurrences_with_odd_rows(spark):
    rows = [
        (1, "muscle", D(2020, 1, 1), D(2020, 1, 10), 9.0),
        (1, "muscle", D(2020, 1, 1), D(2020, 1, 20), 19.0),  # same episode, later end kept
        (1, "muscle", D(2020, 4, 19), D(2020, 5, 1), 12.0),  # 90 days after 20 Jan: counts
        (1, "muscle", D(2020, 8, 1), None, 3.0),  # 92 days after 1 May: does not count
        (1, "muscle", D(2020, 8, 5), D(2020, 8, 6), 1.0),  # end missing above: gap from its start
        (1, "tendon", D(2020, 1, 5), D(2020, 3, 1), 56.0),  # other group, not a follow-up
        (2, "muscle", D(2020, 1, 1), D(2020, 6, 1), 152.0),
        (2, "muscle", D(2020, 2, 1), D(2020, 2, 3), 2.0),  # starts before the previous ends
        (None, "muscle", D(2020, 1, 2), D(2020, 1, 3), 1.0),  # no player: left out
        (None, "muscle", D(2020, 1, 4), D(2020, 1, 5), 1.0),
        (3, "unknown", D(2021, 5, 5), None, 0.0),
        (3, "unknown", D(2021, 5, 5), None, 0.0),  # exact repeat
    ]
    got = {
        (r.player_id, r.injury_group, r.from_date): (r.next_from_date, r.days_to_next, r.recurred)
        for r in spell_recurrences(_spells(spark, rows), 90).collect()
    }
    assert got == _brute_recurrence(rows, 90)
    assert got[(1, "muscle", D(2020, 1, 1))] == (D(2020, 4, 19), 90, True)
    assert got[(2, "muscle", D(2020, 1, 1))] == (D(2020, 2, 1), -121, True)

    by_group = {r.injury_group: r for r in recurrence_by_group(spell_recurrences(_spells(spark, rows), 90)).collect()}
    assert by_group["muscle"].spells == 6
    assert by_group["muscle"].recurrences == 3
    assert by_group["muscle"].mean_days_to_recurrence == pytest.approx((90 + 4 - 121) / 3)
    assert by_group["unknown"].spells == 1 and by_group["unknown"].recurrences == 0
    assert by_group["unknown"].mean_days_to_recurrence is None


def test_risk_trend_pairs_consecutive_scored_seasons(spark):
    rows = [
        (1, 2018, 2.0, "Low"),
        (1, 2019, 30.0, "High"),
        (1, 2022, 10.0, "Medium"),  # gap in seasons: paired with 2019
        (2, 2020, 0.5, "No risk"),  # a single season: no pair
        (3, 2020, 5.0, "Low"),
        (3, 2021, 5.0, "Low"),  # no change: not rising
    ]
    df = spark.createDataFrame(rows, "player_id bigint, season_id int, predicted_days_missed double, risk_level string")
    got = {(r.player_id, r.season_id): r for r in risk_trend(df).collect()}
    assert set(got) == {(1, 2019), (1, 2022), (3, 2021)}
    assert got[(1, 2022)].previous_season_id == 2019
    assert got[(1, 2022)].change_days == pytest.approx(-20.0)
    assert got[(1, 2019)].rising and not got[(1, 2022)].rising and not got[(3, 2021)].rising
    assert got[(1, 2019)].previous_risk_level == "Low"


def test_level_shares(spark):
    rows = [("w1", "Low")] * 3 + [("w1", "High")] + [("w2", "Low")] + [(None, "Low")] * 2
    df = spark.createDataFrame(rows, "week string, risk_level string")
    got = {(r.week, r.risk_level): (r.n, r.share) for r in level_shares(df, ["week"], "n", "share").collect()}
    assert got == {("w1", "Low"): (3, 0.75), ("w1", "High"): (1, 0.25), ("w2", "Low"): (1, 1.0), (None, "Low"): (2, 1.0)}
    overall = {r.risk_level: r.share for r in level_shares(df, [], "n", "share").collect()}
    assert overall == {"Low": pytest.approx(6 / 7), "High": pytest.approx(1 / 7)}


def test_top_per_group_with_hot_group_and_ties(spark):
    rnd = random.Random(3)
    # Season 2020 holds most rows; days repeat so ties are broken by player id.
    rows = [(2020, p, float(rnd.randint(0, 30))) for p in range(2000)]
    rows += [(2021, p, float(rnd.randint(0, 30))) for p in range(5)]
    rows += [(2022, 1, None), (2022, 2, 4.0)]
    df = spark.createDataFrame(rows, "season_id int, player_id bigint, days double").repartition(6)
    order = [F.col("days").desc(), F.col("player_id").asc()]
    got = {(r.season_id, r["rank"]): r.player_id for r in top_per_group(df, ["season_id"], order, 10).collect()}
    want = {}
    for season in {r[0] for r in rows}:
        ranked = sorted(
            (r for r in rows if r[0] == season),
            key=lambda r: (r[2] is None, -(r[2] or 0.0), r[1]),
        )
        for i, r in enumerate(ranked[:10], start=1):
            want[(season, i)] = r[1]
    assert got == want
