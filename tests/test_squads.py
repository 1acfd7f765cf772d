"""Squad jobs and healthy stretches against counts by day on built rows, and against reference SQL."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from absentia.plans import absences, squads

from . import plain_network as plain
from .compare import assert_same, duck

D = dt.date


def test_peaks_equal_a_count_of_every_day(spark):
    rng = random.Random(3)
    squad = {(team, season, player) for team in (1, 2) for season in (2018, 2019, 2020) for player in rng.sample(range(30), 12)}
    squad.add((3, 2019, 99))  # nobody out
    periods = []
    for player in range(30):
        day = D(2018, 5, 1)
        while day < D(2021, 8, 1):  # disjoint periods, some over the turn of one or more seasons
            last = day + dt.timedelta(days=rng.choice([0, 3, 40, 500]))
            periods.append((player, day, last))
            day = last + dt.timedelta(days=rng.randint(1, 200))
    periods.append((7000, D(2019, 1, 1), D(2019, 1, 2)))  # in no squad
    out = Counter()
    for team, season, player in squad:
        for who, first, last in periods:
            if who == player:
                day = max(first, D(season, 7, 1))
                while day <= min(last, D(season + 1, 6, 30)):
                    out[team, season, day] += 1
                    day += dt.timedelta(days=1)
    want = {}
    for team, season in {s[:2] for s in squad}:
        days = {d: n for (t, s, d), n in out.items() if (t, s) == (team, season)}
        most = max(days.values(), default=0)
        worst = min((d for d, n in days.items() if n == most), default=None)
        want[team, season] = (sum(s[:2] == (team, season) for s in squad), most, worst, sum(days.values()))
    got = squads.absence_peaks(
        spark.createDataFrame(sorted(squad), "team_id bigint, season_id int, player_id bigint"),
        spark.createDataFrame(periods, "player_id bigint, start_date date, end_date date"),
    )
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == want


def test_healthy_shares_of_hand_made_stretches(spark):
    rows = [("back", 10, True), ("back", 10, False), ("back", 40, True), ("back", 400, True), ("knee", 50, False)]
    got = absences.healthy_shares(spark.createDataFrame(rows, "injury_group string, length int, injured boolean"), (9, 30, 90))
    shares = {(r.injury_group, r.day): (r.stretches, r.injured, r.healthy_share) for r in got.collect()}
    assert shares == {
        ("back", 9): (4, 0, 1.0), ("back", 30): (4, 1, 0.75), ("back", 90): (4, 2, 0.375),
        ("knee", 9): (1, 0, 1.0), ("knee", 30): (1, 0, 1.0), ("knee", 90): (1, 0, 1.0),
    }


@pytest.mark.parametrize("job,reference", [
    (squads.team_absence_peaks, squads.TEAM_ABSENCE_PEAKS_SQL),
    (absences.time_to_next_injury, absences.TIME_TO_NEXT_INJURY_SQL),
], ids=["peaks", "healthy"])
def test_jobs_match_reference_sql(spark, small_root, job, reference):
    assert_same(job(spark, small_root), reference, small_root)


def test_outlook_adds_up_the_squads_forecasts(spark, small_root):
    rows = duck(small_root).sql(squads.SQUAD_FEATURES_SQL).df()
    prob, log_days = plain.network(small_root)(plain.input_matrix(rows, small_root)[0])
    rows["predicted"] = np.expm1(prob * log_days)
    rows["high"] = rows["predicted"] > 21
    want = rows.groupby(["team_id", "season_id"]).agg(
        players=("player_id", "size"), missed=("total_days_missed", "sum"), days=("predicted", "sum"), high=("high", "sum")
    )
    got = squads.team_risk_outlook(spark, small_root).toPandas().set_index(["team_id", "season_id"]).loc[want.index]
    assert (got["players"] == want["players"]).all() and (got["high_risk_players"] == want["high"]).all()
    assert np.allclose(got["days_missed"], want["missed"]) and np.allclose(got["predicted_days"], want["days"])
