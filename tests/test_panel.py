"""A hand-worked panel pinning the order of filters, medians and labels."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from absentia.operators.columns import COUNTERS
from absentia.operators.panel import player_season_panel
from absentia.plans.features import build_feature_table, build_training_table
from absentia.plans.pipeline import FeaturePipeline

PROFILES = [
    (1, "1995-03-01", "Attack - Left Winger", 180.0),
    (2, "1990-07-15", "Attack", 0.0),
    (3, None, "Goalkeeper", 190.0),
    (4, "1992-01-01", "Coach", 175.0),
    (5, "1998-05-05", "Attack - Centre-Forward", 186.0),
]
APPEARANCES = [
    (1, "18/19", 10, 2.0), (1, "2018/19", 5, None), (1, "19/20", 20, 4.0), (1, "21/22", 8, 1.0),
    (1, "22/23", 9, 0.0), (2, "19/20", 12, 1.0), (2, "20/21", 0, 0.0), (3, "2020", 30, 0.0),
    (3, "2021", 28, 0.0), (4, "19/20", 3, 0.0), (5, "19/20", 15, 6.0), (5, "20/21", 2, 0.0), (6, "19/20", 4, 0.0),
]
SPELLS = [
    (1, "18/19", "Hamstring injury", "2018-09-01", 10.0), (1, "19/20", "Ankle sprain", "2019-10-01", 20.0),
    (1, "19/20", "FLU", "2020-01-10", 5.0), (1, "22/23", "Knee surgery", "2022-08-01", 400.0),
    (2, "20/21", "Achilles problems", "2020-08-01", 300.0), (3, "21/22", "Calf strain", "2021-08-01", 200.0),
    (3, "21/22", "Groin strain", "2022-03-01", 200.0), (5, "20/21", "Broken arm", "2020-08-01", 200.0),
    (5, "20/21", "Back pain", "2021-03-01", 200.0),
]
# (player, season, nb_on_pitch, goals, height, age, total, label)
EXPECTED = [
    (1, 2018, 15, 2.0, 180.0, 23.0, 10.0, 25.0),
    (1, 2019, 20, 4.0, 180.0, 24.0, 25.0, None),
    (1, 2021, 8, 1.0, 180.0, 26.0, 0.0, 0.0),
    (1, 2022, 9, 0.0, 180.0, 27.0, 0.0, None),
    (2, 2019, 12, 1.0, 180.0, 29.0, 0.0, None),
    (3, 2020, 30, 0.0, 190.0, 24.0, 0.0, 0.0),
    (3, 2021, 28, 0.0, 190.0, 24.0, 0.0, None),
    (5, 2019, 15, 6.0, 186.0, 21.0, 0.0, None),
]


@pytest.fixture(scope="module")
def panel_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("panel"))
    profiles = pd.DataFrame(PROFILES, columns=["player_id", "date_of_birth", "position", "height"])
    for extra in ("player_name", "foot", "citizenship"):
        profiles[extra] = None
    perf = pd.DataFrame(APPEARANCES, columns=["player_id", "season_name", "nb_on_pitch", "goals"])
    for c in ("nb_in_group", "assists", "subed_in", "subed_out", "yellow_cards", "goals_conceded", "minutes_played",
              "team_id"):
        perf[c] = 0
    perf["competition_id"] = "X1"
    inj = pd.DataFrame(SPELLS, columns=["player_id", "season_name", "injury_reason", "from_date", "days_missed"])
    inj["end_date"] = None
    inj["games_missed"] = 1
    schemas = {
        "player_profiles": "player_id bigint, date_of_birth string, position string, height double, "
                           "player_name string, foot string, citizenship string",
        "player_performances": "player_id bigint, season_name string, nb_on_pitch bigint, goals double, "
                               "nb_in_group bigint, assists bigint, subed_in bigint, subed_out bigint, "
                               "yellow_cards bigint, goals_conceded bigint, minutes_played bigint, team_id bigint, "
                               "competition_id string",
        "player_injuries": "player_id bigint, season_name string, injury_reason string, from_date string, "
                           "days_missed double, end_date string, games_missed bigint",
    }
    for name, frame in (("player_profiles", profiles), ("player_performances", perf), ("player_injuries", inj)):
        spark.createDataFrame(frame.astype(object).where(frame.notna(), None), schemas[name]).write.parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def test_feature_rows(spark, panel_root, tmp_path):
    rows = build_feature_table(spark, panel_root, str(tmp_path / "features")).orderBy("player_id", "season_id")
    got = [(r.player_id, r.season_id, r.nb_on_pitch, r.goals, r.height, r.age, r.total_days_missed)
           for r in rows.collect()]
    assert got == [e[:7] for e in EXPECTED]


def test_labels(spark, panel_root, tmp_path):
    rows = build_training_table(spark, panel_root, str(tmp_path / "training")).orderBy("player_id", "season_id")
    got = [(r.player_id, r.season_id, r.next_season_days) for r in rows.collect()]
    assert got == [(e[0], e[1], e[7]) for e in EXPECTED if e[7] is not None]


def test_a_repeated_profile_stops_the_job_and_is_named(spark):
    seasons = spark.createDataFrame([(7, 2019, 3)], "player_id bigint, season_id int, n bigint").select(
        "player_id", "season_id", *[F.col("n").alias(c) for c in COUNTERS]
    )
    schema = "player_id bigint, date_of_birth date, position_group string, height double"
    profiles = [(7, None, "Attack", 180.0), (8, None, None, None), (None, None, None, None), (None, None, None, None)]
    rows = player_season_panel(seasons, spark.createDataFrame(profiles, schema)).collect()
    assert [(r.player_id, r.position_group) for r in rows] == [(7, "Attack")]
    with pytest.raises(Exception, match="player_id 8 more than once"):
        player_season_panel(seasons, spark.createDataFrame([*profiles, (8, None, "Attack", None)], schema)).collect()


def test_panel_is_not_moved_again_to_join_the_injury_days(spark, small_root):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = FeaturePipeline(spark, small_root).features._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    above_panel = plan[: plan.index("InMemoryTableScan")]
    assert "SortMergeJoin" in above_panel and "Exchange" not in above_panel
