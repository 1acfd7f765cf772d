"""Scalar rules: season keys, dates, injury groups, positions, risk levels and display."""

import pytest
from pyspark.sql import functions as F

from absentia.functions.dates import parse_iso_date
from absentia.functions.injuries import classify_injury
from absentia.functions.positions import position_group
from absentia.functions.risk import days_display, prediction_message, risk_level
from absentia.functions.seasons import season_start_year

SEASONS = [
    ("22/23", 2022), ("1909/10", 1909), ("99/2000", 1999), ("2023/2024", 2023), ("1984", 1984),
    ("84", 1984), ("99/00", 1999), ("49", 2049), ("50", 1950), (" 22 / 23 ", 2022), ("22/2023", 2022),
    ("24/2023", 1924), ("2022/99", 2022), ("2022-23", None), ("22/23/24", None), ("1/2", None),
    ("", None), (None, None), (" 19/20\n", 2019), ("１９/２０", 2019),
    ("Season 19/20", None), ("n/a", None), ("\t2019 ", 2019), ("19 /", None),
]


def test_season_start_years(spark):
    df = spark.createDataFrame(SEASONS, "s string, want int")
    got = df.select("want", season_start_year(F.col("s")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


REASONS = [
    (" Hamstring Injury ", "muscle"), ("Cruciate ligament tear", "muscle"), ("Ankle sprain", "ligament"),
    ("Achilles problems", "tendon"), ("Knee surgery", "joint_cartilage"), ("Broken arm", "bone_fracture"),
    ("Dead leg", "contusion_bruise"), ("Back pain", "spine_back"), ("Arthroscopy", "surgery_postop"),
    ("FLU", "illness_infection"), ("Heart problems", "other_medical"), ("Rest", "unknown"),
    (None, "unknown"), ("Whiplash", "joint_cartilage"), ("Fatigue fracture", "muscle"),
    ("Bone bruise", "bone_fracture"), ("\tKNEE　", "joint_cartilage"),
]


def test_injury_groups(spark):
    df = spark.createDataFrame(REASONS, "s string, want string")
    got = df.select("want", classify_injury(F.col("s")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_positions_match_exactly(spark):
    rows = [("Attack", "Attack"), ("Attack - Left Winger", "Attack"), ("Defender - Sweeper", "Defense"),
            ("Goalkeeper", "Goalkeeper"), ("Midfield - Right Midfield", "Midfield"), ("Midfielder", None),
            ("attack", None), ("Attack ", None), (None, None), ("Missing", None)]
    df = spark.createDataFrame(rows, "p string, want string")
    got = df.select("want", position_group(F.col("p")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


DATES = [
    ("2019-10-01", "2019-10-01"), ("2019-10-01 00:00:00", "2019-10-01"), ("2019-10-01T10:00", "2019-10-01"),
    (" 2019-10-01 ", "2019-10-01"), ("1990-02-30", None), ("2019-13-01", None), ("01/10/2019", None),
    ("unknown", None), ("", None), (None, None), ("2019-10-01x", None), ("2020-02-29", "2020-02-29"),
]


def test_dates(spark):
    df = spark.createDataFrame(DATES, "s string, want string")
    got = df.select("want", parse_iso_date(F.col("s")).cast("string").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


@pytest.mark.parametrize(
    "days,level,shown",
    [(-0.5, "No risk", "-0.5"), (1.0, "No risk", "1.0"), (1.04, "Low", "1.0"), (7.0, "Low", "7.0"),
     (7.01, "Medium", "7.0"), (21.0, "Medium", "21.0"), (21.01, "High", "21.0"), (60.0, "High", "60.0"),
     (60.01, "Severe", "60.0"), (0.25, "No risk", "0.2"), (0.35, "No risk", "0.3"), (-0.04, "No risk", "-0.0"),
     (1234567.25, "Severe", "1234567.2")],
)
def test_risk_level_and_display(spark, days, level, shown):
    row = spark.range(1).select(F.lit(days).alias("d")).select(
        risk_level(F.col("d")).alias("level"), days_display(F.col("d")).alias("shown"),
        prediction_message(F.col("d"), risk_level(F.col("d"))).alias("message"),
    ).collect()[0]
    assert (row.level, row.shown) == (level, shown)
    assert row.message == f"Predicted days missed: {shown}, Risk level: {level}"


def test_risk_level_null_for_missing_prediction(spark):
    row = spark.createDataFrame([(None,), (float("nan"),)], "d double").select(risk_level(F.col("d")).alias("r"))
    assert [r.r for r in row.collect()] == [None, None]
