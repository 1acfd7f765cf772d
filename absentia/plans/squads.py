"""Jobs on whole squads, for planning rotation and squad size.

* ``team_absence_peaks`` - each team's worst day of every season, when most of
  its squad was out injured at once.
* ``team_risk_outlook`` - days a squad missed, days forecast for its next season
  and its players at high risk.

A squad is the distinct players who took the pitch for a team in a season. A
player of several teams counts fully in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.risk import risk_level
from ..operators.cleaning import FIRST_SEASON, LAST_SEASON, clean_performances
from ..operators.columns import KEYS
from ..sources.tables import RawTables
from . import sql_fragments as sql
from .absences import merged_absences
from .pipeline import FeaturePipeline
from .scoring import MODEL_VERSION, saved_network, score_rows

TEAM_SEASON = ("team_id", "season_id")
HIGH_RISK = ("High", "Severe")


def squads(performances: DataFrame) -> DataFrame:
    """Distinct (team_id, season_id, player_id) of raw appearances; rows without a team are left out."""
    with_team = performances.filter(F.col("team_id").isNotNull())
    return clean_performances(with_team, carry=("team_id",)).select(*TEAM_SEASON, "player_id").distinct()


def _season_of(day: Column) -> Column:
    """Start year of the season, from 1 July to 30 June, that a day falls in."""
    return F.year(day) - (F.month(day) < 7).cast("int")


def absences_by_season(periods: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON) -> DataFrame:
    """Periods cut at the turn of the season: player_id, season_id, first_day and last_day."""
    first = F.greatest(_season_of(F.col("start_date")), F.lit(first_season))
    last = F.least(_season_of(F.col("end_date")), F.lit(last_season))
    each = periods.withColumn("season_id", F.explode(F.when(first <= last, F.sequence(first, last))))
    return each.select(
        *KEYS,
        F.greatest("start_date", F.make_date("season_id", F.lit(7), F.lit(1))).alias("first_day"),
        F.least("end_date", F.make_date(F.col("season_id") + 1, F.lit(6), F.lit(30))).alias("last_day"),
    )


def absence_peaks(squads: DataFrame, periods: DataFrame) -> DataFrame:
    """Most players out on one day, the earliest such day and all days out, per squad.

    ``periods`` holds each player's disjoint absences. Every absence adds a
    player on its first day and takes one off after its last. These changes are
    summed per team and day before the running total, which so sees one row a
    day of the season at most, however large the squad.
    """
    out = squads.join(absences_by_season(periods), list(KEYS))
    changes = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change"), (F.datediff("last_day", "first_day") + 1).alias("length")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change"), F.lit(0).alias("length")),
    )
    daily = (
        out.select(*TEAM_SEASON, F.inline(changes))
        .groupBy(*TEAM_SEASON, "day")
        .agg(F.sum("change").alias("change"), F.sum("length").alias("length"))
    )
    running = daily.withColumn("out", F.sum("change").over(Window.partitionBy(*TEAM_SEASON).orderBy("day")))
    peaks = running.groupBy(*TEAM_SEASON).agg(
        F.max("out").alias("most_out"),
        F.max_by("day", F.struct("out", -F.unix_date("day"))).alias("worst_day"),
        F.sum("length").alias("days_out"),
    )
    sizes = squads.groupBy(*TEAM_SEASON).agg(F.count(F.lit(1)).alias("players"))
    return sizes.join(peaks, list(TEAM_SEASON), "left").select(
        *TEAM_SEASON,
        "players",
        F.coalesce("most_out", F.lit(0)).alias("most_out"),
        "worst_day",
        F.coalesce("days_out", F.lit(0)).alias("days_out"),
    )


def team_absence_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each team's worst day of every season: the day on which most of its players were out."""
    pipeline = FeaturePipeline(spark, root)
    return absence_peaks(squads(pipeline.tables.performances), merged_absences(pipeline.spells))


def team_risk_outlook(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Per team and season: players with features, their days missed, forecast days for the next season, and players at high risk."""
    features = FeaturePipeline(spark, root).features
    scored = score_rows(spark, features, saved_network(spark, root, model_version), [*KEYS, "total_days_missed"])
    return (
        squads(RawTables(spark, root).performances)
        .join(scored, list(KEYS))
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("total_days_missed").alias("days_missed"),
            F.sum("predicted_days").alias("predicted_days"),
            F.count_if(risk_level(F.col("predicted_days")).isin(*HIGH_RISK)).alias("high_risk_players"),
        )
    )


_SQUADS = """, squads AS (SELECT DISTINCT team_id, season_id, player_id FROM perf_s
  WHERE nb_on_pitch > 0 AND season_id BETWEEN 2000 AND 2025 AND team_id IS NOT NULL)"""

# Reference SQL (DuckDB): a squad's feature rows; and every day that a player is out, written out and counted.
SQUAD_FEATURES_SQL = sql.feature_sql(f"{_SQUADS} SELECT s.team_id, f.* FROM squads s JOIN features f USING (player_id, season_id)")
TEAM_ABSENCE_PEAKS_SQL = sql.feature_sql(
    _SQUADS
    + """,
days AS (SELECT DISTINCT player_id, unnest(generate_series(from_date::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT *, COALESCE(end_date, (from_date + trunc(days_missed)::INT)::DATE) AS last_day FROM spells)
  WHERE last_day >= from_date),
daily AS (SELECT team_id, season_id, day, COUNT(*) AS n FROM squads JOIN days USING (player_id)
  WHERE day BETWEEN make_date(season_id, 7, 1) AND make_date(season_id + 1, 6, 30) GROUP BY ALL),
peaks AS (SELECT team_id, season_id, MAX(n) AS most_out, SUM(n) AS days_out FROM daily GROUP BY ALL)
SELECT s.team_id, s.season_id, s.players, COALESCE(p.most_out, 0) AS most_out,
       (SELECT MIN(day) FROM daily d WHERE d.team_id = s.team_id AND d.season_id = s.season_id AND d.n = p.most_out) AS worst_day,
       COALESCE(p.days_out, 0)::BIGINT AS days_out
FROM (SELECT team_id, season_id, COUNT(*) AS players FROM squads GROUP BY ALL) s
LEFT JOIN peaks p ON p.team_id = s.team_id AND p.season_id = s.season_id"""
)
