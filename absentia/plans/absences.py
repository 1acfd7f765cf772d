"""Jobs on absences over time: true periods of absence, and whether forecasts see re-injury.

* ``absence_periods`` - overlapping spells of a player merged, so that no day
  counts twice.
* ``recurrence_risk_lift`` - per injury group, predicted days after a season
  with a recurrence against those after a season with a single spell.
* ``time_to_next_injury`` - how long players stay healthy after returning from
  each kind of injury.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import KEYS
from ..operators.intervals import merge_intervals, recently_ended
from . import sql_fragments as sql
from .monitoring import RECURRENCE_DAYS
from .pipeline import FeaturePipeline
from .scoring import MODEL_VERSION, predict_zero_inflated, with_risk


HEALTHY_DAYS = (30, 90, 180, 365)


def _last_day() -> Column:
    """Last day of a clean spell; one without an end lasts for its days missed, fractions dropped."""
    return F.coalesce("end_date", F.date_add("from_date", F.col("days_missed").cast("int")))


def merged_absences(spells: DataFrame) -> DataFrame:
    """Periods of absence from clean spells."""
    dated = spells.select("player_id", F.col("from_date").alias("start_date"), _last_day().alias("end_date"), "days_missed")
    measures = {"spells": F.lit(1), "summed_days": F.col("days_missed")}
    periods = merge_intervals(dated, "player_id", "start_date", "end_date", measures)
    return periods.select(
        "player_id", "start_date", "end_date", F.datediff("end_date", "start_date").alias("days"), "spells", "summed_days"
    )


def absence_periods(spark: SparkSession, root: str) -> DataFrame:
    """Each player's periods of absence: first and last day, calendar days, spells in it and the days these add up to."""
    return merged_absences(FeaturePipeline(spark, root).spells)


def season_recurrences(spells: DataFrame, window_days: int = RECURRENCE_DAYS) -> DataFrame:
    """Per player, season and injury group: distinct spells, and whether one of them is a recurrence.

    A recurrence starts 0 to ``window_days`` days after the end of an earlier
    spell of the same player and group, whatever its season.
    """
    group = ["player_id", "injury_group"]
    distinct = spells.select(*KEYS, "injury_group", "from_date", "end_date").distinct()
    again = recently_ended(distinct, distinct, group, "from_date", "end_date", window_days).withColumn("again", F.lit(True))
    return (
        distinct.join(again, [*group, "from_date"], "left")
        .groupBy(*KEYS, "injury_group")
        .agg(F.count(F.lit(1)).alias("spells"), F.coalesce(F.bool_or("again"), F.lit(False)).alias("recurrent"))
    )


def risk_lift(seasons: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean predicted days per injury group after recurrent seasons and after seasons with a single spell."""
    judged = seasons.filter("recurrent or spells = 1").join(predictions, list(KEYS))
    days, recurrent = F.col("predicted_days_missed"), F.col("recurrent")
    means = judged.groupBy("injury_group").agg(
        F.count_if(recurrent).alias("recurrent_rows"),
        F.count_if(~recurrent).alias("single_rows"),
        F.avg(F.when(recurrent, days)).alias("recurrent_mean_days"),
        F.avg(F.when(~recurrent, days)).alias("single_mean_days"),
    )
    return means.withColumn("lift", F.try_divide("recurrent_mean_days", "single_mean_days"))


def recurrence_risk_lift(
    spark: SparkSession, root: str, window_days: int = RECURRENCE_DAYS, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Does the network forecast more days after a re-injury than after a single spell of the same kind?"""
    seasons = season_recurrences(FeaturePipeline(spark, root).spells, window_days)
    return risk_lift(seasons, with_risk(predict_zero_inflated(spark, root, model_version)))


def healthy_stretches(spells: DataFrame, performances: DataFrame) -> DataFrame:
    """Days from each return to the player's next absence: injury_group, length and injured.

    A stretch that no absence ends is watched until 30 June after the player's
    last season on the pitch (``injured`` is false), and left out if that is no
    day later than the return. It counts once under each injury group among the
    spells that end on the day of return.
    """
    in_order = Window.partitionBy("player_id").orderBy("start_date")  # disjoint periods: a row every other day at most
    periods = merged_absences(spells).withColumn("next_start", F.lead("start_date").over(in_order))
    last_seen = performances.groupBy("player_id").agg(F.make_date(F.max("season_id") + 1, F.lit(6), F.lit(30)).alias("seen_until"))
    causes = spells.filter(_last_day() >= F.col("from_date")).select("player_id", _last_day().alias("end_date"), "injury_group").distinct()
    return (
        periods.join(last_seen, "player_id", "left")
        .join(causes, ["player_id", "end_date"])
        .select(
            "injury_group",
            F.datediff(F.coalesce("next_start", "seen_until"), "end_date").alias("length"),
            F.col("next_start").isNotNull().alias("injured"),
        )
        .filter("length >= 1")
    )


def healthy_shares(stretches: DataFrame, days: tuple[int, ...] = HEALTHY_DAYS) -> DataFrame:
    """Kaplan-Meier estimate, per injury group, of the share still healthy after each of ``days``.

    Stretches are counted per group and length first, so the running number at
    risk is taken over one row per length.
    """
    lengths = stretches.groupBy("injury_group", "length").agg(F.count(F.lit(1)).alias("n"), F.count_if("injured").alias("hurt"))
    longest_first = Window.partitionBy("injury_group").orderBy(F.col("length").desc())
    steps = lengths.withColumn("stays", 1 - F.col("hurt") / F.sum("n").over(longest_first))
    within = F.col("length") <= F.col("day")
    return (
        steps.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
        .groupBy("injury_group", "day")
        .agg(
            F.sum("n").alias("stretches"),
            F.sum(F.when(within, F.col("hurt")).otherwise(0)).alias("injured"),
            F.product(F.when(within, F.col("stays")).otherwise(1.0)).alias("healthy_share"),
        )
    )


def time_to_next_injury(spark: SparkSession, root: str) -> DataFrame:
    """How many players are still healthy 30, 90, 180 and 365 days after returning from each kind of injury?"""
    pipeline = FeaturePipeline(spark, root)
    return healthy_shares(healthy_stretches(pipeline.spells, pipeline.performances))


# The same periods in SQL, from a running latest end over single spells.
_PERIODS = """SELECT player_id, MIN(from_date) AS start_date, MAX(last_day) AS end_date,
       (MAX(last_day) - MIN(from_date))::INT AS days, COUNT(*) AS spells, SUM(days_missed) AS summed_days
FROM (
  SELECT *, SUM((latest IS NULL OR from_date > latest)::INT)
              OVER (PARTITION BY player_id ORDER BY place) AS period
  FROM (
    SELECT *, MAX(last_day) OVER (PARTITION BY player_id ORDER BY place
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM (SELECT player_id, from_date, days_missed, ROW_NUMBER() OVER (ORDER BY from_date) AS place,
                 COALESCE(end_date, (from_date + trunc(days_missed)::INT)::DATE) AS last_day FROM spells)
    WHERE last_day >= from_date AND player_id IS NOT NULL
  )
)
GROUP BY player_id, period"""

# Reference SQL (DuckDB) for the periods, and for the shares with the number at risk counted anew for each length.
ABSENCE_PERIODS_SQL = sql.feature_sql(_PERIODS)
TIME_TO_NEXT_INJURY_SQL = sql.feature_sql(
    f""", periods AS ({_PERIODS}),
ends AS (SELECT p.player_id, p.end_date,
    (SELECT MIN(start_date) FROM periods q WHERE q.player_id = p.player_id AND q.start_date > p.end_date) AS next_start,
    (SELECT make_date(MAX(season_id) + 1, 6, 30) FROM perf f WHERE f.player_id = p.player_id) AS seen_until
  FROM periods p),
stretches AS (SELECT DISTINCT s.injury_group, e.player_id, e.end_date,
    COALESCE(next_start, seen_until) - e.end_date AS length, next_start IS NOT NULL AS injured
  FROM ends e JOIN spells s ON s.player_id = e.player_id
    AND COALESCE(s.end_date, (s.from_date + trunc(s.days_missed)::INT)::DATE) = e.end_date AND s.from_date <= e.end_date
  WHERE COALESCE(next_start, seen_until) > e.end_date),
steps AS (SELECT a.injury_group, a.length, COUNT(*) FILTER (a.injured) AS hurt,
    (SELECT COUNT(*) FROM stretches b WHERE b.injury_group = a.injury_group AND b.length >= a.length) AS at_risk
  FROM stretches a GROUP BY a.injury_group, a.length)
SELECT g.injury_group, day::INT AS day, g.n AS stretches,
  (SELECT COALESCE(SUM(hurt), 0) FROM steps t WHERE t.injury_group = g.injury_group AND t.length <= day)::BIGINT AS injured,
  (SELECT COALESCE(product(1 - hurt / at_risk), 1) FROM steps t WHERE t.injury_group = g.injury_group AND t.length <= day) AS healthy_share
FROM (SELECT injury_group, COUNT(*) AS n FROM stretches GROUP BY injury_group) g, unnest([{", ".join(map(str, HEALTHY_DAYS))}]) d(day)"""
)

# Reference SQL (DuckDB) for season_recurrences: every spell compared with all others of its player and group.
SEASON_RECURRENCES_SQL = sql.feature_sql(
    f"""SELECT player_id, season_id, injury_group, COUNT(*) AS spells, BOOL_OR(again) AS recurrent
FROM (
  SELECT a.*, EXISTS (SELECT 1 FROM spells b WHERE b.player_id = a.player_id AND b.injury_group = a.injury_group
                        AND b.from_date < a.from_date AND a.from_date - b.end_date BETWEEN 0 AND {RECURRENCE_DAYS}) AS again
  FROM (SELECT DISTINCT player_id, season_id, injury_group, from_date, end_date FROM spells) a
)
GROUP BY player_id, season_id, injury_group"""
)
