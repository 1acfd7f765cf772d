"""Follow-up jobs on injuries and predictions: recurrence, rising risk, request drift.

* ``injury_recurrence`` - how often a spell is followed by another spell of
  the same injury group soon after it ends, per group (re-injury rates).
* ``player_risk_trend`` - per player, the change in predicted days missed
  from one scored season to the next, flagging players whose risk rises.
* ``request_risk_by_week`` - the risk levels returned to scoring requests per
  week they were received, beside the share of each level over the scored
  feature table, to spot drift between served inputs and training data.
* ``most_injured_players`` - per season, the players who missed the most
  days through injury (a top-k report).
* ``injury_burden_by_position`` - per position group and season, how many
  players who took the pitch were injured and the days they missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import KEYS
from ..operators.sequence import with_next
from ..sources.tables import RawTables
from ..streaming.score_stream import score_requests
from . import sql_fragments as sql
from .pipeline import FeaturePipeline
from .scoring import MODEL_VERSION, predict_zero_inflated, saved_network, with_risk

RECURRENCE_DAYS = 90
TOP_PLAYERS = 10


def distinct_spells(spells: DataFrame) -> DataFrame:
    """One row per player, injury group and start day; the latest end day of repeated rows.

    Scraped spells repeat; two rows of one player and group starting the same
    day describe one episode. Spells without a player cannot be followed and
    are left out.
    """
    return (
        spells.filter(F.col("player_id").isNotNull())
        .groupBy("player_id", "injury_group", "from_date")
        .agg(F.max("end_date").alias("end_date"))
    )


def spell_recurrences(spells: DataFrame, window_days: int = RECURRENCE_DAYS) -> DataFrame:
    """Each distinct spell with the start of the player's next spell of the same group.

    ``days_to_next`` counts from the spell's end day (its start day when the
    end is missing) to the next start; it is negative when the next spell
    begins before this one ends. ``recurred`` is true when the next spell
    starts at most ``window_days`` after the end.
    """
    linked = with_next(
        distinct_spells(spells), ["player_id", "injury_group"], ["from_date"], ["from_date"]
    )
    ended = F.coalesce(F.col("end_date"), F.col("from_date"))
    gap = F.datediff(F.col("next_from_date"), ended)
    return linked.select(
        "player_id",
        "injury_group",
        "from_date",
        "end_date",
        "next_from_date",
        gap.alias("days_to_next"),
        F.coalesce(gap <= window_days, F.lit(False)).alias("recurred"),
    )


def recurrence_by_group(recurrences: DataFrame) -> DataFrame:
    recurred = F.col("recurred")
    return recurrences.groupBy("injury_group").agg(
        F.count(F.lit(1)).alias("spells"),
        F.sum(recurred.cast("long")).alias("recurrences"),
        F.avg(recurred.cast("double")).alias("recurrence_share"),
        F.avg(F.when(recurred, F.col("days_to_next"))).alias("mean_days_to_recurrence"),
    )


def injury_recurrence(spark: SparkSession, root: str, window_days: int = RECURRENCE_DAYS) -> DataFrame:
    """Per injury group: spells, spells followed by the same group within ``window_days``, and their share."""
    spells = FeaturePipeline(spark, root).spells
    return recurrence_by_group(spell_recurrences(spells, window_days))


def risk_trend(predictions: DataFrame) -> DataFrame:
    """Consecutive scored seasons of each player, with the change in predicted days.

    ``predictions`` has one row per player and season (the feature table's
    key), so a player's group holds at most one row per season: the window
    below is bounded by the number of seasons, whatever the player.
    """
    by_player = Window.partitionBy("player_id").orderBy("season_id")
    days, level = F.col("predicted_days_missed"), F.col("risk_level")
    paired = predictions.select(
        *KEYS,
        F.lag("season_id").over(by_player).alias("previous_season_id"),
        days,
        F.lag(days).over(by_player).alias("previous_predicted_days_missed"),
        level,
        F.lag(level).over(by_player).alias("previous_risk_level"),
    ).filter(F.col("previous_season_id").isNotNull())
    change = F.col("predicted_days_missed") - F.col("previous_predicted_days_missed")
    return paired.select(
        "player_id",
        "season_id",
        "previous_season_id",
        "predicted_days_missed",
        "previous_predicted_days_missed",
        change.alias("change_days"),
        "risk_level",
        "previous_risk_level",
        (change > 0).alias("rising"),
    )


def player_risk_trend(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Per player and scored season after the first: predicted days against the previous scored season."""
    predictions = with_risk(predict_zero_inflated(spark, root, model_version))
    return risk_trend(predictions.filter(F.col("player_id").isNotNull()))


def level_shares(scored: DataFrame, by: list[str], count_name: str, share_name: str) -> DataFrame:
    """Rows per risk level within each ``by`` group and their share of the group.

    The share's window runs over the aggregated table (groups times five
    levels), not over scored rows.
    """
    counts = scored.groupBy(*by, "risk_level").agg(F.count(F.lit(1)).alias(count_name))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return counts.withColumn(share_name, F.col(count_name) / F.sum(count_name).over(group))


def request_risk_by_week(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Risk levels served per week of receipt, beside each level's share over the scored feature table.

    Weeks start on Monday (UTC). Requests whose payload is not a JSON object
    are not scored and do not count; a request without a receipt time falls in
    a null week. A level no request of a week received has no row for that
    week (its share there is 0).
    """
    net = saved_network(spark, root, model_version)
    served = score_requests(spark, RawTables(spark, root).requests, net).withColumn(
        "week_start", F.to_date(F.date_trunc("week", F.col("received_at")))
    )
    weekly = level_shares(served, ["week_start"], "requests", "share")
    table = with_risk(predict_zero_inflated(spark, root, model_version))
    # One row per risk level: a handful of rows, so the join broadcasts it.
    baseline = level_shares(table, [], "feature_rows", "feature_table_share").select(
        "risk_level", "feature_table_share"
    )
    return weekly.join(F.broadcast(baseline), "risk_level", "left").select(
        "week_start",
        "risk_level",
        "requests",
        "share",
        F.coalesce(F.col("feature_table_share"), F.lit(0.0)).alias("feature_table_share"),
        (F.col("share") - F.coalesce(F.col("feature_table_share"), F.lit(0.0))).alias("share_difference"),
    )


def top_per_group(df: DataFrame, by: list[str], order: list, k: int, out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order`` (a total order), numbered from 1.

    Spark plans a row-number filter as a partial group limit before the
    shuffle and a final one after it, so each map task sends at most ``k``
    rows per group: a group holding most of the table costs no more to rank
    than any other.
    """
    numbered = df.withColumn(out, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return numbered.filter(F.col(out) <= k)


def most_injured_players(spark: SparkSession, root: str, k: int = TOP_PLAYERS) -> DataFrame:
    """Per season, the ``k`` players with the most days missed (ties by player id), from the feature table."""
    features = FeaturePipeline(spark, root).features.filter(F.col("total_days_missed") > 0)
    top = top_per_group(
        features, ["season_id"], [F.col("total_days_missed").desc(), F.col("player_id").asc_nulls_last()], k
    )
    return top.select("season_id", "rank", "player_id", "position_group", "age", "total_days_missed")


def injury_burden_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Per position group and season: players, injured players, their share, total and mean days missed.

    One grouped aggregation over the feature table (partial sums per task
    before the shuffle); mean days are over all players of the group, injured
    or not.
    """
    days = F.col("total_days_missed")
    features = FeaturePipeline(spark, root).features
    return features.groupBy("position_group", "season_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum((days > 0).cast("long")).alias("injured_players"),
        F.avg((days > 0).cast("double")).alias("injured_share"),
        F.sum(days).alias("days_missed"),
        F.avg(days).alias("mean_days_missed"),
    )


# Reference SQL (DuckDB) for injury_recurrence: the same spells, the next start
# through LEAD over each player and group.
INJURY_RECURRENCE_SQL = sql.feature_sql(
    f"""SELECT injury_group, COUNT(*) AS spells, SUM(recurred::BIGINT) AS recurrences,
       AVG(recurred::DOUBLE) AS recurrence_share,
       AVG(CASE WHEN recurred THEN days_to_next END) AS mean_days_to_recurrence
FROM (
  SELECT injury_group, days_to_next, COALESCE(days_to_next <= {RECURRENCE_DAYS}, false) AS recurred
  FROM (
    SELECT injury_group,
           date_diff('day', COALESCE(end_date, from_date),
                     LEAD(from_date) OVER (PARTITION BY player_id, injury_group ORDER BY from_date)) AS days_to_next
    FROM (SELECT player_id, injury_group, from_date, MAX(end_date) AS end_date
          FROM spells WHERE player_id IS NOT NULL GROUP BY player_id, injury_group, from_date)
  )
)
GROUP BY injury_group"""
)

# Reference SQL (DuckDB) for most_injured_players.
MOST_INJURED_PLAYERS_SQL = sql.feature_sql(
    f"""SELECT season_id, rank, player_id, position_group, age, total_days_missed
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY season_id
                               ORDER BY total_days_missed DESC, player_id ASC NULLS LAST) AS rank
  FROM features WHERE total_days_missed > 0
)
WHERE rank <= {TOP_PLAYERS}"""
)

# Reference SQL (DuckDB) for injury_burden_by_position.
INJURY_BURDEN_BY_POSITION_SQL = sql.feature_sql(
    """SELECT position_group, season_id, COUNT(*) AS players,
       SUM((total_days_missed > 0)::BIGINT) AS injured_players,
       AVG((total_days_missed > 0)::DOUBLE) AS injured_share,
       SUM(total_days_missed) AS days_missed, AVG(total_days_missed) AS mean_days_missed
FROM features GROUP BY position_group, season_id"""
)
