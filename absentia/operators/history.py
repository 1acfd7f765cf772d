"""Inputs from a player's earlier seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("prior_seasons", "prior_days", "prior_injured_seasons")


def with_history(features: DataFrame) -> DataFrame:
    """Adds the number of earlier feature rows of the player, their days missed, and how many had any.

    Gaps between seasons do not matter; all three are 0 in a player's first
    season. The window holds one row per season of a player and is the one that
    the labels use, so both need a single shuffle.
    """
    earlier = Window.partitionBy("player_id").orderBy("season_id").rowsBetween(Window.unboundedPreceding, -1)
    days = F.col("total_days_missed")
    return features.select(
        *features.columns,
        F.count(F.lit(1)).over(earlier).alias("prior_seasons"),
        F.coalesce(F.sum(days).over(earlier), F.lit(0.0)).alias("prior_days"),
        F.count(F.when(days > 0, 1)).over(earlier).alias("prior_injured_seasons"),
    )
