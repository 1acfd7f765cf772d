"""Next-season labels and the temporal split.

One window per player ordered by season gives both the next row's season
and its total days; a next row whose season is exactly one later is the
label. The window is partitioned by player, so even a player with a long
career is a handful of rows, and the shuffle is by player only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .columns import LABEL, LOG_LABEL

TRAIN_LAST_SEASON = 2018
VALIDATION_LAST_SEASON = 2021

def _by_player():
    return Window.partitionBy("player_id").orderBy("season_id")


def with_next_row(features: DataFrame) -> DataFrame:
    """Adds ``has_next_season`` and ``next_row_days`` (the next feature row's total, any gap)."""
    return features.select(
        *features.columns,
        (F.lead("season_id").over(_by_player()) == F.col("season_id") + 1).alias("_next_is_adjacent"),
        F.lead("total_days_missed").over(_by_player()).alias("next_row_days"),
    ).select(
        *features.columns,
        F.coalesce(F.col("_next_is_adjacent"), F.lit(False)).alias("has_next_season"),
        "next_row_days",
    )


def split_of(season, train_last: int = TRAIN_LAST_SEASON, validation_last: int = VALIDATION_LAST_SEASON):
    return (
        F.when(season <= train_last, F.lit("train"))
        .when(season <= validation_last, F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def log_days(days):
    """ln(1 + days); null where undefined (days <= -1)."""
    return F.when(days > -1, F.log1p(days))


def label_and_split(
    features: DataFrame,
    train_last: int = TRAIN_LAST_SEASON,
    validation_last: int = VALIDATION_LAST_SEASON,
) -> DataFrame:
    """Feature rows whose player has a row for the next season, labelled and split; further columns stay."""
    nxt = with_next_row(features).filter(F.col("has_next_season"))
    return nxt.select(
        *features.columns,
        F.col("next_row_days").alias(LABEL),
        log_days(F.col("next_row_days")).alias(LOG_LABEL),
        split_of(F.col("season_id"), train_last, validation_last).alias("split"),
    )
