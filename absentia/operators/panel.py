"""Player-season panel and per-group injury days.

All aggregations run as partial (map-side) plus final aggregates, so a player
id that carries a large share of the rows is combined before the shuffle.
Aggregation happens before the profile join, which then joins one row per
player-season instead of one per raw appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.injuries import DAYS_COLUMNS, INJURY_GROUPS
from .columns import COUNTERS, KEYS

MAX_GROUP_DAYS = 365.0


def one_profile_each(profiles: DataFrame) -> DataFrame:
    """The profiles, with a check in the plan: a repeated player_id stops the job and is named in the error.

    A second profile would double the player's season rows. Rows are gathered by
    player, as the join with the profiles needs them anyway.
    """
    rest = [c for c in profiles.columns if c != "player_id"]
    each = profiles.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[F.first(c).alias(c) for c in rest], F.count(F.lit(1)).alias("_profiles")
    )
    message = F.concat(F.lit("player_profiles holds player_id "), F.col("player_id"), F.lit(" more than once"))
    return each.filter(F.when(F.col("_profiles") == 1, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))).drop("_profiles")


def player_season_panel(
    clean_performances: DataFrame, clean_profiles: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Counters summed per (player_id, season_id), with group, height and age from the profile.

    Sums skip nulls and read 0 when every value is null. Players without a
    profile keep their rows with null profile columns; two profiles for one
    player are an error.
    """
    sums = clean_performances.groupBy(*KEYS).agg(
        *[
            F.coalesce(F.sum(c), F.lit(0.0) if c == "goals" else F.lit(0).cast("bigint")).alias(c)
            for c in COUNTERS
        ]
    )
    profile = clean_profiles.select("player_id", "date_of_birth", "position_group", "height", *carry)
    joined = sums.join(one_profile_each(profile), "player_id", "left")
    return joined.select(
        *KEYS,
        *COUNTERS,
        "position_group",
        "height",
        (F.col("season_id") - F.year("date_of_birth")).cast("int").alias("age"),
        *carry,
    )


def injury_group_days(spells: DataFrame, cap: float = MAX_GROUP_DAYS) -> DataFrame:
    """Spells and days per (player_id, season_id, injury_group), groups above the cap left out.

    Overlapping spells are added, not merged; other groups of the same
    player-season are kept when one group exceeds the cap.
    """
    return (
        spells.groupBy(*KEYS, "injury_group")
        .agg(F.count(F.lit(1)).alias("injuries_count"), F.sum("days_missed").alias("total_days_missed"))
        .filter(F.col("total_days_missed") <= F.lit(cap))
    )


def injury_days_wide(group_days: DataFrame, groups=INJURY_GROUPS) -> DataFrame:
    """One row per player-season with a ``days_missed_<group>`` column per group, 0 when absent.

    A conditional sum per group (a pivot with its values fixed in advance), so
    every column exists even when its group never occurs and no extra job is
    needed to discover the pivot values.
    """
    return group_days.groupBy(*KEYS).agg(
        *[
            F.coalesce(
                F.sum(F.when(F.col("injury_group") == g, F.col("total_days_missed"))), F.lit(0.0)
            ).alias(f"days_missed_{g}")
            for g in groups
        ]
    )


def total_days(columns=DAYS_COLUMNS):
    """Row-wise sum of the days columns (nulls read as 0)."""
    expr = None
    for c in columns:
        term = F.coalesce(F.col(c), F.lit(0.0))
        expr = term if expr is None else expr + term
    return expr
