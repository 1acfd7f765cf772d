"""Cleaning of the three raw tables: season keys, parsed dates, groups and filters.

Labels, dates and injury reasons are parsed where the rows are read, as plain
column expressions, so cleaning a raw table needs no shuffle and no job of its
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_iso_date
from ..functions.injuries import classify_normalized
from ..functions.positions import position_group
from ..functions.seasons import season_start_year
from ..functions.text import normalize_text
from .columns import COUNTERS

FIRST_SEASON = 2000
LAST_SEASON = 2025
FIRST_SPELL_DAY = "2000-01-01"
LAST_SPELL_DAY = "2025-12-31"
MAX_SPELL_DAYS = 365.0


def _within(value: Column, low: Column, high: Column) -> Column:
    """``low <= value <= high``, with the value computed once.

    A filter on a parsed column is moved to the scan with the parsing written
    out wherever the column is named; here it is named once.
    """
    return F.exists(F.array(value), lambda v: v.between(low, high))


def with_season_id(df: DataFrame, source: str = "season_name", out: str = "season_id") -> DataFrame:
    """Adds the start year of each row's season label."""
    return df.withColumn(out, season_start_year(F.col(source)))


def clean_injury_spells(
    injuries: DataFrame,
    max_days: float = MAX_SPELL_DAYS,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    first_day: str = FIRST_SPELL_DAY,
    last_day: str = LAST_SPELL_DAY,
) -> DataFrame:
    """Valid spells with season key, parsed dates and injury group.

    Keeps rows with ``days_missed <= max_days`` (null fails, negatives pass), a
    season inside the range and a start date inside the day range. Repeated
    rows stay repeated. The day filter is pushed to the scan.
    """
    parsed = injuries.filter(F.col("days_missed") <= F.lit(max_days)).select(
        "player_id",
        season_start_year(F.col("season_name")).alias("season_id"),
        "injury_reason",
        normalize_text(F.col("injury_reason")).alias("_reason"),
        parse_iso_date(F.col("from_date")).alias("from_date"),
        parse_iso_date(F.col("end_date")).alias("end_date"),
        "days_missed",
    )
    kept = parsed.filter(_within(F.col("season_id"), F.lit(first_season), F.lit(last_season))).filter(
        _within(F.col("from_date"), F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    return kept.select(
        "player_id",
        "season_id",
        "injury_reason",
        classify_normalized(F.col("_reason")).alias("injury_group"),
        "from_date",
        "end_date",
        "days_missed",
    )


def clean_performances(
    performances: DataFrame, first_season: int = FIRST_SEASON, last_season: int = LAST_SEASON, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Appearance rows of the season range where the player took the pitch; null goals read 0, ``carry`` columns stay."""
    rows = with_season_id(performances.filter(F.col("nb_on_pitch") > 0)).select(
        "player_id",
        "season_id",
        *carry,
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "goals" else F.col(c) for c in COUNTERS],
    )
    return rows.filter(_within(F.col("season_id"), F.lit(first_season), F.lit(last_season)))


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Player dimension: parsed birth date, position group, height with 0 read as missing."""
    return profiles.select(
        "player_id",
        parse_iso_date(F.col("date_of_birth")).alias("date_of_birth"),
        "position",
        position_group(F.col("position")).alias("position_group"),
        F.when(F.col("height") != 0, F.col("height")).alias("height"),
    )
