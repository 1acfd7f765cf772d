"""Jobs of the feature build: season keys, cleaning, panel, injury days, fills, labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.injuries import classify_normalized
from ..functions.positions import position_group
from ..functions.seasons import season_start_year
from ..functions.text import normalize_text
from ..operators import cleaning, impute
from ..operators.panel import total_days
from ..operators.columns import FEATURE_COLUMNS, KEYS, LABEL, TRAINING_COLUMNS
from ..functions.injuries import DAYS_COLUMNS as DAYS
from ..session import new_output_dir
from ..sources.sinks import read_back, write_csv, write_parquet
from ..sources.tables import RawTables
from . import sql_fragments as sql
from .pipeline import FeaturePipeline


def season_start_years(spark: SparkSession, root: str) -> DataFrame:
    """Every raw season label of appearances and injuries with its start year and row count."""
    t = RawTables(spark, root)
    labels = t.performances.select("season_name").unionByName(t.injuries.select("season_name"))
    counts = labels.groupBy("season_name").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("season_name", season_start_year(F.col("season_name")).alias("season_id"), "rows")


def unparsed_seasons(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Raw rows whose season label has no start year, per table and label.

    The rejected rows are first written, whole, to a quarantine folder per
    source table; the report is then counted from the quarantine, which is
    far smaller than the raw tables.
    """
    t = RawTables(spark, root)
    quarantine_dir = quarantine_dir or new_output_dir(spark, "season_quarantine")
    parts = []
    for source, df in (("player_performances", t.performances), ("player_injuries", t.injuries)):
        path = os.path.join(quarantine_dir, source)
        labelled = cleaning.with_season_id(df, out="_season_id")
        write_parquet(labelled.filter(F.col("_season_id").isNull()).select(*df.columns), path)
        parts.append(spark.read.parquet(path).select(F.lit(source).alias("source"), "season_name"))
    rejected = parts[0].unionByName(parts[1])
    return rejected.groupBy("source", "season_name").agg(F.count(F.lit(1)).alias("rows"))


def classify_injury_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw injury reason with its normalized text, group and spell count."""
    reasons = RawTables(spark, root).injuries.groupBy("injury_reason").agg(F.count(F.lit(1)).alias("spells"))
    normalized = reasons.withColumn("normalized_reason", normalize_text(F.col("injury_reason")))
    return normalized.select(
        "injury_reason",
        "normalized_reason",
        classify_normalized(F.col("normalized_reason")).alias("injury_group"),
        "spells",
    )


def clean_injury_spells(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_injury_spells(RawTables(spark, root).injuries)


def clean_performances(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_performances(RawTables(spark, root).performances)


def clean_profiles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_profiles(RawTables(spark, root).profiles)


def position_group_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw position with its group and the number of profiles carrying it."""
    counts = RawTables(spark, root).profiles.groupBy("position").agg(F.count(F.lit(1)).alias("players"))
    return counts.select("position", position_group(F.col("position")).alias("position_group"), "players")


def player_season_panel(spark: SparkSession, root: str) -> DataFrame:
    return FeaturePipeline(spark, root).panel


def injury_group_days(spark: SparkSession, root: str, cap: float = 365.0) -> DataFrame:
    return FeaturePipeline(spark, root, group_cap=cap).group_days


def injury_days_wide(spark: SparkSession, root: str) -> DataFrame:
    return FeaturePipeline(spark, root).wide


def height_medians_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Exact median height per position group over player-season rows."""
    return impute.group_medians(FeaturePipeline(spark, root).panel, "height", "position_group")


def median_age_fill(spark: SparkSession, root: str) -> DataFrame:
    """Exact median age over the rows that reach the feature table (before the season cap)."""
    return impute.global_median(FeaturePipeline(spark, root).eligible, "age")


def write_feature_table(features: DataFrame, path: str) -> None:
    """Write the feature table as Parquet with one folder per season, so a season reads alone."""
    write_parquet(features, path, partition_by=("season_id",), cluster_by=("player_id",))


def build_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the feature table from the raw tables, write it by season and return the written rows."""
    output = output or new_output_dir(spark, "feature_table")
    pipeline = FeaturePipeline(spark, root)
    write_feature_table(pipeline.features, output)
    pipeline.release()
    return read_back(spark, output, FEATURE_COLUMNS)


def build_training_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Label feature rows with next-season days, split by season, write one folder per split."""
    output = output or new_output_dir(spark, "training_table")
    write_parquet(
        FeaturePipeline(spark, root).training, output, partition_by=("split",), cluster_by=("season_id", "player_id")
    )
    return read_back(spark, output, TRAINING_COLUMNS)


EXPORT_COLUMNS = FEATURE_COLUMNS + ("has_next_season", LABEL)


def export_schema(spark: SparkSession, source: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields)


def export_feature_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every feature row with ``has_next_season`` and the next row's total, as headered CSV.

    ``next_season_days`` reads the player's next feature row whatever the gap;
    consumers must check ``has_next_season``.
    """
    output = output or new_output_dir(spark, "feature_export")
    rows = FeaturePipeline(spark, root).with_next_row.withColumnRenamed("next_row_days", LABEL)
    rows = rows.select(*EXPORT_COLUMNS)
    write_csv(rows, output)
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .schema(export_schema(spark, rows))
        .csv(output)
    )


def temporal_split_counts(spark: SparkSession, root: str) -> DataFrame:
    training = FeaturePipeline(spark, root).training
    return training.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) > 0).alias("positive_rows"),
        F.sum(LABEL).alias("label_sum"),
        F.count_distinct("season_id").alias("seasons"),
    )


def position_season_next_injury(spark: SparkSession, root: str) -> DataFrame:
    """Per position group and season: labelled players, those injured next season, their mean days."""
    training = FeaturePipeline(spark, root).training
    injured = F.col(LABEL) > 0
    return training.groupBy("position_group", "season_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(injured).alias("injured_next"),
        F.avg(F.when(injured, F.col(LABEL))).alias("mean_days_injured"),
    )


def orphan_injury_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Injury player-seasons that never reach the features: no qualifying appearance that season."""
    p = FeaturePipeline(spark, root)
    lost = p.wide.join(p.panel.select(*KEYS), list(KEYS), "left_anti")
    return lost.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("lost_player_seasons"), F.sum(total_days()).alias("lost_days")
    )


def unprofiled_players(spark: SparkSession, root: str) -> DataFrame:
    """Player-seasons dropped for missing profile data, under the first reason that applies."""
    filled = FeaturePipeline(spark, root).height_filled
    reason = (
        F.when(~F.col("has_profile"), F.lit("no_profile"))
        .when(F.col("position_group").isNull(), F.lit("unmapped_position"))
        .when(F.col("height").isNull(), F.lit("no_height"))
    )
    return (
        filled.select(reason.alias("reason"), "player_id")
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("players"))
    )


def preview_feature_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n feature rows by (player_id, season_id)."""
    return FeaturePipeline(spark, root).features.orderBy(*KEYS).limit(n)


# -- reference SQL (DuckDB, raw tables as views) used by the tests -------------------
_PANEL_COLUMNS = "player_id, season_id, " + sql.COUNTERS + ", position_group, height, age"
_FEATURES = ", ".join(FEATURE_COLUMNS)

SEASON_START_YEARS_SQL = (
    "WITH labels AS (SELECT season_name FROM player_performances UNION ALL SELECT season_name FROM player_injuries),"
    " counts AS (SELECT season_name, COUNT(*) AS rows FROM labels GROUP BY season_name),"
    + sql.season_ctes("s", "counts")
    + " SELECT season_name, season_id, rows FROM s"
)
UNPARSED_SEASONS_SQL = (
    "WITH"
    + sql.season_ctes("p", "player_performances", "season_name")
    + ","
    + sql.season_ctes("i", "player_injuries", "season_name")
    + " SELECT source, season_name, COUNT(*) AS rows FROM ("
    " SELECT 'player_performances' AS source, season_name FROM p WHERE season_id IS NULL"
    " UNION ALL SELECT 'player_injuries', season_name FROM i WHERE season_id IS NULL) GROUP BY ALL"
)
CLASSIFY_INJURY_REASONS_SQL = (
    "SELECT injury_reason, normalized_reason, "
    + sql.injury_group("normalized_reason")
    + " AS injury_group, spells FROM (SELECT injury_reason, "
    + sql.normalized("injury_reason")
    + " AS normalized_reason, COUNT(*) AS spells FROM player_injuries GROUP BY injury_reason)"
)
CLEAN_INJURY_SPELLS_SQL = sql.feature_sql(
    "SELECT player_id, season_id, injury_reason, injury_group, from_date, end_date, days_missed FROM spells"
)
CLEAN_PERFORMANCES_SQL = sql.feature_sql("SELECT * FROM perf")
POSITION_GROUP_MAPPING_SQL = (
    "SELECT position, " + sql.position_group("position") + " AS position_group, COUNT(*) AS players"
    " FROM player_profiles GROUP BY position"
)
CLEAN_PROFILES_SQL = sql.feature_sql("SELECT * FROM profiles")
PLAYER_SEASON_PANEL_SQL = sql.feature_sql(f"SELECT {_PANEL_COLUMNS} FROM panel")
INJURY_GROUP_DAYS_SQL = sql.feature_sql("SELECT * FROM group_days")
INJURY_DAYS_WIDE_SQL = sql.feature_sql("SELECT * FROM wide")
HEIGHT_MEDIANS_BY_POSITION_SQL = sql.feature_sql("SELECT * FROM height_medians")
MEDIAN_AGE_FILL_SQL = sql.feature_sql("SELECT * FROM age_median")
BUILD_FEATURE_TABLE_SQL = sql.feature_sql(f"SELECT {_FEATURES} FROM features")
BUILD_TRAINING_TABLE_SQL = sql.feature_sql(f"SELECT {', '.join(TRAINING_COLUMNS)} FROM training")
EXPORT_FEATURE_TABLE_SQL = sql.feature_sql(
    f"SELECT {_FEATURES}, COALESCE(_next_season = season_id + 1, false) AS has_next_season,"
    " _next_days AS next_season_days FROM next_rows"
)
TEMPORAL_SPLIT_COUNTS_SQL = sql.feature_sql(
    "SELECT split, COUNT(*) AS rows, COUNT(*) FILTER (WHERE next_season_days > 0) AS positive_rows,"
    " SUM(next_season_days) AS label_sum, COUNT(DISTINCT season_id) AS seasons FROM training GROUP BY split"
)
POSITION_SEASON_NEXT_INJURY_SQL = sql.feature_sql(
    "SELECT position_group, season_id, COUNT(*) AS players,"
    " COUNT(*) FILTER (WHERE next_season_days > 0) AS injured_next,"
    " AVG(next_season_days) FILTER (WHERE next_season_days > 0) AS mean_days_injured"
    " FROM training GROUP BY position_group, season_id"
)
ORPHAN_INJURY_SEASONS_SQL = sql.feature_sql(
    "SELECT w.season_id, COUNT(*) AS lost_player_seasons, SUM("
    + " + ".join(f"w.{c}" for c in DAYS)
    + ") AS lost_days FROM wide w ANTI JOIN panel p ON w.player_id = p.player_id AND w.season_id = p.season_id"
    " GROUP BY w.season_id"
)
UNPROFILED_PLAYERS_SQL = sql.feature_sql(
    "SELECT reason, COUNT(*) AS rows, COUNT(DISTINCT player_id) AS players FROM ("
    " SELECT player_id, CASE WHEN NOT has_profile THEN 'no_profile'"
    " WHEN position_group IS NULL THEN 'unmapped_position' WHEN height IS NULL THEN 'no_height' END AS reason"
    " FROM filled) WHERE reason IS NOT NULL GROUP BY reason"
)
PREVIEW_FEATURE_ROWS_SQL = sql.feature_sql(f"SELECT {_FEATURES} FROM features ORDER BY player_id, season_id LIMIT 5")
