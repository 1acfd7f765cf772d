"""Raw input tables, read by column name with NaN turned into null."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.numbers import nan_to_null
from ..session import tune

# Columns and types of the three raw football tables, in table order.
INJURY_COLUMNS = (
    ("player_id", "bigint"),
    ("season_name", "string"),
    ("injury_reason", "string"),
    ("from_date", "string"),
    ("end_date", "string"),
    ("days_missed", "double"),
    ("games_missed", "bigint"),
)
PERFORMANCE_COLUMNS = (
    ("player_id", "bigint"),
    ("season_name", "string"),
    ("competition_id", "string"),
    ("team_id", "bigint"),
    ("nb_in_group", "bigint"),
    ("nb_on_pitch", "bigint"),
    ("goals", "double"),
    ("assists", "bigint"),
    ("subed_in", "bigint"),
    ("subed_out", "bigint"),
    ("yellow_cards", "bigint"),
    ("goals_conceded", "bigint"),
    ("minutes_played", "bigint"),
)
PROFILE_COLUMNS = (
    ("player_id", "bigint"),
    ("player_name", "string"),
    ("date_of_birth", "string"),
    ("position", "string"),
    ("height", "double"),
    ("foot", "string"),
    ("citizenship", "string"),
)

RAW_TABLES = {
    "player_injuries": INJURY_COLUMNS,
    "player_performances": PERFORMANCE_COLUMNS,
    "player_profiles": PROFILE_COLUMNS,
}


def table_path(root: str, name: str) -> str:
    """Location of a named table under a data folder."""
    return os.path.join(root, f"{name}.parquet")


def null_nans(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column, keeping names and order."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table; raw football tables are selected by name and typed.

    Every job starts here, so this also gives the session the settings that
    the jobs rely on (UTC days, repeated keys in JSON payloads).
    """
    tune(spark)
    df = spark.read.parquet(table_path(root, name))
    columns = RAW_TABLES.get(name)
    if columns is not None:
        df = df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])
    return null_nans(df)


class RawTables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def injuries(self) -> DataFrame:
        return self.table("player_injuries")

    @property
    def performances(self) -> DataFrame:
        return self.table("player_performances")

    @property
    def profiles(self) -> DataFrame:
        return self.table("player_profiles")

    @property
    def requests(self) -> DataFrame:
        return self.table("score_requests")

    @property
    def model_features(self) -> DataFrame:
        return self.table("model_features")

    @property
    def model_weights(self) -> DataFrame:
        return self.table("model_weights")
