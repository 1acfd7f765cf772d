"""How far repeated raw rows distort the feature table.

The feature build adds up every raw row, so a file loaded twice doubles a
player's counters. ``repeated_row_impact`` builds the table from all rows and
from distinct ones and compares them column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import KEYS, NUMERIC_FEATURES
from ..sources.tables import RawTables
from .pipeline import FeaturePipeline

TOLERANCE = 1e-6
NAMED_IDS = 10  # repeated ids that the error names


class DistinctTables(RawTables):
    """The raw tables with rows that are identical in every column counted once."""

    @property
    def injuries(self) -> DataFrame:
        return super().injuries.distinct()

    @property
    def performances(self) -> DataFrame:
        return super().performances.distinct()


def require_unique_players(profiles: DataFrame) -> None:
    """Raise a ValueError that names player ids with more than one profile, if there are any."""
    counts = profiles.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = [r["player_id"] for r in counts.filter("n > 1").orderBy("player_id").take(NAMED_IDS)]
    if repeated:
        raise ValueError(f"player_profiles holds these player ids more than once: {', '.join(map(str, repeated))}")


def column_changes(given: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per numeric feature column: its mean in both tables and the keys whose values differ.

    A key that only one of the tables has counts as changed in every column.
    """
    sides = {"given": given, "distinct": distinct}
    packed = [
        df.select(*KEYS, F.struct(*[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]).alias(name))
        for name, df in sides.items()
    ]
    both = packed[0].join(packed[1], list(KEYS), "full")
    one_sided = F.col("given").isNull() | F.col("distinct").isNull()

    def row(column: str):
        a, b = F.col(f"given.{column}"), F.col(f"distinct.{column}")
        differ = one_sided | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) > TOLERANCE, F.lit(False))
        return F.struct(
            F.lit(column).alias("column_name"),
            F.avg(a).alias("given_mean"),
            F.avg(b).alias("distinct_mean"),
            F.count_if(differ).alias("changed_rows"),
        )

    return both.agg(F.array(*[row(c) for c in NUMERIC_FEATURES]).alias("columns")).select(F.inline("columns"))


def repeated_row_impact(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns built from all raw rows against those from distinct ones; fails if a player has two profiles."""
    require_unique_players(RawTables(spark, root).profiles)
    distinct = FeaturePipeline(spark, root, tables=DistinctTables(spark, root))
    return column_changes(FeaturePipeline(spark, root).features, distinct.features)
