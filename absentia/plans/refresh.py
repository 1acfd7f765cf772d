"""Keep a written feature table current by upsert.

The feature table depends on global medians, so any raw change can move
rows of untouched players; the new contents are therefore recomputed from
the raw tables, compared with the written table by 128-bit digests of each
season's rows, and only the season folders holding an inserted, changed or deleted
key are touched:
seasons that still have rows are rewritten (dynamic partition overwrite), then
those that lost every row are emptied. A rerun with no new input finds no
difference and writes nothing. Because the new contents come from the raw
tables alone, a job stopped at any point converges when run again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import FEATURE_COLUMNS
from .pipeline import FeaturePipeline


def season_digests(rows: DataFrame) -> DataFrame:
    """Per season, its row count and the sums of two 64-bit hashes of every whole row, whatever the order of rows.

    The hashes are summed in halves of 32 bits, which cannot overflow, and pass
    over nulls, so they also take which columns are null. Only one row per task
    and season is moved.
    """
    values = [*FEATURE_COLUMNS, *[F.col(c).isNull() for c in FEATURE_COLUMNS]]
    hashed = rows.select("season_id", *[F.xxhash64(F.lit(seed), *values).alias(f"h{seed}") for seed in (1, 2)])
    halves = [half for h in ("h1", "h2") for half in (F.col(h).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return hashed.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(half).alias(f"sum{i}") for i, half in enumerate(halves)]
    )


def changed_seasons(old: DataFrame, new: DataFrame) -> list[int]:
    """Seasons holding a key that was inserted, deleted or whose row differs."""
    # One row per season: a small, bounded list.
    before, after = ({r["season_id"]: r for r in season_digests(rows).collect()} for rows in (old, new))
    return sorted(s for s in before.keys() | after.keys() if before.get(s) != after.get(s))


def rewrite_seasons(new: DataFrame, table: str, seasons: list[int]) -> None:
    """Replace the folders of ``seasons`` by their rows in ``new``; a season without rows is left as it is."""
    order = ["season_id", "player_id"]
    rows = new.filter(F.col("season_id").isin(seasons)).repartitionByRange(*order).sortWithinPartitions(*order)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season_id").parquet(table)


def empty_seasons(new: DataFrame, table: str, seasons: list[int]) -> None:
    """Replace each season's folder by a file without rows."""
    for season in seasons:
        nothing = new.filter("false").drop("season_id").coalesce(1)
        nothing.write.mode("overwrite").parquet(f"{table.rstrip('/')}/season_id={season}")


def refresh_feature_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Upsert the feature table at ``table`` so it equals the build over the raw tables under ``root``."""
    pipeline = FeaturePipeline(spark, root)
    new = pipeline.features.persist(StorageLevel.MEMORY_AND_DISK)
    # With the schema given, a table that holds no files yet reads as empty.
    written = spark.read.schema(new.schema).parquet(table).select(*FEATURE_COLUMNS)
    try:
        seasons = changed_seasons(written, new)
        pipeline.release()
        if seasons:
            remaining = {r["season_id"] for r in new.select("season_id").distinct().collect()}
            rewrite_seasons(new, table, [s for s in seasons if s in remaining])
            empty_seasons(new, table, [s for s in seasons if s not in remaining])
    finally:
        new.unpersist()
    return spark.read.schema(new.schema).parquet(table).select(*FEATURE_COLUMNS)
