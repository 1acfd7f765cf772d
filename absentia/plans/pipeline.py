"""The feature build as one object whose stages can be inspected and reused.

Raw tables -> clean spells, appearances and profiles -> player-season panel
and injury days -> median fills -> feature table -> labels and splits.

The panel (one row per player and season, far smaller than the raw
appearance table) is persisted because three things read it: the height
medians, the age median and the feature rows themselves.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.injuries import DAYS_COLUMNS
from ..operators import cleaning, impute, labels, panel
from ..operators.columns import FEATURE_COLUMNS, KEYS
from ..sources.tables import RawTables

MAX_SEASON_DAYS = 365.0


class FeaturePipeline:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        group_cap: float = panel.MAX_GROUP_DAYS,
        season_cap: float = MAX_SEASON_DAYS,
        tables: RawTables | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = tables or RawTables(spark, root)
        self.group_cap = group_cap
        self.season_cap = season_cap

    # -- cleaned inputs -------------------------------------------------
    @cached_property
    def spells(self) -> DataFrame:
        return cleaning.clean_injury_spells(self.tables.injuries)

    @cached_property
    def performances(self) -> DataFrame:
        return cleaning.clean_performances(self.tables.performances)

    @cached_property
    def profiles(self) -> DataFrame:
        return cleaning.clean_profiles(self.tables.profiles)

    # -- panel and injuries --------------------------------------------
    @cached_property
    def flagged_panel(self) -> DataFrame:
        """The panel plus ``has_profile``, persisted for the median fits and the audits."""
        profiles = self.profiles.withColumn("has_profile", F.lit(True))
        sums = panel.player_season_panel(self.performances, profiles, carry=("has_profile",))
        joined = sums.withColumn("has_profile", F.coalesce(F.col("has_profile"), F.lit(False)))
        return joined.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Free the persisted panel once the outputs are written; what still reads it computes it anew."""
        self.flagged_panel.unpersist()

    @cached_property
    def panel(self) -> DataFrame:
        return self.flagged_panel.drop("has_profile")

    @cached_property
    def group_days(self) -> DataFrame:
        return panel.injury_group_days(self.spells, self.group_cap)

    @cached_property
    def wide(self) -> DataFrame:
        return panel.injury_days_wide(self.group_days)

    # -- median fills ----------------------------------------------------
    @cached_property
    def height_medians(self) -> dict:
        return impute.fit_group_medians(self.panel, "height", "position_group")

    @cached_property
    def height_filled(self) -> DataFrame:
        """Flagged panel with missing heights taken from the position group's median."""
        return self.flagged_panel.withColumn(
            "height", impute.fill_from_map(F.col("height"), F.col("position_group"), self.height_medians)
        )

    @cached_property
    def eligible(self) -> DataFrame:
        """Panel rows that reach the feature table: mapped position and a (filled) height."""
        return self.height_filled.filter(
            F.col("position_group").isNotNull() & F.col("height").isNotNull()
        ).drop("has_profile")

    @cached_property
    def age_median(self):
        row = impute.global_median(self.eligible, "age").collect()[0]
        return row["median_age"]

    # -- outputs ----------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """The 25-column feature table (unwritten)."""
        joined = self.eligible.join(self.wide, list(KEYS), "left")
        age = F.col("age").cast("double")
        if self.age_median is not None:
            age = F.coalesce(age, F.lit(float(self.age_median)))
        filled = joined.select(
            *[c for c in self.eligible.columns if c != "age"],
            age.alias("age"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in DAYS_COLUMNS],
        ).withColumn("total_days_missed", panel.total_days())
        return filled.filter(F.col("total_days_missed") <= F.lit(self.season_cap)).select(*FEATURE_COLUMNS)

    @cached_property
    def training(self) -> DataFrame:
        return labels.label_and_split(self.features)

    @cached_property
    def with_next_row(self) -> DataFrame:
        return labels.with_next_row(self.features)
