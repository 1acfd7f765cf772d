"""Refresh of a written feature table when a season disappears and the job stops half-way."""

import pytest
from pyspark.sql import functions as F

from absentia.functions.seasons import season_start_year
from absentia.operators.columns import FEATURE_COLUMNS
from absentia.plans import refresh
from absentia.plans.features import build_feature_table
from absentia.session import new_output_dir
from absentia.sources.tables import table_path


def test_stop_before_an_emptied_season(spark, small_root, monkeypatch):
    table = new_output_dir(spark, "features")
    built = build_feature_table(spark, small_root, table)
    season = built.agg(F.max("season_id")).first()[0]
    current = new_output_dir(spark, "raw")
    for name in ("player_performances", "player_injuries", "player_profiles"):
        rows = spark.read.parquet(table_path(small_root, name))
        if name == "player_performances":
            rows = rows.filter(~season_start_year(F.col("season_name")).eqNullSafe(F.lit(season)))
        rows.write.parquet(table_path(current, name))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "empty_seasons", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_feature_table(spark, current, table)
    refreshed = refresh.refresh_feature_table(spark, current, table)
    rebuilt = build_feature_table(spark, current, new_output_dir(spark, "rebuilt"))
    assert refreshed.filter(F.col("season_id") == season).count() == 0
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_changed_seasons_in_any_order_of_rows(spark):
    blank = {c: F.lit(0.0) for c in FEATURE_COLUMNS}
    rows = spark.range(8).select(*[v.alias(c) for c, v in (blank | {
        "player_id": F.col("id"), "season_id": (2001 + F.col("id") % 4).cast("int"),
        "position_group": F.lit("Attack"), "height": F.col("id") + 170.0, "age": F.lit(None).cast("double"),
    }).items()])
    season, first = F.col("season_id"), F.col("player_id") < 4
    # 2001: two players swap heights; 2002: a value moves to the next column; 2003: one key replaced; 2004: only reordered.
    changed = (
        rows.withColumn("height", F.when(season == 2001, 344.0 - F.col("height")).otherwise(F.col("height")))
        .withColumn("age", F.when((season == 2002) & first, F.col("days_missed_muscle")))
        .withColumn("days_missed_muscle", F.when((season == 2002) & first, F.lit(None)).otherwise(F.col("days_missed_muscle")))
        .withColumn("player_id", F.when((season == 2003) & first, F.lit(99)).otherwise(F.col("player_id")))
        .orderBy(F.desc("player_id"))
    )
    assert refresh.changed_seasons(rows, changed) == [2001, 2002, 2003]
    assert refresh.changed_seasons(rows, rows.filter("season_id != 2004")) == [2004]
    assert refresh.changed_seasons(rows.filter("false"), rows) == [2001, 2002, 2003, 2004]


def test_refresh_keeps_nothing_in_memory(spark, small_root):
    def kept():
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    before = kept()
    table = new_output_dir(spark, "features")
    build_feature_table(spark, small_root, table)
    refresh.refresh_feature_table(spark, small_root, table)
    assert kept() <= before
