"""Each job against its reference SQL (DuckDB over the same tables)."""

import pytest

from absentia.plans import features, monitoring, profiling

from .compare import assert_same

CASES = [
    ("season_start_years", features.season_start_years, features.SEASON_START_YEARS_SQL),
    ("unparsed_seasons", features.unparsed_seasons, features.UNPARSED_SEASONS_SQL),
    ("classify_injury_reasons", features.classify_injury_reasons, features.CLASSIFY_INJURY_REASONS_SQL),
    ("clean_injury_spells", features.clean_injury_spells, features.CLEAN_INJURY_SPELLS_SQL),
    ("clean_performances", features.clean_performances, features.CLEAN_PERFORMANCES_SQL),
    ("position_group_mapping", features.position_group_mapping, features.POSITION_GROUP_MAPPING_SQL),
    ("clean_profiles", features.clean_profiles, features.CLEAN_PROFILES_SQL),
    ("player_season_panel", features.player_season_panel, features.PLAYER_SEASON_PANEL_SQL),
    ("injury_group_days", features.injury_group_days, features.INJURY_GROUP_DAYS_SQL),
    ("injury_days_wide", features.injury_days_wide, features.INJURY_DAYS_WIDE_SQL),
    ("height_medians_by_position", features.height_medians_by_position, features.HEIGHT_MEDIANS_BY_POSITION_SQL),
    ("median_age_fill", features.median_age_fill, features.MEDIAN_AGE_FILL_SQL),
    ("build_feature_table", features.build_feature_table, features.BUILD_FEATURE_TABLE_SQL),
    ("build_training_table", features.build_training_table, features.BUILD_TRAINING_TABLE_SQL),
    ("export_feature_table", features.export_feature_table, features.EXPORT_FEATURE_TABLE_SQL),
    ("temporal_split_counts", features.temporal_split_counts, features.TEMPORAL_SPLIT_COUNTS_SQL),
    ("position_season_next_injury", features.position_season_next_injury, features.POSITION_SEASON_NEXT_INJURY_SQL),
    ("orphan_injury_seasons", features.orphan_injury_seasons, features.ORPHAN_INJURY_SEASONS_SQL),
    ("unprofiled_players", features.unprofiled_players, features.UNPROFILED_PLAYERS_SQL),
    ("preview_feature_rows", features.preview_feature_rows, features.PREVIEW_FEATURE_ROWS_SQL),
    ("correlation_matrix", profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    ("target_correlations", profiling.target_correlations, profiling.TARGET_CORRELATIONS_SQL),
    ("collinear_pairs", profiling.collinear_pairs, profiling.COLLINEAR_PAIRS_SQL),
    ("box_stats_by_target", profiling.box_stats_by_target, profiling.BOX_STATS_BY_TARGET_SQL),
    ("target_box_by_position", profiling.target_box_by_position, profiling.TARGET_BOX_BY_POSITION_SQL),
    ("reason_counts", profiling.reason_counts, profiling.REASON_COUNTS_SQL),
    ("season_counts", profiling.season_counts, profiling.SEASON_COUNTS_SQL),
    ("injury_group_shares", profiling.injury_group_shares, profiling.INJURY_GROUP_SHARES_SQL),
    ("zero_inflation", profiling.zero_inflation, profiling.ZERO_INFLATION_SQL),
    ("describe_raw_numeric", profiling.describe_raw_numeric, profiling.DESCRIBE_RAW_NUMERIC_SQL),
    ("describe_features", profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    ("describe_spell_dates", profiling.describe_spell_dates, profiling.DESCRIBE_SPELL_DATES_SQL),
    ("null_counts_raw", profiling.null_counts_raw, profiling.NULL_COUNTS_RAW_SQL),
    ("null_counts_features", profiling.null_counts_features, profiling.NULL_COUNTS_FEATURES_SQL),
    ("unparsed_dates", profiling.unparsed_dates, profiling.UNPARSED_DATES_SQL),
    ("stage_audit", profiling.stage_audit, profiling.STAGE_AUDIT_SQL),
    ("persistence_baseline_metrics", profiling.persistence_baseline_metrics, profiling.PERSISTENCE_BASELINE_METRICS_SQL),
    ("injury_recurrence", monitoring.injury_recurrence, monitoring.INJURY_RECURRENCE_SQL),
    ("most_injured_players", monitoring.most_injured_players, monitoring.MOST_INJURED_PLAYERS_SQL),
    ("injury_burden_by_position", monitoring.injury_burden_by_position, monitoring.INJURY_BURDEN_BY_POSITION_SQL),
]


@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, small_root, name, job, reference):
    assert_same(job(spark, small_root), reference, small_root)
