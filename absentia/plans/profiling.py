"""Profiling and audit jobs over the raw tables, the feature table and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import is_unparsed_date
from ..functions.text import normalize_text
from ..operators import stats
from ..operators.columns import (
    CORRELATION_COLUMNS,
    FEATURE_COLUMNS,
    LABEL,
    LOG_LABEL,
    NUMERIC_FEATURES,
)
from ..operators.metrics import metric_table
from ..operators.ranking import row_positions
from ..sources.tables import RawTables, read_table
from . import sql_fragments as sql
from .features import export_feature_table
from .pipeline import FeaturePipeline

BOX_COLUMNS = tuple(c for c in CORRELATION_COLUMNS if c != LOG_LABEL)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every ordered pair of the 22 numeric features and the log label."""
    return stats.correlation_matrix(FeaturePipeline(spark, root).training, list(CORRELATION_COLUMNS))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's correlation with the log label, strongest positive first (null last)."""
    corr = correlation_matrix(spark, root)
    rows = corr.filter((F.col("col_b") == LOG_LABEL) & (F.col("col_a") != LOG_LABEL)).select(
        F.col("col_a").alias("column_name"), "r"
    )
    # 22 rows, one per feature column: a single ordered window is fine here.
    order = Window.orderBy(F.col("r").desc_nulls_last(), F.col("column_name").asc())
    return rows.withColumn("rank", F.row_number().over(order).cast("bigint"))


def collinear_pairs(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Unordered pairs of distinct columns with |r| >= threshold (col_a < col_b)."""
    corr = correlation_matrix(spark, root)
    return corr.filter((F.col("col_a") < F.col("col_b")) & (F.abs(F.col("r")) >= threshold))


def box_stats_by_target(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of each numeric feature within each distinct log-label value."""
    training = FeaturePipeline(spark, root).training
    out = stats.box_stats(training, list(BOX_COLUMNS), LOG_LABEL)
    return out.select(
        "column_name", F.col(LOG_LABEL).alias("label"), "n", "q1", "median", "q3",
        "low_whisker", "high_whisker", "outliers",
    )


def target_box_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the log label within each position group."""
    training = FeaturePipeline(spark, root).training
    return stats.box_stats(training, [LOG_LABEL], "position_group", name_col=None)


def reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean spells and distinct players per normalized reason, ranked by spells (then reason)."""
    spells = FeaturePipeline(spark, root).spells
    counts = (
        spells.select(normalize_text(F.col("injury_reason")).alias("normalized_reason"), "player_id")
        .filter(F.col("normalized_reason").isNotNull())
        .groupBy("normalized_reason")
        .agg(F.count(F.lit(1)).alias("spells"), F.count_distinct("player_id").alias("players"))
    )
    # Free text: the number of distinct reasons grows with the data, so the
    # ranking is distributed rather than a single-partition window.
    order = [F.col("spells").desc(), F.col("normalized_reason").asc()]
    return row_positions(counts, order, "rank").select("normalized_reason", "spells", "players", "rank")


def season_counts(spark: SparkSession, root: str) -> DataFrame:
    p = FeaturePipeline(spark, root)
    perf = p.performances.groupBy("season_id").agg(F.count(F.lit(1)).alias("rows"))
    inj = p.spells.groupBy("season_id").agg(F.count(F.lit(1)).alias("rows"))
    return perf.select(F.lit("performances").alias("source"), "season_id", "rows").unionByName(
        inj.select(F.lit("injuries").alias("source"), "season_id", "rows")
    )


def injury_group_shares(spark: SparkSession, root: str) -> DataFrame:
    """Clean spells per injury group and their share of all clean spells."""
    counts = FeaturePipeline(spark, root).spells.groupBy("injury_group").agg(F.count(F.lit(1)).alias("spells"))
    # At most eleven group rows: the total is a window over that tiny table.
    total = F.sum("spells").over(Window.partitionBy())
    return counts.select("injury_group", "spells", (F.col("spells") / total).alias("share"))


def zero_inflation(spark: SparkSession, root: str) -> DataFrame:
    training = FeaturePipeline(spark, root).training
    label_class = F.when(F.col(LABEL) == 0, F.lit("zero")).otherwise(F.lit("non_zero"))
    return training.groupBy(label_class.alias("label_class")).agg(F.count(F.lit(1)).alias("rows"))


RAW_NUMERIC = {
    "player_injuries": ["days_missed", "games_missed"],
    "player_performances": [
        "nb_in_group", "nb_on_pitch", "goals", "assists", "subed_in", "subed_out",
        "yellow_cards", "goals_conceded", "minutes_played",
    ],
    "player_profiles": ["height"],
}


def describe_raw_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every numeric column of the three raw tables."""
    parts = [
        stats.describe_columns(read_table(spark, root, table), cols).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, cols in RAW_NUMERIC.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_columns(FeaturePipeline(spark, root).features, list(NUMERIC_FEATURES))


def approx_describe_features(spark: SparkSession, root: str) -> DataFrame:
    """As describe_features, with approximate quartiles for tables too large for exact ones."""
    return stats.describe_columns(FeaturePipeline(spark, root).features, list(NUMERIC_FEATURES), approximate=True)


def describe_spell_dates(spark: SparkSession, root: str) -> DataFrame:
    return stats.describe_dates(FeaturePipeline(spark, root).spells, ["from_date", "end_date"])


def null_counts_raw(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        stats.null_counts(read_table(spark, root, table)).select(F.lit(table).alias("table_name"), "*")
        for table in RAW_NUMERIC
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def null_counts_features(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the exported feature table (read back from its CSV)."""
    return stats.null_counts(export_feature_table(spark, root))


def unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw date texts that do not parse, per table and column, with their row counts."""
    t = RawTables(spark, root)
    sources = [
        ("player_injuries", "from_date", t.injuries),
        ("player_injuries", "end_date", t.injuries),
        ("player_profiles", "date_of_birth", t.profiles),
    ]
    parts = [
        df.filter(is_unparsed_date(F.col(col))).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("raw_value")
        )
        for table, col, df in sources
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("table_name", "column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def stage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and the largest days value at each stage of the feature build.

    The stages are aggregated lazily and unioned, so Spark runs them as one
    job that reuses shared scans.
    """
    p = FeaturePipeline(spark, root)
    t = p.tables
    stages = [
        ("raw_injuries", t.injuries, "days_missed"),
        ("raw_performances", t.performances, None),
        ("raw_profiles", t.profiles, None),
        ("clean_injury_spells", p.spells, "days_missed"),
        ("clean_performances", p.performances, None),
        ("player_season_panel", p.panel, None),
        ("injury_group_days", p.group_days, "total_days_missed"),
        ("injury_days_wide", p.wide, None),
        ("build_feature_table", p.features, "total_days_missed"),
        ("build_training_table", p.training, None),
    ]
    parts = []
    for name, df, days in stages:
        max_days = F.max(days).cast("double") if days else F.lit(None).cast("double")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), max_days.alias("max_days")).select(
                F.lit(name).alias("stage"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"), "max_days"
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def persistence_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per split, the naive forecast 'next season repeats this season' scored by the three metrics."""
    training = FeaturePipeline(spark, root).training
    return metric_table(training, LABEL, "total_days_missed", by=("split",))


# -- reference SQL (DuckDB, raw tables as views) used by the tests -------------------
def _describe_sql(source: str, columns: list[str], prefix: str = "") -> str:
    parts = []
    for c in columns:
        x = sql.nan_null(f"CAST({c} AS DOUBLE)")
        parts.append(
            f"SELECT {prefix}'{c}' AS column_name, COUNT({x}) AS count, AVG({x}) AS mean, STDDEV_SAMP({x}) AS stddev,"
            f" MIN({x}) AS min, QUANTILE_CONT({x}, 0.25) AS q25, QUANTILE_CONT({x}, 0.5) AS q50,"
            f" QUANTILE_CONT({x}, 0.75) AS q75, MAX({x}) AS max FROM {source}"
        )
    return " UNION ALL ".join(parts)


def _null_sql(table: str, columns: list[str], prefix: str = "") -> str:
    parts = []
    for c in columns:
        test = f"{c} IS NULL" if c in _TEXT_COLUMNS else f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"
        parts.append(
            f"SELECT {prefix}'{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {test}) AS nulls FROM {table}"
        )
    return " UNION ALL ".join(parts)


_TEXT_COLUMNS = {
    "season_name", "injury_reason", "from_date", "end_date", "competition_id", "player_name",
    "date_of_birth", "position", "foot", "citizenship", "position_group", "has_next_season",
}
_RAW_COLUMNS = {
    "player_injuries": ["player_id", "season_name", "injury_reason", "from_date", "end_date", "days_missed", "games_missed"],
    "player_performances": [
        "player_id", "season_name", "competition_id", "team_id", "nb_in_group", "nb_on_pitch", "goals", "assists",
        "subed_in", "subed_out", "yellow_cards", "goals_conceded", "minutes_played",
    ],
    "player_profiles": ["player_id", "player_name", "date_of_birth", "position", "height", "foot", "citizenship"],
}


def _metric_sql(source: str, y: str, p: str) -> str:
    """rows, mae, spearman (average ranks) and top-decile capture per split."""
    return (
        f"ranked AS (SELECT split, player_id, season_id, {y} AS y, {p} AS p,"
        " RANK() OVER (PARTITION BY split ORDER BY y) + (COUNT(*) OVER (PARTITION BY split, y) - 1) / 2.0 AS ry,"
        " RANK() OVER (PARTITION BY split ORDER BY p) + (COUNT(*) OVER (PARTITION BY split, p) - 1) / 2.0 AS rp,"
        " ROW_NUMBER() OVER (PARTITION BY split ORDER BY p DESC, player_id, season_id) AS pos,"
        f" COUNT(*) OVER (PARTITION BY split) AS n FROM {source})"
        " SELECT split, COUNT(*) AS rows, AVG(ABS(y - p)) AS mae,"
        " CASE WHEN VAR_SAMP(ry) > 0 AND VAR_SAMP(rp) > 0 THEN CORR(ry, rp) END AS spearman,"
        " AVG(CASE WHEN pos <= FLOOR(0.1 * n) THEN CAST(y > 0 AS DOUBLE) END) AS top_capture"
        " FROM ranked GROUP BY split"
    )


def _corr_sql(columns: list[str]) -> str:
    aggs = []
    for a in columns:
        for b in columns:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            va = f"VAR_SAMP({a}) FILTER (WHERE {both})"
            vb = f"VAR_SAMP({b}) FILTER (WHERE {both})"
            value = "1.0" if a == b else f"GREATEST(-1.0, LEAST(1.0, CORR({a}, {b})))"
            aggs.append(f'CASE WHEN {va} > 0 AND {vb} > 0 THEN {value} END AS "{a}|{b}"')
    return (
        "pairs AS (SELECT " + ", ".join(aggs) + " FROM training)"
        " SELECT split_part(pair, '|', 1) AS col_a, split_part(pair, '|', 2) AS col_b, CAST(r AS DOUBLE) AS r"
        " FROM pairs UNPIVOT INCLUDE NULLS (r FOR pair IN (COLUMNS(*)))"
    )


def _box_sql(long_source: str, by: str) -> str:
    return (
        f"q AS (SELECT column_name, {by}, QUANTILE_CONT(v, 0.25) AS q1, QUANTILE_CONT(v, 0.5) AS median,"
        f" QUANTILE_CONT(v, 0.75) AS q3, COUNT(v) AS n FROM {long_source} WHERE {by} IS NOT NULL GROUP BY ALL)"
        f" SELECT q.column_name, q.{by}, q.n, q.q1, q.median, q.q3,"
        " MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS low_whisker,"
        " MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS high_whisker,"
        " COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers"
        f" FROM q JOIN {long_source} l ON q.column_name = l.column_name AND q.{by} = l.{by}"
        f" WHERE q.n > 0 GROUP BY q.column_name, q.{by}, q.n, q.q1, q.median, q.q3"
    )


_BOX_LONG = (
    "long AS (SELECT column_name, log_next_season_days AS label, CAST(v AS DOUBLE) AS v FROM"
    " (UNPIVOT (SELECT log_next_season_days, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in BOX_COLUMNS)
    + " FROM training) ON " + ", ".join(BOX_COLUMNS) + " INTO NAME column_name VALUE v))"
)

CORRELATION_MATRIX_SQL = sql.feature_sql(", " + _corr_sql(list(CORRELATION_COLUMNS)))
TARGET_CORRELATIONS_SQL = sql.feature_sql(
    ", " + _corr_sql(list(CORRELATION_COLUMNS)).replace(" SELECT split_part", ", m AS (SELECT split_part", 1)
    + ") SELECT col_a AS column_name, r, ROW_NUMBER() OVER (ORDER BY r DESC NULLS LAST, col_a) AS rank"
    f" FROM m WHERE col_b = '{LOG_LABEL}' AND col_a <> '{LOG_LABEL}'"
)
COLLINEAR_PAIRS_SQL = sql.feature_sql(
    ", " + _corr_sql(list(CORRELATION_COLUMNS)).replace(" SELECT split_part", ", m AS (SELECT split_part", 1)
    + ") SELECT col_a, col_b, r FROM m WHERE col_a < col_b AND ABS(r) >= 0.9"
)
BOX_STATS_BY_TARGET_SQL = sql.feature_sql(", " + _BOX_LONG + ", " + _box_sql("long", "label"))
TARGET_BOX_BY_POSITION_SQL = sql.feature_sql(
    ", long AS (SELECT 'label' AS column_name, position_group, log_next_season_days AS v FROM training), "
    + _box_sql("long", "position_group")
).replace("SELECT q.column_name, q.position_group", "SELECT q.position_group")
REASON_COUNTS_SQL = sql.feature_sql(
    ", r AS (SELECT " + sql.normalized("injury_reason") + " AS normalized_reason, COUNT(*) AS spells,"
    " COUNT(DISTINCT player_id) AS players FROM spells WHERE injury_reason IS NOT NULL GROUP BY 1)"
    " SELECT *, ROW_NUMBER() OVER (ORDER BY spells DESC, normalized_reason) AS rank FROM r"
)
SEASON_COUNTS_SQL = sql.feature_sql(
    " SELECT 'performances' AS source, season_id, COUNT(*) AS rows FROM perf GROUP BY season_id"
    " UNION ALL SELECT 'injuries', season_id, COUNT(*) FROM spells GROUP BY season_id"
)
INJURY_GROUP_SHARES_SQL = sql.feature_sql(
    " SELECT injury_group, COUNT(*) AS spells, COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM spells GROUP BY 1"
)
ZERO_INFLATION_SQL = sql.feature_sql(
    " SELECT CASE WHEN next_season_days = 0 THEN 'zero' ELSE 'non_zero' END AS label_class, COUNT(*) AS rows"
    " FROM training GROUP BY 1"
)
DESCRIBE_RAW_NUMERIC_SQL = " UNION ALL ".join(
    _describe_sql(table, cols, f"'{table}' AS table_name, ") for table, cols in RAW_NUMERIC.items()
)
DESCRIBE_FEATURES_SQL = sql.feature_sql(" " + _describe_sql("features", list(NUMERIC_FEATURES)))
DESCRIBE_SPELL_DATES_SQL = sql.feature_sql(
    " " + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT({c}) AS count, MIN({c}) AS min,"
        f" to_timestamp(AVG(epoch({c}))) AS mean, to_timestamp(QUANTILE_CONT(epoch({c}), 0.25)) AS q25,"
        f" to_timestamp(QUANTILE_CONT(epoch({c}), 0.5)) AS q50, to_timestamp(QUANTILE_CONT(epoch({c}), 0.75)) AS q75,"
        f" MAX({c}) AS max FROM spells"
        for c in ("from_date", "end_date")
    )
)
NULL_COUNTS_RAW_SQL = " UNION ALL ".join(
    _null_sql(table, cols, f"'{table}' AS table_name, ") for table, cols in _RAW_COLUMNS.items()
)
NULL_COUNTS_FEATURES_SQL = sql.feature_sql(
    ", export AS (SELECT * EXCLUDE (_next_season, _next_days), _next_days AS next_season_days,"
    " COALESCE(_next_season = season_id + 1, false) AS has_next_season FROM next_rows) "
    + _null_sql("export", list(FEATURE_COLUMNS) + ["has_next_season", LABEL])
)
UNPARSED_DATES_SQL = (
    "SELECT table_name, column_name, raw_value, COUNT(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value FROM {t}"
        f" WHERE {c} IS NOT NULL AND {sql.iso_date(c)} IS NULL"
        for t, c in (("player_injuries", "from_date"), ("player_injuries", "end_date"), ("player_profiles", "date_of_birth"))
    )
    + ") GROUP BY ALL"
)
STAGE_AUDIT_SQL = sql.feature_sql(
    " SELECT 'raw_injuries' AS stage, COUNT(*) AS rows, 7 AS columns, MAX(" + sql.nan_null("days_missed")
    + ") AS max_days FROM player_injuries"
    " UNION ALL SELECT 'raw_performances', COUNT(*), 13, NULL FROM player_performances"
    " UNION ALL SELECT 'raw_profiles', COUNT(*), 7, NULL FROM player_profiles"
    " UNION ALL SELECT 'clean_injury_spells', COUNT(*), 7, MAX(days_missed) FROM spells"
    " UNION ALL SELECT 'clean_performances', COUNT(*), 10, NULL FROM perf"
    " UNION ALL SELECT 'player_season_panel', COUNT(*), 13, NULL FROM panel"
    " UNION ALL SELECT 'injury_group_days', COUNT(*), 5, MAX(total_days_missed) FROM group_days"
    " UNION ALL SELECT 'injury_days_wide', COUNT(*), 13, NULL FROM wide"
    " UNION ALL SELECT 'build_feature_table', COUNT(*), 25, MAX(total_days_missed) FROM features"
    " UNION ALL SELECT 'build_training_table', COUNT(*), 28, NULL FROM training"
)
PERSISTENCE_BASELINE_METRICS_SQL = sql.feature_sql(", " + _metric_sql("training", LABEL, "total_days_missed"))
