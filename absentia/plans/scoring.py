"""Jobs that apply the saved two-head network: predictions, risk levels, losses, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.risk import days_display, prediction_message, risk_level
from ..operators import network as nn
from ..operators.columns import KEYS, LABEL, LOG_LABEL
from ..operators.metrics import metric_table
from ..operators.ranking import row_positions
from ..operators.vectorize import feature_vector, load_feature_order
from ..session import ensure_checkpoint_dir, new_output_dir
from ..sources.requests import parse_requests, rejected_requests
from ..sources.sinks import read_back, write_parquet
from ..sources.tables import RawTables
from .pipeline import FeaturePipeline

MODEL_VERSION = "zi-2026.1"


def saved_network(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> nn.Network:
    """The saved network of one version, from the model_features and model_weights tables."""
    t = RawTables(spark, root)
    order = load_feature_order(t.model_features, model_version)
    return nn.load_network(t.model_weights, order, model_version)


def score_rows(spark: SparkSession, df: DataFrame, net: nn.Network, keep: list[str]) -> DataFrame:
    """prob, log_days, score and predicted_days for each row, keeping the ``keep`` columns."""
    vectors = df.select(*keep, feature_vector(net.feature_order).alias("features"))
    return nn.predict(spark, vectors, net).drop("features")


def predict_zero_inflated(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Apply the saved network to every feature row: chance of absence, log days, predicted days."""
    net = saved_network(spark, root, model_version)
    features = FeaturePipeline(spark, root).features
    return score_rows(spark, features, net, list(KEYS))


def with_risk(predictions: DataFrame) -> DataFrame:
    return predictions.select(
        *KEYS,
        F.col("predicted_days").alias("predicted_days_missed"),
        risk_level(F.col("predicted_days")).alias("risk_level"),
    )


def score_feature_table(
    spark: SparkSession, root: str, output: str | None = None, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Score every player-season, attach a risk level, write the predictions keyed by player and season."""
    output = output or new_output_dir(spark, "predictions")
    ensure_checkpoint_dir(spark)
    # The write cuts its rows into ranges by a first look at them; without a checkpoint that would score them twice.
    scored = with_risk(predict_zero_inflated(spark, root, model_version)).checkpoint()
    write_parquet(scored, output, partition_by=("season_id",), cluster_by=("player_id",))
    return read_back(spark, output, [*KEYS, "predicted_days_missed", "risk_level"])


def risk_level_counts(spark: SparkSession, root: str) -> DataFrame:
    scored = score_feature_table(spark, root)
    return scored.groupBy("season_id", "risk_level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("predicted_days_missed").alias("mean_predicted_days")
    )


def format_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Display text for each prediction: days to one decimal and the fixed sentence."""
    scored = score_feature_table(spark, root)
    days = F.col("predicted_days_missed")
    return scored.select(
        *KEYS,
        days_display(days).alias("days_display"),
        prediction_message(days, F.col("risk_level")).alias("message"),
    )


def score_latest_season(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Each player's most recent feature row, scored with the saved network.

    The latest row is chosen first (a window per player: a few rows each), so
    only one row per player is scored.
    """
    net = saved_network(spark, root, model_version)
    features = FeaturePipeline(spark, root).features
    newest = Window.partitionBy("player_id").orderBy(F.col("season_id").desc())
    latest = features.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") == 1)
    scored = score_rows(spark, latest, net, [*KEYS, "position_group"])
    return scored.select(
        *KEYS,
        "position_group",
        F.col("predicted_days").alias("predicted_days_missed"),
        risk_level(F.col("predicted_days")).alias("risk_level"),
    )


def top_risk_fraction(
    spark: SparkSession, root: str, fraction: float = 0.10, model_version: str = MODEL_VERSION
) -> DataFrame:
    """The floor(fraction * n) player-seasons with the highest predicted days, ranked 1..k."""
    ensure_checkpoint_dir(spark)
    predictions = predict_zero_inflated(spark, root, model_version).select(*KEYS, "predicted_days").checkpoint()
    k = int(predictions.count() * fraction)
    order = [F.col("predicted_days").desc_nulls_last(), F.col("player_id").asc(), F.col("season_id").asc()]
    ranked = row_positions(predictions, order, "rank")
    return ranked.filter(F.col("rank") <= k).select(*KEYS, "predicted_days", "rank")


def scored_training(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Labelled rows of all splits with the saved network's prob, log_days, score and predicted_days."""
    net = saved_network(spark, root, model_version)
    training = FeaturePipeline(spark, root).training
    return score_rows(spark, training, net, [*KEYS, "split", LABEL, LOG_LABEL])


def two_part_loss(
    spark: SparkSession, root: str, reg_weight: float = 1.0, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Per split: cross-entropy on any absence plus weighted absolute log-day error on positive rows."""
    scored = scored_training(spark, root, model_version)
    t = (F.col(LABEL) > 0).cast("double")
    # ln of 0 is null in Spark; greatest() then picks the -100 bound.
    log_p = F.greatest(F.ln(F.col("prob")), F.lit(-100.0))
    log_q = F.greatest(F.ln(1 - F.col("prob")), F.lit(-100.0))
    per_split = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(-(t * log_p + (1 - t) * log_q)).alias("bce"),
        F.coalesce(
            F.avg(F.when(F.col(LABEL) > 0, F.abs(F.col("log_days") - F.col(LOG_LABEL)))), F.lit(0.0)
        ).alias("l1"),
    )
    return per_split.withColumn("loss", F.col("bce") + reg_weight * F.col("l1"))


def network_split_metrics(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Per split: MAE, Spearman and top-decile capture of the saved network (predictions clipped at 0)."""
    scored = scored_training(spark, root, model_version).withColumn(
        "_p", F.greatest(F.col("predicted_days"), F.lit(0.0))
    )
    return metric_table(scored, LABEL, "_p", by=("split",))


def parse_score_requests(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed 22-field records of the request log; payloads that are not JSON objects are quarantined."""
    requests = RawTables(spark, root).requests
    quarantine = quarantine or new_output_dir(spark, "request_quarantine")
    write_parquet(rejected_requests(requests), quarantine)
    return parse_requests(requests)
