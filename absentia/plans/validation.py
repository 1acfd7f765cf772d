"""Jobs that ask how far the forecasts can be trusted.

* ``season_backtest`` - ridge refitted before each season and tested on it.
* ``history_feature_gain`` - what a player's earlier seasons add to the forecast.
* ``prediction_calibration`` - predicted against actual absence by tenths of risk.
* ``network_input_importance`` - what each request field does to the forecast.
* ``forecast_safety_margins`` - days to add to a forecast so that nine players in ten stay within it.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels
from ..operators.columns import KEYS, LABEL, LOG_LABEL
from ..operators.history import HISTORY_COLUMNS, with_history
from ..operators.importance import held_field_effects
from ..operators.metrics import metric_table
from ..operators.ranking import row_positions
from ..operators.ridge import grouped_moments, linear
from ..operators.vectorize import feature_vector, load_feature_order
from ..session import all_partitions, ensure_checkpoint_dir, new_output_dir
from ..sources.sinks import write_parquet
from ..sources.tables import RawTables
from .pipeline import FeaturePipeline
from .scoring import MODEL_VERSION, saved_network, score_rows, scored_training

FIRST_TESTED_SEASON = labels.TRAIN_LAST_SEASON + 1
RANKED_DECIMALS = 6


def season_backtest(
    spark: SparkSession, root: str, alpha: float = 1.0, first_season: int = FIRST_TESTED_SEASON, model_version: str = MODEL_VERSION
) -> DataFrame:
    """For each season from ``first_season``: ridge fitted on all earlier seasons, and its accuracy on that season.

    One pass takes the model's sums per season; every model is fitted from the
    sums of the seasons before it.
    """
    ensure_checkpoint_dir(spark)
    order = load_feature_order(RawTables(spark, root).model_features, model_version)
    training = FeaturePipeline(spark, root).training.filter(F.col(LOG_LABEL).isNotNull())
    rows = training.select(*KEYS, LABEL, LOG_LABEL, feature_vector(order).alias("features")).checkpoint()
    seasons = grouped_moments(rows, "season_id", "features", LOG_LABEL)
    models = []
    for season in sorted(s for s in seasons if s >= first_season and s > min(seasons)):
        earlier = reduce(add, (m for s, m in seasons.items() if s < season))
        intercept, weights = earlier.ridge(alpha)
        models.append((season, earlier.rows, intercept, weights.tolist()))
    fitted = spark.createDataFrame(models, "season_id int, train_rows bigint, intercept double, weights array<double>")
    # One model per season: a few kilobytes.
    scored = rows.join(F.broadcast(fitted), "season_id").withColumn(
        "predicted", F.expm1(linear(F.col("features"), F.col("intercept"), F.col("weights")))
    )
    metrics = metric_table(scored, LABEL, "predicted", ("player_id",), by=("season_id",), decimals=RANKED_DECIMALS)
    return metrics.join(F.broadcast(fitted.select("season_id", "train_rows")), "season_id").select(
        "season_id", "train_rows", "rows", "mae", "spearman", "top_capture"
    )


def history_feature_gain(
    spark: SparkSession, root: str, alpha: float = 1.0, output: str | None = None, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Validation accuracy of ridge on single-season inputs, and with inputs from earlier seasons added.

    The labelled rows are written to ``output`` with their history inputs, one
    folder per season. Both models come from one set of sums over all inputs.
    """
    output = output or new_output_dir(spark, "history_inputs")
    ensure_checkpoint_dir(spark)
    order = load_feature_order(RawTables(spark, root).model_features, model_version)
    training = labels.label_and_split(with_history(FeaturePipeline(spark, root).features))
    history = F.array(*[F.col(c).cast("double") for c in HISTORY_COLUMNS])
    inputs = F.concat(feature_vector(order), history).alias("inputs")
    rows = training.select(*KEYS, "split", LABEL, LOG_LABEL, *HISTORY_COLUMNS, inputs).checkpoint()
    write_parquet(rows, output, partition_by=("season_id",), cluster_by=("player_id",))

    written = spark.read.parquet(output)
    train = written.filter(F.col("split") == "train").withColumn("all", F.lit(0))
    moments = grouped_moments(train, "all", "inputs", LOG_LABEL)
    schema = "model string, inputs int, mae double, spearman double, top_capture double"
    if not moments:
        return spark.createDataFrame([], schema)
    forecasts = []
    for model, size in (("season_only", len(order)), ("with_history", len(order) + len(HISTORY_COLUMNS))):
        intercept, weights = moments[0].ridge(alpha, size)
        forecast = F.expm1(linear(F.col("inputs"), F.lit(intercept), F.array(*[F.lit(float(w)) for w in weights])))
        forecasts.append(F.struct(F.lit(model).alias("model"), F.lit(size).alias("size"), forecast.alias("predicted")))
    scored = written.filter(F.col("split") == "validation").select(*KEYS, LABEL, F.inline(F.array(*forecasts)))
    metrics = metric_table(scored, LABEL, "predicted", by=("model", "size"), decimals=RANKED_DECIMALS)
    return metrics.select("model", F.col("size").alias("inputs"), "mae", "spearman", "top_capture")


def calibration(scored: DataFrame, groups: int = 10) -> DataFrame:
    """Predicted and actual absence in ``groups`` equal parts of each split, highest forecasts first.

    ``scored`` has the keys, split, label, prob and predicted_days. Forecasts
    are clipped at 0 and ranked to six decimals, ties by player and season.
    """
    ensure_checkpoint_dir(scored.sparkSession)
    days = F.greatest(F.col("predicted_days"), F.lit(0.0))
    rows = scored.select(*KEYS, "split", LABEL, "prob", days.alias("days")).checkpoint()
    order = [F.round("days", RANKED_DECIMALS).desc(), F.col("player_id").asc(), F.col("season_id").asc()]
    sizes = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"))  # a row per split
    placed = row_positions(rows, order, "position", by=("split",)).join(F.broadcast(sizes), "split")
    tenth = F.ceil(groups * F.col("position") / F.col("n")).cast("int")
    return placed.groupBy("split", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("prob").alias("mean_prob"),
        F.avg((F.col(LABEL) > 0).cast("double")).alias("injured_share"),
        F.avg("days").alias("mean_predicted_days"),
        F.avg(LABEL).alias("mean_actual_days"),
    )


def prediction_calibration(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Does the saved network's risk hold what it says? Predicted and actual absence by tenths of predicted days."""
    return calibration(scored_training(spark, root, model_version))


def network_input_importance(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Per split and request field: how the saved network's forecast and error change with the field at its training mean."""
    ensure_checkpoint_dir(spark)
    net = saved_network(spark, root, model_version)
    vector = feature_vector(net.feature_order).alias("features")
    training = FeaturePipeline(spark, root).training
    with all_partitions(spark):
        rows = training.select("split", LABEL, vector).checkpoint()
    slots = [F.avg(F.get("features", F.lit(i))) for i in range(len(net.feature_order))]
    means = rows.filter(F.col("split") == "train").agg(F.array(*slots).alias("means")).first()["means"]
    if means[0] is None:
        return spark.createDataFrame([], "split string, feature string, mean_change double, held_mae double")
    return held_field_effects(rows, net, np.array(means), LABEL)


def safety_margins(labelled: DataFrame, percent: int = 90) -> DataFrame:
    """Days that cover ``percent`` hundredths of players, per position group, and how many they cover later.

    ``labelled`` has the keys, split, position_group and ``excess``, the actual
    days beyond the forecast. Of n validation rows, the margin is the k-th
    smallest excess, with k = percent (n + 1) / 100 rounded up (null if k is
    above n), which holds for a new player with that chance. Test rows show
    whether it does.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.select(*KEYS, "split", "position_group", "excess").checkpoint()
    validation = rows.filter(F.col("split") == "validation").drop("split")
    sizes = validation.groupBy("position_group").agg(F.count(F.lit(1)).alias("validation_rows"))
    placed = row_positions(validation, [F.col("excess").asc(), F.col("player_id").asc(), F.col("season_id").asc()], "position", ("position_group",))
    # A row per position group from here on.
    wanted = F.ceil(percent * (F.col("validation_rows") + 1) / 100)
    edges = placed.join(F.broadcast(sizes), "position_group").filter(F.col("position") == wanted)
    margins = sizes.join(edges.select("position_group", F.col("excess").alias("margin_days")), "position_group", "left").checkpoint()
    tested = (
        rows.filter(F.col("split") == "test")
        .join(F.broadcast(margins), "position_group")
        .groupBy("position_group")
        .agg(F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("excess") <= F.col("margin_days")).cast("double")).alias("covered_share"))
    )
    return margins.join(tested, "position_group", "left").select(
        "position_group", "validation_rows", "margin_days", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "covered_share"
    )


def forecast_safety_margins(
    spark: SparkSession, root: str, output: str | None = None, percent: int = 90, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Margins per position group, tested on later seasons.

    Every feature row is written to ``output`` with ``upper_days``, its forecast
    plus its group's margin, one folder per season.
    """
    output = output or new_output_dir(spark, "upper_forecasts")
    ensure_checkpoint_dir(spark)
    net = saved_network(spark, root, model_version)
    scored = score_rows(spark, FeaturePipeline(spark, root).features, net, [*KEYS, "position_group", "total_days_missed"])
    forecast = F.greatest(F.col("predicted_days"), F.lit(0.0)).alias("forecast")
    scored = scored.select(*KEYS, "position_group", "total_days_missed", forecast).checkpoint()
    labelled = labels.label_and_split(scored).withColumn("excess", F.col(LABEL) - F.col("forecast"))
    margins = safety_margins(labelled, percent).checkpoint()
    upper = scored.join(F.broadcast(margins), "position_group", "left").select(
        *KEYS, "position_group", (F.col("forecast") + F.col("margin_days")).alias("upper_days")
    )
    write_parquet(upper, output, partition_by=("season_id",), cluster_by=("player_id",))
    return margins
