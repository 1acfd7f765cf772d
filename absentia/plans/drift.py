"""How far the values sent for scoring have moved from those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import running_totals
from ..session import ensure_checkpoint_dir
from ..sources.requests import NUMERIC_FIELDS, TEXT_FIELD, parse_requests
from ..sources.tables import RawTables
from .pipeline import FeaturePipeline

DECIMALS = 6  # numbers closer than this are the same value


def _number_counts(rows: DataFrame, by: list[str], out: str) -> DataFrame:
    """Rows per numeric field and value (and ``by``): few, however many rows there are."""
    fields = [F.struct(F.lit(f).alias("field"), F.round(F.col(f).cast("double"), DECIMALS).alias("value")) for f in NUMERIC_FIELDS]
    return rows.select(*by, F.inline(F.array(*fields))).groupBy(*by, "field", "value").agg(F.count(F.lit(1)).alias(out))


def number_drift(sent: DataFrame, train: DataFrame) -> DataFrame:
    """Per month and numeric field: the largest gap between both running shares, and the share outside the trained range.

    Between two values that a month holds, its running share stands still while
    that of the training rows grows. So the gap is largest at one of the month's
    values or right before it, and the training values need no copy per month.
    """
    ensure_checkpoint_dir(sent.sparkSession)
    counts = _number_counts(sent, ["month"], "n").checkpoint()
    trained = _number_counts(train, [], "t").filter("value is not null").checkpoint()
    values = counts.select("field", "value", F.lit(0).cast("bigint").alias("t")).unionByName(trained)
    values = running_totals(values.groupBy("field", "value").agg(F.sum("t").alias("t")), ["field"], "value", "t", "t_sum")
    # One row per field, and one per month and field.
    rows = F.broadcast(trained.groupBy("field").agg(F.sum("t").alias("t_all")))
    requests = F.broadcast(counts.groupBy("month", "field").agg(F.sum("n").alias("requests")))
    both = running_totals(counts, ["month", "field"], "value", "n", "n_sum").join(values, ["field", "value"])
    both = both.join(rows, "field").join(requests, ["month", "field"])
    at = F.abs(F.col("n_sum") / F.col("requests") - F.col("t_sum") / F.col("t_all"))
    before = F.abs((F.col("n_sum") - F.col("n")) / F.col("requests") - (F.col("t_sum") - F.col("t")) / F.col("t_all"))
    outside = (F.col("t_sum") == 0) | (F.col("t_sum") - F.col("t") == F.col("t_all"))
    return both.groupBy("month", "field", "requests").agg(
        F.max(F.greatest(at, before)).alias("distance"),
        (F.sum(F.when(outside, F.col("n")).otherwise(0)) / F.col("requests")).alias("outside_share"),
    )


def text_drift(sent: DataFrame, train: DataFrame, field: str) -> DataFrame:
    """Per month: half the sum of the gaps between the shares of each text (null is one), and the share of unknown texts."""
    counts = sent.groupBy("month", F.col(field).alias("sent")).agg(F.count(F.lit(1)).alias("n"))
    trained = train.groupBy(F.col(field).alias("known")).agg(F.count(F.lit(1)).alias("t"))
    total = train.agg(F.count(F.lit(1)).alias("t_all")).filter("t_all > 0")
    months = sent.groupBy("month").agg(F.count(F.lit(1)).alias("requests"))
    both = counts.join(trained, F.col("sent").eqNullSafe(F.col("known")), "left").join(months, "month").crossJoin(F.broadcast(total))
    p, q = F.col("n") / F.col("requests"), F.coalesce(F.col("t"), F.lit(0)) / F.col("t_all")
    # Texts that a month lacks add their training share, which is what the others leave of 1.
    return both.groupBy("month", "requests").agg(
        ((1 + F.sum(F.abs(p - q) - q)) / 2).alias("distance"), F.sum(F.when(F.col("t").isNull(), p).otherwise(0.0)).alias("outside_share")
    ).select("month", F.lit(field).alias("field"), "requests", "distance", "outside_share")


def feature_drift(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Per month of sending and request field, how far the requests are from the training rows.

    Retries (rows alike in request_id, sent_at, client and payload) count once;
    payloads that are not JSON objects are left out. Without training rows
    there is nothing to compare with, and no output.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    once = requests.select("request_id", "sent_at", "client", "payload").distinct()
    month = F.trunc(F.to_date("sent_at"), "month")
    sent = parse_requests(once.withColumn("month", month), keep=("month",)).checkpoint()
    train = train.select(*NUMERIC_FIELDS, TEXT_FIELD).checkpoint()
    return number_drift(sent, train).select("month", "field", "requests", "distance", "outside_share").unionByName(
        text_drift(sent, train, TEXT_FIELD)
    )


def request_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Have the requests moved so far from the training data that the model should be fitted again?"""
    train = FeaturePipeline(spark, root).training.filter(F.col("split") == "train")
    return feature_drift(RawTables(spark, root).requests, train)
