"""Watch the request log for clients in trouble: retries, rejected payloads, long delays.

The stream reduces every attempt to a short row (client, hour, request, whether
its payload is rejected, delay) and appends it to a file sink. Attempts whose
time of sending cannot be right go to a second sink. Both keep their progress in
checkpoints, so an interrupted batch is neither lost nor written twice. No state
is held between batches: counts per client and hour are taken from the written
rows when somebody asks, so they cover late attempts and the current hour too,
however the log was cut into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir, tune
from ..sources.requests import with_document
from ..sources.tables import table_path
from .score_stream import request_source

MOST_HOURS = 72  # a later attempt cannot be told from one with a wrong clock
ATTEMPTS = "client string, hour timestamp, request_id bigint, rejected boolean, delay_seconds double"
SET_ASIDE = "request_id bigint, sent_at timestamp, received_at timestamp"


def _delay() -> Column:
    return (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6


def _plausible() -> Column:
    return F.coalesce(_delay().between(0, MOST_HOURS * 3600), F.lit(False))


def attempts(requests: DataFrame) -> DataFrame:
    """Batch or streaming: a short row for each attempt received within ``MOST_HOURS`` of being sent."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return with_document(requests.filter(_plausible())).select(
        "client", hour.alias("hour"), "request_id", (~F.col("_is_object")).alias("rejected"), _delay().alias("delay_seconds")
    )


def watch_requests(spark: SparkSession, source_path: str, output: str, files_per_batch: int | None = None) -> None:
    """Start or resume the watch, and return once the log is drained."""
    requests = request_source(spark, source_path, files_per_batch)
    aside = requests.filter(~_plausible()).select("request_id", "sent_at", "received_at")
    queries = [
        rows.writeStream.format("parquet")
        .option("checkpointLocation", os.path.join(output, "_checkpoints", name))
        .trigger(availableNow=True)
        .start(os.path.join(output, name))
        for name, rows in (("attempts", attempts(requests)), ("set_aside", aside))
    ]
    for query in queries:
        query.awaitTermination()


def client_health(seen: DataFrame) -> DataFrame:
    """Per client and hour of sending: attempts, requests, rejected requests and the longest delay.

    Attempts are first combined per request, so the busiest client is counted in
    many tasks.
    """
    requests = seen.groupBy("client", "hour", "request_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("rejected").alias("rejected"), F.max("delay_seconds").alias("slowest_seconds")
    )
    return requests.groupBy("client", "hour").agg(
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if("rejected").alias("rejected"),
        F.max("slowest_seconds").alias("slowest_seconds"),
    )


def client_health_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Drain the request log through the watch and report on every client and hour seen so far."""
    tune(spark)
    output = output or new_output_dir(spark, "client_health")
    watch_requests(spark, table_path(root, "score_requests"), output)
    return client_health(spark.read.schema(ATTEMPTS).parquet(os.path.join(output, "attempts")))
