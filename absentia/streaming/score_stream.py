"""Score the request log as a stream.

Each micro-batch is parsed (payloads into typed records), encoded in the
saved model's feature order, scored with the network (Arrow batches, the
parameters broadcast once) and appended as JSON responses. The job is
stateless, so the output does not depend on how the log is cut into
batches, and late rows are scored like any other.

Two queries share the source: scored responses and quarantined payloads
(not JSON objects). Each writes to a file sink with its own checkpoint, which
records which source files and which output files belong to each committed
batch: after a stop the job resumes where it left off, and a batch that was
interrupted is rewritten without duplicating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.risk import risk_level
from ..operators import network as nn
from ..operators.vectorize import feature_vector
from ..session import new_output_dir
from ..sources.requests import REQUEST_SCHEMA, parse_requests, rejected_requests, response_json

RESPONSE_COLUMNS = ["request_id", "received_at", "predicted_days_missed", "risk_level", "response"]


def score_requests(spark: SparkSession, requests: DataFrame, net: nn.Network) -> DataFrame:
    """Batch or streaming: one scored response per request whose payload is a JSON object."""
    parsed = parse_requests(requests)
    vectors = parsed.select("request_id", "received_at", feature_vector(net.feature_order).alias("features"))
    scored = nn.predict(spark, vectors, net)
    days = F.col("predicted_days")
    level = risk_level(days)
    return scored.select(
        "request_id",
        "received_at",
        days.alias("predicted_days_missed"),
        level.alias("risk_level"),
        response_json(days, level).alias("response"),
    )


def _is_file(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.isFile(hadoop_path)


def request_source(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The request log as a stream: Parquet files under a folder, or one named file.

    A stream reads folders; a single file is read through its folder with a
    file-name filter.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_stream(
    spark: SparkSession,
    source_path: str,
    net: nn.Network,
    output: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start (or resume) the two streaming queries; with ``available_now`` wait until the log is drained."""
    requests = request_source(spark, source_path, files_per_batch)
    responses = (
        score_requests(spark, requests, net)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "responses"))
    )
    rejected = (
        rejected_requests(requests)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", os.path.join(output, "_checkpoints", "quarantine"))
    )
    if available_now:
        responses = responses.trigger(availableNow=True)
        rejected = rejected.trigger(availableNow=True)
    queries = [
        responses.start(os.path.join(output, "responses")),
        rejected.start(os.path.join(output, "quarantine")),
    ]
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(
        "request_id bigint, received_at timestamp, predicted_days_missed double, risk_level string, response string"
    ).parquet(os.path.join(output, "responses")).select(*RESPONSE_COLUMNS)


def score_request_stream(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    model_version: str | None = None,
    source_path: str | None = None,
) -> DataFrame:
    """Drain the request log through the streaming scorer and return every response written so far."""
    from ..plans.scoring import MODEL_VERSION, saved_network
    from ..sources.tables import table_path

    net = saved_network(spark, root, model_version or MODEL_VERSION)
    output = output or new_output_dir(spark, "request_stream")
    run_stream(spark, source_path or table_path(root, "score_requests"), net, output)
    return read_responses(spark, output)
