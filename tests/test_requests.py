"""Request payload parsing, and the streaming scorer against the batch one."""

import json
import os

import pytest
from pyspark.sql import functions as F

from absentia.plans.scoring import saved_network
from absentia.sources.requests import NUMERIC_FIELDS, parse_requests, rejected_requests
from absentia.sources.tables import RawTables
from absentia.streaming.score_stream import run_stream, read_responses, score_requests

# Payloads made up for the test: a typical one, empty, extra field, null,
# numeric strings, junk text, a boolean, an unknown group, broken JSON, an array.
FULL = {f: 1.0 for f in NUMERIC_FIELDS} | {"position_group": "Attack"}
PAYLOADS = [
    (1, json.dumps(FULL)),
    (2, "{}"),
    (3, json.dumps({"goals": 3, "extra": "x", "position_group": "Midfielder"})),
    (4, json.dumps({"goals": None, "age": " 24.5 ", "height": "1e2", "assists": "n/a", "subed_in": True})),
    (5, '{"goals": 2'),
    (6, "[1, 2]"),
    (7, json.dumps({"position_group": 5, "goals": "-3.5e1"})),
]


def test_parse_requests(spark):
    df = spark.createDataFrame(
        [(i, "2025-08-01 00:00:00", p) for i, p in PAYLOADS], "request_id bigint, received_at string, payload string"
    ).withColumn("received_at", F.to_timestamp("received_at"))
    parsed = {r.request_id: r for r in parse_requests(df).collect()}
    assert sorted(parsed) == [1, 2, 3, 4, 7]
    assert all(parsed[1][f] == 1.0 for f in NUMERIC_FIELDS) and parsed[1].position_group == "Attack"
    assert all(parsed[2][f] == 0.0 for f in NUMERIC_FIELDS) and parsed[2].position_group is None
    assert parsed[3].goals == 3.0 and parsed[3].position_group == "Midfielder"
    r4 = parsed[4]
    assert (r4.goals, r4.age, r4.height, r4.assists, r4.subed_in) == (0.0, 24.5, 100.0, 0.0, 0.0)
    assert parsed[7].position_group is None and parsed[7].goals == -35.0
    assert sorted(r.request_id for r in rejected_requests(df).collect()) == [5, 6]


@pytest.mark.parametrize("files", [1, 3])
def test_stream_equals_batch_and_survives_restart(spark, small_root, tmp_path, files):
    requests = RawTables(spark, small_root).requests
    source = str(tmp_path / "log")
    # The log arrives as several files, in received order.
    requests.orderBy("received_at").repartitionByRange(files, "received_at").write.parquet(source)
    net = saved_network(spark, small_root)
    out = str(tmp_path / "out")
    run_stream(spark, source, net, out, files_per_batch=1)
    first = read_responses(spark, out)
    run_stream(spark, source, net, out, files_per_batch=1)
    again = read_responses(spark, out)
    batch = score_requests(spark, requests, net)
    assert first.count() == again.count() == batch.count()
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert quarantined + batch.count() == requests.count()
