"""The watch on clients and the drift of request fields, against plain Python."""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from absentia.operators.ranking import running_totals
from absentia.plans.drift import feature_drift
from absentia.sources.requests import NUMERIC_FIELDS, parse_requests, rejected_requests
from absentia.sources.tables import RawTables
from absentia.streaming.client_health import ATTEMPTS, client_health, watch_requests


def test_client_health_over_stops_and_restarts(spark, small_root, tmp_path):
    requests = RawTables(spark, small_root).requests
    # Two rows with clocks that cannot be right, made up for the test.
    first = requests.orderBy("request_id", "received_at").limit(1)
    wrong = first.withColumn("received_at", F.expr("sent_at - interval 1 second")).unionByName(
        first.withColumn("received_at", F.expr("sent_at + interval 73 hours"))
    )
    requests = requests.unionByName(wrong)
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    ordered = requests.orderBy("received_at", "request_id").collect()
    half = len(ordered) // 2
    for part in (ordered[:half], ordered[half:]):
        spark.createDataFrame(part, requests.schema).repartition(2).write.mode("append").parquet(log)
        watch_requests(spark, log, out, files_per_batch=1)
    watch_requests(spark, log, out)

    bad = {(r.request_id, r.payload) for r in rejected_requests(requests).collect()}
    rows, aside = defaultdict(list), []
    for r in ordered:
        delay = r.received_at - r.sent_at
        if timedelta(0) <= delay <= timedelta(hours=72):
            rows[r.client, r.sent_at.replace(minute=0, second=0, microsecond=0)].append((r, delay.total_seconds()))
        else:
            aside.append((r.request_id, r.sent_at, r.received_at))
    expected = {
        key: (len(g), len({r.request_id for r, _ in g}), len({r.request_id for r, _ in g if (r.request_id, r.payload) in bad}), max(d for _, d in g))
        for key, g in rows.items()
    }
    seen = spark.read.schema(ATTEMPTS).parquet(os.path.join(out, "attempts"))
    got = {(r.client, r.hour): tuple(r)[2:] for r in client_health(seen).collect()}
    assert got == expected and len(aside) >= 2
    assert sorted(map(tuple, spark.read.parquet(os.path.join(out, "set_aside")).collect())) == sorted(aside)


def drift(sent, train):
    """{(month, field): (requests, distance, outside share)} by looking at every value of both sides."""
    months, out = defaultdict(list), {}
    for r in sent:
        months[r.month].append(r)
    for month, rows in months.items():
        for f in NUMERIC_FIELDS:
            a, b = sorted(round(r[f], 6) for r in rows), sorted(round(float(r[f]), 6) for r in train)
            gaps = [abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in {*a, *b}]
            out[month, f] = (len(a), max(gaps), sum(not b[0] <= v <= b[-1] for v in a) / len(a))
        p, q = Counter(r.position_group for r in rows), Counter(r.position_group for r in train)
        gaps = [abs(p[v] / len(rows) - q[v] / len(train)) for v in {*p, *q}]
        out[month, "position_group"] = (len(rows), sum(gaps) / 2, sum(n for v, n in p.items() if v not in q) / len(rows))
    return out


def test_feature_drift(spark, small_root):
    requests = RawTables(spark, small_root).requests
    once = requests.dropDuplicates(["request_id", "sent_at", "client", "payload"])
    sent = parse_requests(once.withColumn("month", F.expr("cast(date_trunc('month', sent_at) as date)")), keep=("month",)).collect()
    # Training rows made up from every third request, some values moved.
    train = [r for i, r in enumerate(sent) if i % 3 == 0 and r.position_group is not None]
    known = spark.createDataFrame(train).withColumn("age", F.col("age") + 1).withColumn("goals", F.least("goals", F.lit(2.0)))
    got = {(r.month, r.field): (r.requests, r.distance, r.outside_share) for r in feature_drift(requests, known).collect()}
    expected = drift(sent, known.collect())
    assert got.keys() == expected.keys() and len(got) % 22 == 0
    for key, values in expected.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[key], values)), key
    assert feature_drift(requests, known.limit(0)).collect() == []


def test_running_totals_of_groups_over_many_tasks(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 'large', 'small') as g", "id * 7 % 1000 as v", "id as n")
    got = {(r.g, r.v): r.total for r in running_totals(rows, ["g"], "v", "n", "total", partitions=6).collect()}
    expected, sums = {}, Counter()
    for g, v, n in sorted(map(tuple, rows.collect())):
        sums[g] += n
        expected[g, v] = sums[g]
    assert got == expected
