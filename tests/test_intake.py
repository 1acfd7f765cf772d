"""CSV exports landed with awkward texts, and request fields judged against Python's JSON reader. All values are made up."""

from __future__ import annotations

import csv
import json
import re

import duckdb
from pyspark.sql import functions as F

from absentia.plans.intake import field_quality, land_csv_tables, profile_tables, request_field_quality
from absentia.sources.requests import NUMERIC_FIELDS

TEXTS = ["plain", " outer space ", "two\nlines", "win\r\nlines", 'a "quoted" word', "comma, comma", "\ttab", "Ünï – 日本", "x" * 5000]


def test_landed_tables_keep_texts_and_types(spark, tmp_path):
    fields = ["n/a", "NaN", "", "None", "none", *TEXTS]
    header = ["citizenship", "height", "foot", "position", "date_of_birth", "player_name", "extra", "player_id"]
    folder = tmp_path / "profiles"
    folder.mkdir()
    with open(folder / "part.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(header)
        for i, text in enumerate(fields):
            writer.writerow(["", "181.5" if i % 2 else "tall", "left", text, "1990-02-30", text, "ignored", f"{i}.0"])
        writer.writerow(["", "", "", "", "", "", "", "no number"])
    tables = land_csv_tables(spark, {"player_profiles": str(folder)}, str(tmp_path / "landed"))
    landed = tables["player_profiles"]
    assert dict(landed.dtypes)["player_id"] == "bigint" and dict(landed.dtypes)["height"] == "double"
    rows = landed.orderBy(F.asc_nulls_last("player_id")).collect()
    assert [r.player_name for r in rows] == [None, None, None, None, "none", *TEXTS, None]
    assert [r.height for r in rows] == [181.5 if i % 2 else None for i in range(len(fields))] + [None]
    profile = {r.column_name: (r["rows"], r.nulls, r.distinct_values) for r in profile_tables(tables).collect()}
    n = len(rows)
    assert profile["player_name"] == (n, 5, n - 5) and profile["citizenship"] == (n, n, 0)
    assert profile["player_id"] == (n, 1, n - 1) and profile["foot"] == (n, 1, 1)


def quality(requests, categories):
    """{(client, field): counts} from Python's JSON reader, which also keeps the last of repeated keys."""
    out = {}
    for _, client, payload in set(requests):
        try:
            record = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(record, dict):
            continue
        for field in (*NUMERIC_FIELDS, "position_group"):
            counts = out.setdefault((client, field), [0] * 5)
            counts[0] += 1
            value = record.get(field)
            number = isinstance(value, (int, float)) and not isinstance(value, bool)
            decimal = isinstance(value, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value.strip())
            if field not in record:
                counts[1] += 1
            elif value is None:
                counts[2] += 1
            elif field == "position_group":
                counts[4] += value not in categories if isinstance(value, str) else 1
            elif not number:
                counts[3 if decimal else 4] += 1
    return {key: tuple(counts) for key, counts in out.items()}


def test_field_quality_of_odd_payloads(spark):
    payloads = [
        "{}", '{"goals": 1, "goals": null}', '{"goals": "3.5", "age": " 7 ", "height": "tall"}', '{"goals": true, "age": [1]}',
        '{"Goals": 1, "position_group": "Attack"}', '{"position_group": "attack"}', '{"position_group": 3}', '{"position_group": null}',
        '{"goals": 12345678901234567890.5, "age": 1e3}', "[]", "not json", None, '{"goals": {"goals": 1}}', '{"goals": ""}',
    ]
    rows = [(i, client, p) for i, p in enumerate(payloads) for client in ("app", "App ")] + [(1, "app", payloads[1])] * 3
    df = spark.createDataFrame(rows, "request_id bigint, client string, payload string").withColumn("sent_at", F.rand())
    got = {(r.client, r.field): tuple(r)[2:] for r in field_quality(df, ["Attack", "Midfield"]).collect()}
    assert got == quality(rows, ["Attack", "Midfield"])


def test_field_quality_of_the_request_log(spark, small_root):
    rows = duckdb.sql(f"SELECT request_id, client, payload FROM '{small_root}/score_requests.parquet'").fetchall()
    got = {(r.client, r.field): tuple(r)[2:] for r in request_field_quality(spark, small_root).collect()}
    assert got == quality(rows, ["Attack", "Defense", "Goalkeeper", "Midfield"])
