"""Jobs on what arrives: CSV exports landed as typed tables, and the quality of scoring requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.stats import column_profile
from ..operators.vectorize import load_feature_order
from ..sources.csv import read_raw_csv
from ..sources.requests import NUMERIC_FIELDS, TEXT_FIELD, field_status, with_document
from ..sources.sinks import write_parquet
from ..sources.tables import RAW_TABLES, RawTables, table_path
from .scoring import MODEL_VERSION

STATUSES = ("absent", "nulls", "numeric_text", "unusable")


def land_csv_tables(spark: SparkSession, exports: dict[str, str], output: str) -> dict[str, DataFrame]:
    """Write CSV exports (table name to file or folder) as typed Parquet tables under ``output``; returns the written tables."""
    landed = {}
    for table, path in exports.items():
        write_parquet(read_raw_csv(spark, path, table), table_path(output, table))
        landed[table] = spark.read.parquet(table_path(output, table)).select(*[c for c, _ in RAW_TABLES[table]])
    return landed


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and distinct values of every column of every table, so that a bad load shows at a glance."""
    parts = [column_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def field_quality(requests: DataFrame, categories: list[str]) -> DataFrame:
    """Per client and request field: requests, and those in which the field is absent, null, text or unusable.

    ``requests`` has request_id, client and payload; rows alike in all three are
    retries and count once. Payloads that are not JSON objects are left out.
    ``categories`` are the position groups that the model knows.
    """
    sent = with_document(requests.select("request_id", "client", "payload").distinct()).filter("_is_object")
    fields = [
        F.struct(F.lit(name).alias("field"), field_status(F.col("_doc"), name, known).alias("status"))
        for name, known in [*((f, None) for f in NUMERIC_FIELDS), (TEXT_FIELD, categories)]
    ]
    return (
        sent.select("client", F.inline(F.array(*fields)))
        .groupBy("client", "field")
        .agg(F.count(F.lit(1)).alias("requests"), *[F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    )


def request_field_quality(spark: SparkSession, root: str, model_version: str = MODEL_VERSION) -> DataFrame:
    """Which clients send fields that the scorer silently reads as zero?"""
    tables = RawTables(spark, root)
    order = load_feature_order(tables.model_features, model_version)
    return field_quality(tables.requests, [s.category for s in order if s.feature == TEXT_FIELD and s.category is not None])
