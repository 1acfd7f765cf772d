"""Headered CSV input for the raw tables.

Columns are matched by header name (their order in the file does not
matter), every field is read as text first, the usual missing-value tokens
become null, and numbers are cast safely: a numeric field that is not a
number reads as null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal_text
from .tables import RAW_TABLES

# Field texts read as missing, besides the empty field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")


def _number(text: Column, kind: str) -> Column:
    """A number written in plain decimal form; whole numbers may end in a fraction of zeros (12.0)."""
    if kind != "bigint":
        return parse_decimal_text(text).cast(kind)
    return F.regexp_extract(text, r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1).try_cast("bigint")


def read_csv_table(
    spark: SparkSession,
    path: str,
    columns: tuple[tuple[str, str], ...],
    multiline: bool = True,
) -> DataFrame:
    """Read a headered, comma-separated CSV file or folder into the given (name, type) columns.

    Text is quoted with '"' and inner quotes are doubled. ``multiline`` allows
    quoted fields that span lines (a file is then read by one task).
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    out = []
    for name, kind in columns:
        text = F.col(f"`{name}`")
        cleaned = F.when(~text.isin(*MISSING_TOKENS) & (text != ""), text)
        out.append((cleaned if kind == "string" else _number(cleaned, kind)).alias(name))
    return raw.select(*out)


def read_raw_csv(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """One of the three raw football tables from CSV, typed as its Parquet form."""
    return read_csv_table(spark, path, RAW_TABLES[table], multiline)
