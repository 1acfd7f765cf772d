"""Scoring requests: JSON payloads to typed 22-field records.

Payloads are parsed once into Spark's VARIANT type, so each field's JSON type
is known: numbers are taken as they are, strings holding a plain decimal
number are parsed, and anything else (missing, null, 'n/a', booleans,
objects) reads 0. Payloads that are not JSON objects are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.injuries import DAYS_COLUMNS
from ..functions.numbers import parse_decimal_text

# The 21 numeric request fields and the one text field.
NUMERIC_FIELDS = (
    "nb_on_pitch",
    "subed_in",
    "subed_out",
    "goals",
    "assists",
    "yellow_cards",
    "goals_conceded",
    "height",
    "age",
) + DAYS_COLUMNS + ("total_days_missed",)
TEXT_FIELD = "position_group"

REQUEST_SCHEMA = (
    "request_id bigint, sent_at timestamp, received_at timestamp, client string, payload string"
)

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def numeric_field(doc: Column, name: str) -> Column:
    """A request number: JSON number as is, numeric string parsed, anything else 0."""
    value = _field(doc, name)
    kind = _json_type(value)
    number = F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "double"))
    text = F.when(kind == "STRING", parse_decimal_text(F.try_variant_get(value, "$", "string")))
    return F.coalesce(number, text, F.lit(0.0))


def text_field(doc: Column, name: str) -> Column:
    value = _field(doc, name)
    return F.when(_json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def with_document(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_doc`` (the parsed payload, null when it is not valid JSON) and ``_is_object``."""
    # The parser stops at the end of the first value. Text that follows it breaks the array or
    # the object around it, so only a payload that is one JSON value passes both.
    text = F.col(payload)
    alone = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    within = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    doc = F.when(alone, F.try_variant_get(within, "$[0]", "variant"))
    return requests.withColumn("_doc", doc).withColumn(
        "_is_object", F.coalesce(F.schema_of_variant(F.col("_doc")).startswith("OBJECT"), F.lit(False))
    )


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """Typed records of the requests whose payload is a JSON object (one row per request row)."""
    docs = with_document(requests).filter(F.col("_is_object"))
    doc = F.col("_doc")
    return docs.select(
        *keep,
        *[numeric_field(doc, f).alias(f) for f in NUMERIC_FIELDS],
        text_field(doc, TEXT_FIELD).alias(TEXT_FIELD),
    )


def rejected_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id", "received_at")) -> DataFrame:
    """Requests whose payload is not a JSON object, with the raw payload for inspection."""
    return with_document(requests).filter(~F.col("_is_object")).select(*keep, "payload")


def field_status(doc: Column, name: str, categories: list[str] | None = None) -> Column:
    """What a request sends for a field: absent, null, numeric_text, unusable or (null) a proper value.

    A numeric field takes a JSON number, or less properly a text that holds one.
    With ``categories``, the field takes a text that equals one of them exactly.
    """
    value = _field(doc, name)
    kind = _json_type(value)
    text = F.try_variant_get(value, "$", "string")
    if categories is None:
        proper = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
        readable = (kind == "STRING") & parse_decimal_text(text).isNotNull()
    else:
        proper, readable = (kind == "STRING") & text.isin(categories), F.lit(False)
    return (
        F.when(value.isNull(), "absent")
        .when(kind == "VOID", "nulls")
        .when(~proper, F.when(readable, "numeric_text").otherwise("unusable"))
    )


def response_json(days: Column, level: Column) -> Column:
    """{"predicted_days_missed": days, "risk_level": level}, nulls written as JSON null."""
    return F.to_json(
        F.struct(days.alias("predicted_days_missed"), level.alias("risk_level")),
        {"ignoreNullFields": "false"},
    )
