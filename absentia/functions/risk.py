"""Risk levels and display text for predicted days missed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edge (inclusive) of each risk level, in days; above the last edge the
# level is "Severe".
RISK_LEVELS: tuple[tuple[float, str], ...] = (
    (1.0, "No risk"),
    (7.0, "Low"),
    (21.0, "Medium"),
    (60.0, "High"),
)
TOP_LEVEL = "Severe"


def risk_level(days: Column) -> Column:
    """Level of the unrounded predicted days; null for a null or NaN prediction."""
    expr = None
    for edge, label in RISK_LEVELS:
        expr = F.when(days <= edge, label) if expr is None else expr.when(days <= edge, label)
    return F.when(days.isNotNull() & ~F.isnan(days), expr.otherwise(TOP_LEVEL))


def days_display(days: Column) -> Column:
    """Days rounded half-to-even on the exact binary value, written with one decimal.

    ``format_number`` rounds the exact double half-to-even (0.25 -> 0.2,
    0.35 -> 0.3) and writes a negative value that rounds to zero as ``-0.0``;
    only its grouping commas are removed.
    """
    text = F.regexp_replace(F.format_number(days, 1), ",", "")
    return (
        F.when(F.isnan(days), F.lit("nan"))
        .when(days == float("inf"), F.lit("inf"))
        .when(days == float("-inf"), F.lit("-inf"))
        .otherwise(text)
    )


def prediction_message(days: Column, level: Column) -> Column:
    """The display sentence for a prediction."""
    return F.concat(F.lit("Predicted days missed: "), days_display(days), F.lit(", Risk level: "), level)
