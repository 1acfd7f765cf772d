"""Numeric clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; Spark otherwise treats NaN as a value larger than any number."""
    return F.when(~F.isnan(col), col)


def parse_decimal_text(col: Column) -> Column:
    """Double of a text that, trimmed, is a plain decimal number; null otherwise."""
    text = strip_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
