"""Unicode-aware text helpers built from native Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) ``\s`` is Unicode white space (tabs, newlines, no-break
# and ideographic spaces, ...). The information separators U+001C..U+001F are
# added so that stripping agrees with Python's str.strip().
SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_OUTER_SPACE = r"(?U)\A" + SPACE_CLASS + r"+|" + SPACE_CLASS + r"+\z"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def normalize_text(col: Column) -> Column:
    """Lower-case (full Unicode), then strip outer white space; inner spaces are kept."""
    return strip_space(F.lower(col))
