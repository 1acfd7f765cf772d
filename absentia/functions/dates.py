"""Lenient ISO date parsing for scraped date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACE_CLASS

# Outer white space, then yyyy-mm-dd, alone or followed by a space or 'T' and
# any further text.
_ISO_PREFIX = (
    r"(?sU)\A" + SPACE_CLASS + r"*([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T].*)?" + SPACE_CLASS + r"*\z"
)


def parse_iso_date(col: Column) -> Column:
    """Date of a text that starts with a real calendar day written yyyy-mm-dd, else null.

    ``'2019-10-01 00:00:00'`` parses; ``'2019-13-01'``, ``'1990-02-30'``,
    ``'01/10/2019'`` and ``'unknown'`` give null. One regular expression
    extracts the day and a strict parse rejects impossible days.
    """
    return F.try_to_date(F.regexp_extract(col, _ISO_PREFIX, 1), "yyyy-MM-dd")


def is_unparsed_date(col: Column) -> Column:
    """True for a non-null text that ``parse_iso_date`` cannot read (empty text included)."""
    return col.isNotNull() & parse_iso_date(col).isNull()
