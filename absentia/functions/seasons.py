"""Season labels to start years.

Raw season labels come in many shapes (``19/20``, ``2019/20``, ``2019/2020``,
``19/2020``, ``2019``, ``19``), padded with any Unicode white space and written
with any Unicode decimal digits. ``season_start_year`` turns each label into the
calendar year the season starts in, or null when the label has no such reading.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import SPACE_CLASS as _SPACE, strip_space

# Two-digit years up to this value are read as 20YY, larger ones as 19YY.
CENTURY_PIVOT = 49


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, position by position."""
    digits = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    non_ascii = [d for d in digits if not ("0" <= d <= "9")]
    return "".join(non_ascii), "".join(str(unicodedata.decimal(d)) for d in non_ascii)


_UNICODE_DIGITS, _ASCII_VALUES = _decimal_digit_tables()


def ascii_digits(col: Column) -> Column:
    """Rewrite every Unicode decimal digit as the ASCII digit of the same value."""
    return F.translate(col, _UNICODE_DIGITS, _ASCII_VALUES)


def _two_digit_year(value: Column) -> Column:
    return F.when(value <= CENTURY_PIVOT, value + 2000).otherwise(value + 1900)


# A stripped label: 2 or 4 digits, optionally '/' and 2 or 4 digits, with any
# white space around the '/'. Anything else (more halves, other lengths,
# letters, '-') does not match and gives null.
_SHAPE = r"(?U)\A([0-9]{2}|[0-9]{4})(?:" + _SPACE + r"*/" + _SPACE + r"*([0-9]{2}|[0-9]{4}))?\z"

# Labels of ASCII digits without white space, as most are written, whose left half alone gives the year.
_PLAIN = r"\A(?:[0-9]{2}(?:/[0-9]{2})?|[0-9]{4}(?:/(?:[0-9]{2}|[0-9]{4}))?)\z"


def _halves(text: Column) -> Column:
    return F.struct(F.regexp_extract(text, _SHAPE, 1).alias("l"), F.regexp_extract(text, _SHAPE, 2).alias("r"))


def _year_from_halves(halves: Column) -> Column:
    left, right = halves["l"], halves["r"]
    # The casts only ever see 2 or 4 ASCII digits, so they cannot fail.
    lv = left.cast("int")
    rv = F.when(right != "", right).cast("int")
    r_mod = rv % 100
    century_of_right = rv - r_mod + lv - F.when(lv > r_mod, F.lit(100)).otherwise(F.lit(0))
    year = F.when(F.length(left) == 4, lv).when(F.length(right) == 4, century_of_right)
    return F.when(left != "", year.otherwise(_two_digit_year(lv)))


def season_start_year(col: Column) -> Column:
    """Start year of a raw season label as an int, or null.

    * ``YYYY/YYYY`` and ``YYYY/YY``: the left year.
    * ``YY/YYYY``: the right year's century plus YY, one century less when YY
      exceeds the right year's last two digits (``99/2000`` is 1999).
    * ``YY/YY`` and ``YY``: 20YY up to the pivot 49, else 19YY.
    * ``YYYY``: itself.
    * Anything else, empty or null: null. Halves need not be consecutive.

    The text and its two halves are bound once as lambda variables, so the year
    logic refers to them freely without repeating the regular expressions; this
    keeps generated code small when the expression is used in filters too. A
    plain label needs a single short regular expression and no lambda.
    """
    left = F.substring_index(col, "/", 1)
    plain = F.when(F.length(left) == 4, left.cast("int")).otherwise(_two_digit_year(left.cast("int")))
    halves = F.transform(F.array(ascii_digits(strip_space(col))), _halves)
    return F.when(col.rlike(_PLAIN), plain).otherwise(F.element_at(F.transform(halves, _year_from_halves), 1)).cast("int")
