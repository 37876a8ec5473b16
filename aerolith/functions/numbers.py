"""Lenient number reading for raw measure text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a decimal or scientific number may consist of, white space included.
WHITE_SPACE = " \t\r\n\f\u000b"
NUMBER_CHARS = "0123456789+-.eE" + WHITE_SPACE


def has_number_chars(text: Column) -> Column:
    """Text holds nothing but characters of numbers."""
    return F.translate(text, NUMBER_CHARS, "") == F.lit("")


def to_number(text: Column) -> Column:
    """Read measure text as a double.

    '12', '12.0', '15.9', '-3', '0.25', '1e1' and ' 12' give their values and
    'NaN' gives NaN; anything else ('', 'NA', 'T', '--', error text) is NULL.
    Never fails, whatever the session's casting mode.

    Text made only of digits, signs, points, exponent marks and white space
    is handed to ``try_cast``, which skips white space at both ends and yields
    NULL for malformed shapes such as '--' or '1.2.3'; a character check is
    far cheaper than a regular expression on every value of every measure.
    """
    is_nan = F.btrim(text, F.lit(WHITE_SPACE)) == F.lit("NaN")
    return (F.when(has_number_chars(text), text.try_cast("double"))
            .when(is_nan, F.lit(float("nan"))))


def finite_number(text: Column) -> Column:
    """``to_number`` with NULL for NaN and infinity."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & has_number_chars(text), value)
