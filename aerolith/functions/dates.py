"""Flight date parsing.

Accepted text: a 4-digit year, a 1- or 2-digit month and day joined by '-',
optionally followed by a space or 'T', a time hh:mm:ss and an optional 'Z'
or +hh:mm / -hh:mm offset.  A date alone means midnight UTC; an offset is
converted to UTC, which can move the flight into the next day or month.
Anything else, including impossible dates such as 2021-02-30, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole accepted shape: yyyy-m-d, then optionally [ T]hh:mm:ss and a zone.
FLIGHT_DATE_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{2}:\d{2}:\d{2}(?:Z|[+-]\d{2}:\d{2})?)?$"
)
# Text that already ends in a zone designator.
ZONE_SUFFIX = r"(?:Z|[+-]\d{2}:\d{2})$"
# Datetime pattern for the normalised text; the zone is always present.
NORMALISED_FORMAT = "yyyy-M-d[ HH:mm:ss]XXX"


def plain_date(text: Column) -> tuple[Column, Column]:
    """Fast path for the common 'yyyy-MM-dd': (shape test, DATE or NULL).

    Text of ten characters with '-' in these places and a digit at its end is
    either such a date or none at all, so the cast, which needs no regular
    expression, formatter or time zone, tells them apart.  Impossible dates give NULL.
    """
    shape = ((F.length(text) == F.lit(10)) & (F.substring(text, 5, 1) == F.lit("-"))
             & (F.substring(text, 8, 1) == F.lit("-")) & F.substring(text, 10, 1).between("0", "9"))
    return shape, text.try_cast("date")


def general_instant(text: Column) -> Column:
    """Any accepted shape, parsed with an explicit zone ('Z' added when absent)."""
    spaced = F.regexp_replace(text, "T", " ")
    zoned = F.when(text.rlike(ZONE_SUFFIX), spaced).otherwise(F.concat(spaced, F.lit("Z")))
    return F.when(text.rlike(FLIGHT_DATE_PATTERN), F.try_to_timestamp(zoned, F.lit(NORMALISED_FORMAT)))


def midnight_utc(day: Column) -> Column:
    """The instant at 00:00 UTC of a DATE, by epoch arithmetic."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def parse_flight_date(text: Column) -> Column:
    """The flight's instant (TimestampType), NULL when the text is not a valid date.

    Plain 'yyyy-MM-dd' text takes a fast path.  Other text is checked against
    the accepted shape, 'T' becomes a space and 'Z' is appended when no zone
    is given, so parsing never depends on the session time zone.
    ``try_to_timestamp`` rejects impossible dates instead of failing,
    whatever the session's casting mode.
    """
    plain, day = plain_date(text)
    return F.when(plain, midnight_utc(day)).otherwise(general_instant(text))


def flight_day(text: Column) -> Column:
    """The flight's UTC calendar date, NULL when the text is not a valid date."""
    plain, day = plain_date(text)
    return F.when(plain, day).otherwise(utc_date(general_instant(text)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
