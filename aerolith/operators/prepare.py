"""From raw text rows to typed, flagged flights.

``prepare_flights`` adds typed columns next to the raw text: the parsed
date (``fl_ts`` instant and ``fl_day`` its UTC date), calendar ``year``
and ``month``, each measure as a ``num_<measure>`` double column and the two
on-time flags.  Spark resolves names case-insensitively, so typed columns
carry their own names and never shadow the raw text.  Columns a query never reads are pruned by the optimizer,
so the cost of parsing is paid only for what is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.dates import flight_day, parse_flight_date
from aerolith.functions.flags import ON_TIME_MINUTES, on_time_flag
from aerolith.functions.numbers import to_number
from aerolith.schema import MEASURES
from aerolith.session import cut_lineage


def numeric_name(raw: str) -> str:
    """Name of the double column read from a raw measure column."""
    return "num_" + raw.lower()


# Largest number of distinct date texts parsed once and broadcast as a
# lookup; flight dates span a few thousand days in a handful of spellings.
DATE_TEXT_LIMIT = 200_000


def date_columns(text: Column) -> dict[str, Column]:
    """The parsed instant and UTC date of a date text column."""
    return {"fl_ts": parse_flight_date(text), "fl_day": flight_day(text)}


def date_dimension(raw: DataFrame) -> DataFrame:
    """One row per distinct date text: fl_ts, fl_day, year and month."""
    texts = raw.select("FL_DATE").where(F.col("FL_DATE").isNotNull()).distinct()
    typed = texts.withColumns(date_columns(F.col("FL_DATE")))
    return typed.withColumns({"year": F.year("fl_day"), "month": F.month("fl_day")})


def parse_dates(raw: DataFrame) -> DataFrame:
    """Add ``fl_ts`` (instant), ``fl_day`` (its UTC date), ``year`` and ``month``.

    Date texts repeat heavily, so each distinct text is parsed once: the
    distinct texts (a partially aggregated pass over one column) form a
    small dimension that is size-checked and broadcast back onto the rows
    by exact text.  Per row this costs one hash lookup, and filters on the
    calendar fields are evaluated against the dimension, not re-parsed per
    flight.  Streams, and inputs with unexpectedly many date texts, parse
    every row inline instead.
    """
    if not raw.isStreaming:
        # Computed once (one pass over the date column) and kept in the shared
        # checkpoint folder; the size check and the join both read that copy.
        dim = cut_lineage(date_dimension(raw))
        if dim.limit(DATE_TEXT_LIMIT + 1).count() <= DATE_TEXT_LIMIT:
            return raw.join(F.broadcast(dim), on="FL_DATE", how="left").select(
                *raw.columns, "fl_ts", "fl_day", "year", "month")
    text = F.col("FL_DATE")
    with_day = raw.withColumns(date_columns(text))
    return with_day.withColumns({"year": F.year("fl_day"), "month": F.month("fl_day")})


def coerce_measures(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add a ``num_<measure>`` double column for each raw measure present."""
    cols = columns if columns is not None else [c for c in MEASURES + ["DISTANCE"] if c in raw.columns]
    return raw.withColumns({numeric_name(c): to_number(F.col(c)) for c in cols})


def add_on_time_flags(df: DataFrame, threshold: int = ON_TIME_MINUTES, truncate: bool = True) -> DataFrame:
    """Add 0/1 departure and arrival on-time flags from the numeric delays."""
    return df.withColumns({
        "on_time_dep": on_time_flag(F.col("num_dep_delay"), threshold, truncate),
        "on_time_arr": on_time_flag(F.col("num_arr_delay"), threshold, truncate),
    })


def measured_flights(raw: DataFrame, threshold: int = ON_TIME_MINUTES, truncate: bool = True) -> DataFrame:
    """Raw flight rows with numbers and on-time flags, for queries that need no date."""
    return add_on_time_flags(coerce_measures(raw), threshold, truncate)


def prepare_flights(raw: DataFrame, threshold: int = ON_TIME_MINUTES, truncate: bool = True) -> DataFrame:
    """Typed view of raw flight rows; no row is removed.

    Building it runs a job over the date column (see ``parse_dates``).
    """
    return measured_flights(parse_dates(raw), threshold, truncate)
