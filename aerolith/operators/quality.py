"""Row-level validation of raw flight rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.operators.prepare import numeric_name
from aerolith.schema import MEASURES

# Weather markers that are not numbers but are expected: not available, trace.
KNOWN_MARKERS = ["NA", "T"]
# White space removed around a value before it is judged.
WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def nonblank(c: Column) -> Column:
    return c.isNotNull() & (F.translate(c, WHITE_SPACE, "") != F.lit(""))


def any_of(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def unreadable_measure(typed: DataFrame) -> Column:
    """Some measure holds non-blank text that the lenient reader turns into NULL."""
    return any_of([nonblank(F.col(m)) & F.col(numeric_name(m)).isNull() for m in MEASURES])


def invalid_measure(typed: DataFrame) -> Column:
    """Some measure holds non-blank text that is neither a finite number nor NA or T."""
    conds = []
    for m in MEASURES:
        v = F.col(numeric_name(m))
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        marker = trimmed(F.col(m)).isin(KNOWN_MARKERS)
        conds.append(nonblank(F.col(m)) & ~finite & ~marker)
    return any_of(conds)


def rejection_reason(typed: DataFrame) -> Column:
    """The first failed check of a typed flight row, NULL for a clean row."""
    missing = any_of([~nonblank(F.col(c)) for c in ("ORIGIN", "DEST", "OP_CARRIER")])
    return (F.when(F.col("fl_ts").isNull(), F.lit("bad_date"))
            .when(missing, F.lit("missing_code"))
            .when(invalid_measure(typed), F.lit("bad_number")))
