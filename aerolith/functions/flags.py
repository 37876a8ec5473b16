"""On-time flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME_MINUTES = 15


def on_time_flag(delay: Column, threshold: int = ON_TIME_MINUTES, truncate: bool = True) -> Column:
    """1 when a delay (a double) counts as on time, else 0; never NULL.

    With ``truncate`` (the default) a delay counts by its whole minutes,
    truncated toward zero, so 15.9 is on time and 16 is late.  With
    ``truncate=False`` the numeric value itself must be at most the threshold.
    Missing (NULL) and NaN delays are late.
    """
    limit = (delay < F.lit(float(threshold + 1))) if truncate else (delay <= F.lit(float(threshold)))
    ok = delay.isNotNull() & ~F.isnan(delay) & limit
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))
