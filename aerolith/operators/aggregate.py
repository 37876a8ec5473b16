"""Flight-weighted measures per group.

All measures are algebraic (counts, sums, means), so Spark aggregates
them partially inside each map task before the shuffle: a hot key such as
a hub airport reaches the exchange as one row per task, not one per
flight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.operators.prepare import numeric_name
from aerolith.schema import GROUP_KEYS, MEAN_OF


def pct(flag: str) -> Column:
    """100 x flagged rows / all rows of the group, as a double."""
    return F.sum(F.col(flag)) * F.lit(100.0) / F.count(F.lit(1))


def mean(numeric: str) -> Column:
    """Mean over non-NULL values; NaN propagates; NULL when there are none."""
    return F.avg(F.col(numeric))


def gold_measures() -> dict[str, Column]:
    """The twelve measures of the gold tables, in gold order."""
    m = {"total_flights": F.count(F.lit(1))}
    for out in ["avg_dep_delay", "avg_arr_delay", "avg_taxi_out", "avg_taxi_in", "avg_air_time"]:
        m[out] = mean(numeric_name(MEAN_OF[out]))
    m["on_time_dep_pct"] = pct("on_time_dep")
    m["on_time_arr_pct"] = pct("on_time_arr")
    for out in ["avg_o_prcp", "avg_o_wspd", "avg_d_prcp", "avg_d_wspd"]:
        m[out] = mean(numeric_name(MEAN_OF[out]))
    return m


def aggregate(flights: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """One row per distinct key tuple (NULL is a value of its own)."""
    return flights.groupBy(*keys).agg(*[c.alias(n) for n, c in measures.items()])


def additive_totals(flights: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """The gold groups (or those of other ``keys``) as counts and sums, which add up over any parts of the flights."""
    sums = {"total_flights": F.count(F.lit(1)), "on_time_dep": F.sum("on_time_dep"), "on_time_arr": F.sum("on_time_arr")}
    for out, raw in MEAN_OF.items():
        sums |= {f"{out}_n": F.count(numeric_name(raw)), f"{out}_sum": F.sum(numeric_name(raw))}
    return aggregate(flights, keys, sums)


def add_totals(parts: DataFrame) -> DataFrame:
    """One row per gold group from the totals of several parts."""
    return aggregate(parts, GROUP_KEYS, {c: F.sum(c) for c in parts.columns if c not in GROUP_KEYS})


def measures_of_totals(totals: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """The columns ``keys`` and the twelve gold measures from counts and sums."""
    share = {f"{f}_pct": F.col(f) * F.lit(100.0) / F.col("total_flights") for f in ("on_time_dep", "on_time_arr")}
    means = {out: F.try_divide(f"{out}_sum", f"{out}_n") for out in MEAN_OF}
    return totals.select(*keys, *[({"total_flights": F.col("total_flights")} | share | means)[m].alias(m) for m in gold_measures()])
