"""Spells of late departures at airports, and lasting shifts in carriers' punctuality."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.plans.clean_flights import CLEAN_FLIGHTS_SQL, DAY_MINUTES, clean_flight_rows, deal, task_count
from aerolith.sources.tables import read_flight_rows

QUIET_MINUTES = 60
SHORTEST_SPAN = 6
SPAN_COST = 3.0
SPAN_SCHEMA = "op_carrier string, first_month date, last_month date, flights long, level double, shift double"


def late_spells(flights: DataFrame, quiet: int = QUIET_MINUTES, tasks: int | None = None) -> DataFrame:
    """Spells of late departures per origin; one ends where ``quiet`` minutes pass without another.

    Each day of an airport is split into its own spells first, by ``tasks``
    tasks.  Only those, a few a day, are then put in order per airport and
    joined across midnight, so a hub's years of flights don't meet in one task.
    """
    late = F.col("dep_delay") >= 16
    minute = F.unix_date("flight_date").cast("long") * DAY_MINUTES + F.col("sched_dep_minute")
    dealt = deal(flights.where("flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL AND origin IS NOT NULL")
                 .select("origin", "flight_date", minute.alias("minute"), "dep_delay"), tasks, "origin", "flight_date")
    slots = dealt.groupBy("origin", "flight_date", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"), F.sum(F.when(late, F.col("dep_delay"))).alias("delay"))
    # A part runs from the first late minute of a spell to the next spell; what comes before a day's first spell is a part without late flights.
    late_minute = F.when(F.col("late") > 0, F.col("minute"))
    day = Window.partitionBy("origin", "flight_date").orderBy("minute")
    before, so_far = (day.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.currentRow))
    starts = late_minute.isNotNull() & F.coalesce(F.col("minute") - F.max(late_minute).over(before) >= quiet, F.lit(True))
    parts = (slots.withColumns({"starts": starts.cast("int"), "departed": F.sum("n").over(so_far)})
             .withColumn("part", F.sum("starts").over(so_far)).groupBy("origin", "flight_date", "part")
             .agg(F.min("minute").alias("first"), F.max(late_minute).alias("last"), F.sum("n").alias("n"), F.sum("late").alias("late"),
                  F.sum("delay").alias("delay"),
                  (F.max(F.when(F.col("late") > 0, F.col("departed"))) - F.min(F.col("departed") - F.col("n"))).alias("until_last")))
    in_order = Window.partitionBy("origin").orderBy("first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("first") - F.lag("last").over(in_order)
    spells = (parts.withColumn("departed", F.sum("n").over(so_far) - F.col("n")).where("late > 0")
              .withColumn("starts", F.when(gap < quiet, 0).otherwise(1))
              .withColumn("spell", F.sum("starts").over(so_far)))
    return spells.groupBy("origin", "spell").agg(
        F.timestamp_seconds(F.min("first") * 60).alias("started_at"), F.timestamp_seconds(F.max("last") * 60).alias("ended_at"),
        F.sum("late").alias("late_flights"), (F.max(F.col("departed") + F.col("until_last")) - F.min("departed")).alias("departures"),
        F.sum("delay").alias("delay_minutes")).drop("spell")


def monthly_lead(flights: DataFrame) -> DataFrame:
    """(op_carrier, month, w, x): flights and arrival punctuality in points above all carriers' of the month."""
    known = flights.where("flight_date IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL")
    months = known.groupBy("op_carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("w"), F.count_if(F.col("arr_delay") < 16).alias("on_time"))
    everyone = Window.partitionBy("month")
    return months.select("op_carrier", "month", "w", (
        F.col("on_time") * 100.0 / F.col("w") - F.sum("on_time").over(everyone) * 100.0 / F.sum("w").over(everyone)).alias("x"))


def best_spans(w: np.ndarray, x: np.ndarray, shortest: int = SHORTEST_SPAN, span_cost: float = SPAN_COST) -> list[int]:
    """Start of each span in the cheapest split of a series into spans of at least ``shortest`` values.

    A split costs the weighted squared distances from the spans' means, and
    ``span_cost`` x noise x ln(length) for each span after the first.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    noise = np.mean(np.diff(x) ** 2 / (1 / w[1:] + 1 / w[:-1]))
    x = x - np.average(x, weights=w)
    weight, first, second = (np.concatenate([[0.0], np.cumsum(v)]) for v in (w, w * x, w * x * x))
    # A hair more for each span lets rounding errors favour fewer spans.
    extra = span_cost * noise * np.log(n) + 1e-9 * second[-1]
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    cost[0] = -extra
    for end in range(shortest, n + 1):
        begin = np.arange(end - shortest + 1)
        spread = second[end] - second[begin] - (first[end] - first[begin]) ** 2 / (weight[end] - weight[begin])
        total = cost[begin] + spread + extra
        start[end] = np.argmin(total)
        cost[end] = total[start[end]]
    found = [start[n]]
    while found[-1]:
        found.append(start[found[-1]])
    return found[::-1]


def carrier_spans(months: pd.DataFrame) -> pd.DataFrame:
    """The spans of one carrier's monthly series."""
    months = months.sort_values("month", ignore_index=True)
    w, x = months["w"].to_numpy(float), months["x"].to_numpy(float)
    starts = best_spans(w, x)
    rows, before = [], None
    for a, b in zip(starts, [*starts[1:], len(x)], strict=True):
        level = float(np.average(x[a:b], weights=w[a:b]))
        rows.append((months["op_carrier"][0], months["month"][a], months["month"][b - 1], int(w[a:b].sum()), level,
                     None if before is None else level - before))
        before = level
    return pd.DataFrame(rows, columns=["op_carrier", "first_month", "last_month", "flights", "level", "shift"])


def punctuality_spans(flights: DataFrame) -> DataFrame:
    """Spans of months between lasting shifts of a carrier's punctuality against the network.

    A carrier's series has one row per month, so it always fits one task.
    """
    return monthly_lead(flights).groupBy("op_carrier").applyInPandas(carrier_spans, SPAN_SCHEMA)


def disruption_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of late departures at each airport."""
    flights = clean_flight_rows(spark, tables_dir, ["flight_date", "origin", "sched_dep_minute", "dep_delay"])
    return late_spells(flights, tasks=task_count(read_flight_rows(spark, tables_dir)))


def punctuality_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of steady punctuality per carrier and the shifts between them."""
    return punctuality_spans(clean_flight_rows(spark, tables_dir, ["flight_date", "op_carrier", "arr_delay"]))


# ---------------------------------------------------------------- reference SQL

LATE_SPELLS_SQL = f"""
WITH f AS (
  SELECT origin, dep_delay, flight_date::TIMESTAMP + to_minutes(sched_dep_minute) AS t
  FROM ({CLEAN_FLIGHTS_SQL}) WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL),
l AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY origin ORDER BY t) >= INTERVAL 60 MINUTE, true) AS starts
  FROM f WHERE dep_delay >= 16),
s AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY origin ORDER BY t) AS spell FROM l),
e AS (
  SELECT origin, min(t) AS started_at, max(t) AS ended_at, count(*) AS late_flights, sum(dep_delay) AS delay_minutes
  FROM s GROUP BY origin, spell)
SELECT e.origin, started_at, ended_at, late_flights, count(*) AS departures, delay_minutes
FROM e JOIN f ON e.origin = f.origin AND f.t BETWEEN started_at AND ended_at GROUP BY ALL
"""
