"""Delay distributions and route volume statistics, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.prepare import coerce_measures
from aerolith.operators.quantiles import exact_quantiles
from aerolith.plans.sql_base import PREPARED_FLIGHTS_SQL
from aerolith.sources.tables import read_flight_rows

F_SQL = f"({PREPARED_FLIGHTS_SQL})"
# Relative accuracy parameter of the approximate percentile sketch: rank
# error about 1 / ACCURACY of the group size.
APPROX_ACCURACY = 10_000
# A heavy-hitter route carries at least this share of all flights.
HEAVY_SHARE = 0.005


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_measures(read_flight_rows(spark, tables_dir), ["ARR_DELAY"])


def delay_percentiles_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of arrival delay per carrier."""
    return exact_quantiles(_arrivals(spark, tables_dir), "OP_CARRIER", "num_arr_delay",
                           {"p50": 0.5, "p90": 0.9})


DELAY_PERCENTILES_EXACT_SQL = f"""
SELECT OP_CARRIER, count(v) AS n, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.9) AS p90
FROM (SELECT OP_CARRIER, CASE WHEN NOT isnan(x_arr_delay) THEN x_arr_delay END AS v FROM {F_SQL}) GROUP BY ALL
"""


def delay_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of arrival delay per carrier from a mergeable sketch."""
    fl = _arrivals(spark, tables_dir)
    v = F.col("num_arr_delay")
    ok = F.when(v.isNotNull() & ~F.isnan(v), v)
    q = F.percentile_approx(ok, [0.5, 0.9], APPROX_ACCURACY)
    return fl.groupBy("OP_CARRIER").agg(F.count(ok).alias("n"), q.alias("q")).select(
        "OP_CARRIER", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def heavy_hitter_routes_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least half a percent of all flights, with their counts.

    Counts are exact: per-route counting is a partially aggregated group-by
    whose output is one row per route, so no sketch is needed to stay small.
    The total is a scalar subquery evaluated once.
    """
    raw = read_flight_rows(spark, tables_dir)
    total = raw.select(F.count(F.lit(1))).scalar()
    routes = raw.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("flights"))
    return routes.where(F.col("flights") >= total * F.lit(HEAVY_SHARE))


HEAVY_ROUTES_SQL = """
SELECT ORIGIN, DEST, count(*) AS flights FROM flight_rows GROUP BY ALL
HAVING count(*) >= 0.005 * (SELECT count(*) FROM flight_rows)
"""
