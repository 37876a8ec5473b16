"""Operational insights beyond the gold tables.

- route_health_trend: how each route-carrier group's operational health
  moves from one month it flew to the next;
- airborne_delay_by_carrier: minutes made up (negative) or lost en route,
  the part of arrival delay that departure delay does not explain;
- airport_weather_sensitivity: departure punctuality at each origin on wet
  versus dry departures, to rank weather-exposed airports;
- late_file_impact: how much each month's punctuality moved once files that
  landed after the month had closed were folded in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions import kpis
from aerolith.operators.aggregate import aggregate, gold_measures, mean, pct
from aerolith.operators.prepare import add_on_time_flags, coerce_measures, parse_dates
from aerolith.plans.reports import flights, undated_flights
from aerolith.plans.sql_base import GOLD_MEASURES_SQL, PREPARED_FLIGHTS_SQL, kpi_sql
from aerolith.session import bounded_broadcast
from aerolith.sources.tables import read_flight_rows, read_table

F_SQL = f"({PREPARED_FLIGHTS_SQL})"
ROUTE_KEYS = ["ORIGIN", "DEST", "OP_CARRIER"]


def route_health_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route-carrier group and month flown: health, the previous month flown's health, change.

    Groups with a missing date or code are left out; the window runs over
    one group's months, never over flights.
    """
    fl = flights(spark, tables_dir).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull() & F.col("OP_CARRIER").isNotNull())
    groups = aggregate(fl, [*ROUTE_KEYS, "year", "month"], gold_measures())
    scored = groups.withColumn("health", kpis.score_columns()["operational_health_score"])
    w = Window.partitionBy(*ROUTE_KEYS).orderBy("year", "month")
    return scored.select(
        *ROUTE_KEYS, "year", "month", "total_flights", "health",
        F.lag("health").over(w).alias("prev_health"),
    ).withColumn("change", F.col("health") - F.col("prev_health"))


ROUTE_HEALTH_TREND_SQL = f"""
SELECT ORIGIN, DEST, OP_CARRIER, year, month, total_flights, health, prev_health, health - prev_health AS change
FROM (SELECT *, lag(health) OVER (PARTITION BY ORIGIN, DEST, OP_CARRIER ORDER BY year, month) AS prev_health
      FROM (SELECT *, {kpi_sql()['operational_health_score']} AS health
            FROM (SELECT ORIGIN, DEST, OP_CARRIER, year, month,
                         {GOLD_MEASURES_SQL.format(dep='on_time_dep', arr='on_time_arr')}
                  FROM {F_SQL}
                  WHERE year IS NOT NULL AND month IS NOT NULL AND ORIGIN IS NOT NULL AND DEST IS NOT NULL
                    AND OP_CARRIER IS NOT NULL GROUP BY ALL)))
"""


def airborne_delay_by_carrier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier and month: flights with both delays, and the mean of arrival minus departure delay."""
    fl = flights(spark, tables_dir)
    dep, arr = F.col("num_dep_delay"), F.col("num_arr_delay")
    both = dep.isNotNull() & arr.isNotNull() & ~F.isnan(dep) & ~F.isnan(arr)
    gained = F.when(both, arr - dep)
    return aggregate(fl, ["OP_CARRIER", "year", "month"], {
        "flights": F.count(F.lit(1)),
        "flights_with_both": F.count(gained),
        "avg_airborne_delay": F.avg(gained),
        "share_made_up_pct": F.try_divide(F.count_if(gained < 0) * F.lit(100.0), F.count(gained)),
    })


AIRBORNE_DELAY_SQL = f"""
SELECT OP_CARRIER, year, month, count(*) AS flights, count(g) AS flights_with_both, avg(g) AS avg_airborne_delay,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE g < 0) / nullif(count(g), 0) AS share_made_up_pct
FROM (SELECT *, CASE WHEN x_dep_delay IS NOT NULL AND x_arr_delay IS NOT NULL AND NOT isnan(x_dep_delay)
                      AND NOT isnan(x_arr_delay) THEN x_arr_delay - x_dep_delay END AS g FROM {F_SQL})
GROUP BY ALL
"""


def airport_weather_sensitivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: departures and punctuality on wet (precipitation > 0) and dry (= 0) departures."""
    fl = undated_flights(spark, tables_dir).where(F.col("ORIGIN").isNotNull())
    p = F.col("num_o_prcp")
    wet, dry = (p > 0) & ~F.isnan(p), p == 0  # NaN sorts above every number
    flag = F.col("on_time_dep")
    per = fl.groupBy("ORIGIN").agg(
        F.count_if(wet).alias("wet_flights"), F.count_if(dry).alias("dry_flights"),
        F.try_divide(F.sum(F.when(wet, flag)) * F.lit(100.0), F.count_if(wet)).alias("wet_on_time_pct"),
        F.try_divide(F.sum(F.when(dry, flag)) * F.lit(100.0), F.count_if(dry)).alias("dry_on_time_pct"))
    return per.withColumn("sensitivity", F.col("dry_on_time_pct") - F.col("wet_on_time_pct"))


WEATHER_SENSITIVITY_SQL = f"""
SELECT ORIGIN, wet_flights, dry_flights, wet_on_time_pct, dry_on_time_pct,
       dry_on_time_pct - wet_on_time_pct AS sensitivity
FROM (SELECT ORIGIN,
        count(*) FILTER (WHERE x_o_prcp > 0 AND NOT isnan(x_o_prcp)) AS wet_flights, count(*) FILTER (WHERE x_o_prcp = 0) AS dry_flights,
        CAST(100 AS DOUBLE) * sum(CASE WHEN x_o_prcp > 0 AND NOT isnan(x_o_prcp) THEN on_time_dep END)
          / nullif(count(*) FILTER (WHERE x_o_prcp > 0 AND NOT isnan(x_o_prcp)), 0) AS wet_on_time_pct,
        CAST(100 AS DOUBLE) * sum(CASE WHEN x_o_prcp = 0 THEN on_time_dep END)
          / nullif(count(*) FILTER (WHERE x_o_prcp = 0), 0) AS dry_on_time_pct
      FROM {F_SQL} WHERE ORIGIN IS NOT NULL GROUP BY ALL)
"""


def late_file_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flight month: what was known when the month closed versus the final picture.

    A row is late when its file landed on or after the first day of the second
    month after the flight month (unlisted files count as on time).  Reports
    flights and arrival punctuality over the rows known in time and over all
    rows, and the shift late files caused.  Rows are counted per file and
    month first, so only one row per file and month meets the listing.
    """
    typed = add_on_time_flags(coerce_measures(parse_dates(read_flight_rows(spark, tables_dir)),
                                              ["DEP_DELAY", "ARR_DELAY"]))
    dated = typed.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    per_file = dated.groupBy("source_file", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("on_time_arr").alias("on_arr"))
    listing = read_table(spark, tables_dir, "raw_files").select(
        F.col("object_key").alias("source_file"), "landed_at")
    joined = per_file.join(bounded_broadcast(listing), "source_file", "left")
    due = F.add_months(F.make_date("year", "month", F.lit(1)), 2)
    cutoff = F.make_timestamp(F.year(due), F.month(due), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    in_time = F.col("landed_at").isNull() | (F.col("landed_at") < cutoff)
    out = joined.groupBy("year", "month").agg(
        F.sum(F.when(in_time, F.col("n")).otherwise(F.lit(0))).alias("flights_in_time"),
        F.sum("n").alias("flights_final"),
        F.sum(F.when(in_time, F.col("on_arr")).otherwise(F.lit(0))).alias("_on_in_time"),
        F.sum("on_arr").alias("_on_final"))
    early = F.try_divide(F.col("_on_in_time") * F.lit(100.0), F.col("flights_in_time"))
    final = F.col("_on_final") * F.lit(100.0) / F.col("flights_final")
    return out.select(
        "year", "month", "flights_in_time", "flights_final",
        (F.col("flights_final") - F.col("flights_in_time")).alias("late_flights"),
        early.alias("on_time_arr_pct_in_time"), final.alias("on_time_arr_pct_final"),
        (final - early).alias("pct_shift"))


LATE_FILE_IMPACT_SQL = f"""
WITH r AS (
  SELECT f.year, f.month, f.on_time_arr,
         l.landed_at IS NULL OR l.landed_at < make_timestamptz(
           year(date_add(make_date(f.year, f.month, 1), INTERVAL 2 MONTH)),
           month(date_add(make_date(f.year, f.month, 1), INTERVAL 2 MONTH)), 1, 0, 0, 0, 'UTC') AS in_time
  FROM {F_SQL} f LEFT JOIN raw_files l ON f.source_file = l.object_key
  WHERE f.year IS NOT NULL AND f.month IS NOT NULL)
SELECT year, month, count(*) FILTER (WHERE in_time) AS flights_in_time, count(*) AS flights_final,
       count(*) - count(*) FILTER (WHERE in_time) AS late_flights,
       CAST(100 AS DOUBLE) * sum(CASE WHEN in_time THEN on_time_arr ELSE 0 END)
         / nullif(count(*) FILTER (WHERE in_time), 0) AS on_time_arr_pct_in_time,
       CAST(100 AS DOUBLE) * sum(on_time_arr) / count(*) AS on_time_arr_pct_final,
       CAST(100 AS DOUBLE) * sum(on_time_arr) / count(*)
         - CAST(100 AS DOUBLE) * sum(CASE WHEN in_time THEN on_time_arr ELSE 0 END)
           / nullif(count(*) FILTER (WHERE in_time), 0) AS pct_shift
FROM r GROUP BY year, month
"""
