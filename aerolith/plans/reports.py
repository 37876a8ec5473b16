"""Reporting queries over typed flights: carriers, airports, routes, bands.

Every report counts every raw row (repeats included), reads dates, numbers
and flags exactly as the gold build does and treats codes as exact text
with NULL a value of its own.  Reports aggregate first (partial
aggregation absorbs hot keys such as a hub airport) and apply window
functions only to the aggregated rows, whose partitions are small
(carriers per month, airports per year, months per carrier).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions import kpis
from aerolith.operators.aggregate import aggregate, gold_measures, mean, pct
from aerolith.operators.prepare import measured_flights, prepare_flights
from aerolith.plans.gold import build_gold_airline_job
from aerolith.plans.sql_base import GOLD_MEASURES_SQL, PREPARED_FLIGHTS_SQL, kpi_sql
from aerolith.session import bounded_broadcast, cut_lineage
from aerolith.sources.tables import read_flight_rows

F_SQL = f"({PREPARED_FLIGHTS_SQL})"
PCT_DEP = "CAST(100 AS DOUBLE) * sum(on_time_dep) / count(*)"
PCT_ARR = "CAST(100 AS DOUBLE) * sum(on_time_arr) / count(*)"


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, flagged raw flight rows of the landing tables."""
    return prepare_flights(read_flight_rows(spark, tables_dir))


def undated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same without dates, which then are neither read nor parsed."""
    return measured_flights(read_flight_rows(spark, tables_dir))


def _nn(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- carriers

def carrier_monthly_on_time(fl: DataFrame) -> DataFrame:
    """Flight-weighted punctuality per carrier and month."""
    return aggregate(fl, ["OP_CARRIER", "year", "month"], {
        "flights": F.count(F.lit(1)),
        "on_time_dep_pct": pct("on_time_dep"),
        "on_time_arr_pct": pct("on_time_arr"),
        "avg_dep_delay": mean("num_dep_delay"),
        "avg_arr_delay": mean("num_arr_delay"),
    })


def carrier_monthly_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-weighted punctuality and mean delays per carrier and month."""
    return carrier_monthly_on_time(flights(spark, tables_dir))


CARRIER_MONTHLY_ON_TIME_SQL = f"""
SELECT OP_CARRIER, year, month, count(*) AS flights, {PCT_DEP} AS on_time_dep_pct,
       {PCT_ARR} AS on_time_arr_pct, avg(x_dep_delay) AS avg_dep_delay, avg(x_arr_delay) AS avg_arr_delay
FROM {F_SQL} GROUP BY ALL
"""


def carrier_reliability_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers ranked within each month by flight-weighted reliability."""
    fl = flights(spark, tables_dir).where(_nn("year", "month", "OP_CARRIER"))
    monthly = aggregate(fl, ["year", "month", "OP_CARRIER"], {
        "flights": F.count(F.lit(1)),
        "reliability": kpis.airline_reliability(pct("on_time_arr"), pct("on_time_dep")),
    })
    w = Window.partitionBy("year", "month").orderBy(F.col("reliability").desc())
    return monthly.withColumn("dense_rank", F.dense_rank().over(w))


CARRIER_RELIABILITY_RANK_SQL = f"""
SELECT year, month, OP_CARRIER, flights, reliability,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY reliability DESC) AS INTEGER) AS dense_rank
FROM (SELECT year, month, OP_CARRIER, count(*) AS flights,
             ({PCT_ARR}) * CAST(0.6 AS DOUBLE) + ({PCT_DEP}) * CAST(0.4 AS DOUBLE) AS reliability
      FROM {F_SQL} WHERE year IS NOT NULL AND month IS NOT NULL AND OP_CARRIER IS NOT NULL GROUP BY ALL)
"""


def carrier_health_month_over_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier-month operational health and its change from the previous month flown."""
    fl = flights(spark, tables_dir).where(_nn("OP_CARRIER", "year", "month"))
    monthly = aggregate(fl, ["OP_CARRIER", "year", "month"], gold_measures())
    scored = monthly.withColumn("health", kpis.score_columns()["operational_health_score"])
    w = Window.partitionBy("OP_CARRIER").orderBy("year", "month")
    return (scored.withColumn("prev_health", F.lag("health").over(w))
            .select("OP_CARRIER", "year", "month", "health", "prev_health",
                    (F.col("health") - F.col("prev_health")).alias("change")))


CARRIER_HEALTH_MOM_SQL = f"""
SELECT OP_CARRIER, year, month, health, prev_health, health - prev_health AS change FROM (
  SELECT OP_CARRIER, year, month, health,
         lag(health) OVER (PARTITION BY OP_CARRIER ORDER BY year, month) AS prev_health
  FROM (SELECT OP_CARRIER, year, month, {kpi_sql()['operational_health_score']} AS health
        FROM (SELECT OP_CARRIER, year, month, {GOLD_MEASURES_SQL.format(dep='on_time_dep', arr='on_time_arr')}
              FROM {F_SQL} WHERE OP_CARRIER IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
              GROUP BY ALL)))
"""


def rolling_three_month_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-calendar-month arrival punctuality per carrier."""
    fl = flights(spark, tables_dir).where(_nn("OP_CARRIER", "year", "month"))
    monthly = aggregate(fl, ["OP_CARRIER", "year", "month"], {
        "n": F.count(F.lit(1)), "on_arr": F.sum("on_time_arr")})
    idx = F.col("year") * 12 + F.col("month")
    w = Window.partitionBy("OP_CARRIER").orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        "OP_CARRIER", "year", "month",
        F.sum("n").over(w).alias("flights_3m"),
        (F.sum("on_arr").over(w) * F.lit(100.0) / F.sum("n").over(w)).alias("on_time_arr_pct_3m"))


ROLLING_THREE_MONTH_SQL = f"""
SELECT OP_CARRIER, year, month, flights_3m, CAST(100 AS DOUBLE) * on_3m / flights_3m AS on_time_arr_pct_3m FROM (
  SELECT OP_CARRIER, year, month,
    sum(n) OVER w AS flights_3m, sum(on_arr) OVER w AS on_3m
  FROM (SELECT OP_CARRIER, year, month, count(*) AS n, sum(on_time_arr) AS on_arr
        FROM {F_SQL} WHERE OP_CARRIER IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
  WINDOW w AS (PARTITION BY OP_CARRIER ORDER BY year * 12 + month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))
"""


def carrier_origin_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and departure punctuality by carrier and origin, by carrier, and overall."""
    fl = undated_flights(spark, tables_dir)
    rolled = fl.rollup("OP_CARRIER", "ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"), pct("on_time_dep").alias("on_time_dep_pct"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("carrier_origin"))
             .when(F.col("_gid") == 1, F.lit("carrier")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "OP_CARRIER", "ORIGIN", "flights", "on_time_dep_pct")


CARRIER_ORIGIN_ROLLUP_SQL = f"""
SELECT CASE grouping(OP_CARRIER, ORIGIN) WHEN 0 THEN 'carrier_origin' WHEN 1 THEN 'carrier' ELSE 'all' END AS level,
       OP_CARRIER, ORIGIN, count(*) AS flights, {PCT_DEP} AS on_time_dep_pct
FROM {F_SQL} GROUP BY ROLLUP (OP_CARRIER, ORIGIN)
"""


def on_time_pivot_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per carrier and year, one arrival-punctuality column per month."""
    fl = flights(spark, tables_dir).where(F.col("year").isNotNull())
    monthly = aggregate(fl, ["OP_CARRIER", "year", "month"], {"p": pct("on_time_arr")})
    wide = monthly.groupBy("OP_CARRIER", "year").pivot("month", list(range(1, 13))).agg(F.first("p"))
    return wide.select("OP_CARRIER", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


ON_TIME_PIVOT_SQL = (
    "SELECT OP_CARRIER, year, "
    + ", ".join(f"max(CASE WHEN month = {m} THEN p END) AS m{m:02d}" for m in range(1, 13))
    + f" FROM (SELECT OP_CARRIER, year, month, {PCT_ARR} AS p FROM {F_SQL} WHERE year IS NOT NULL GROUP BY ALL)"
    " GROUP BY ALL"
)


def _band_share(counts: DataFrame, part: str) -> DataFrame:
    w = Window.partitionBy(part)
    return counts.withColumn("share", F.col("flights") * F.lit(100.0) / F.sum("flights").over(w))


def dep_delay_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure delays per carrier in fixed minute bands."""
    d = F.col("num_dep_delay")
    band = (F.when(d.isNull() | F.isnan(d), F.lit("missing"))
            .when(d < 0, F.lit("early")).when(d <= 15, F.lit("on_time"))
            .when(d <= 60, F.lit("minor")).when(d <= 180, F.lit("major")).otherwise(F.lit("severe")))
    counts = undated_flights(spark, tables_dir).groupBy("OP_CARRIER", band.alias("band")).agg(
        F.count(F.lit(1)).alias("flights"))
    return _band_share(counts, "OP_CARRIER")


DEP_DELAY_HISTOGRAM_SQL = f"""
SELECT OP_CARRIER, band, flights,
       CAST(flights AS DOUBLE) * 100 / sum(flights) OVER (PARTITION BY OP_CARRIER) AS share
FROM (SELECT OP_CARRIER,
        CASE WHEN x_dep_delay IS NULL OR isnan(x_dep_delay) THEN 'missing' WHEN x_dep_delay < 0 THEN 'early'
             WHEN x_dep_delay <= 15 THEN 'on_time' WHEN x_dep_delay <= 60 THEN 'minor'
             WHEN x_dep_delay <= 180 THEN 'major' ELSE 'severe' END AS band, count(*) AS flights
      FROM {F_SQL} GROUP BY ALL)
"""


def distinct_routes_per_carrier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (origin, destination) pairs flown per carrier and year."""
    fl = flights(spark, tables_dir).where(F.col("year").isNotNull())
    route = F.when(_nn("ORIGIN", "DEST"), F.struct("ORIGIN", "DEST"))
    return fl.groupBy("OP_CARRIER", "year").agg(F.count_distinct(route).alias("routes"))


DISTINCT_ROUTES_SQL = f"""
SELECT OP_CARRIER, year, count(DISTINCT CASE WHEN ORIGIN IS NOT NULL AND DEST IS NOT NULL
                                         THEN (ORIGIN, DEST) END) AS routes
FROM {F_SQL} WHERE year IS NOT NULL GROUP BY ALL
"""


def distinct_routes_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct routes per carrier and year (HyperLogLog++, 1% standard error)."""
    fl = flights(spark, tables_dir).where(F.col("year").isNotNull())
    route = F.when(_nn("ORIGIN", "DEST"), F.struct("ORIGIN", "DEST"))
    return fl.groupBy("OP_CARRIER", "year").agg(F.approx_count_distinct(route, 0.01).alias("routes"))


def network_monthly_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly flights, distinct routes, airports and carriers, and arrival punctuality."""
    fl = flights(spark, tables_dir)
    route = F.when(_nn("ORIGIN", "DEST"), F.struct("ORIGIN", "DEST"))
    base = fl.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct(route).alias("routes"),
        F.count_distinct("OP_CARRIER").alias("carriers"),
        pct("on_time_arr").alias("on_time_arr_pct"))
    ends = fl.select("year", "month", F.explode(F.array("ORIGIN", "DEST")).alias("code"))
    airports = ends.groupBy("year", "month").agg(F.count_distinct("code").alias("airports"))
    keys = (base["year"].eqNullSafe(airports["year"])) & (base["month"].eqNullSafe(airports["month"]))
    return base.join(airports, keys, "left").select(
        base["year"], base["month"], "flights", "routes",
        F.coalesce(F.col("airports"), F.lit(0)).cast("bigint").alias("airports"),
        "carriers", "on_time_arr_pct")


NETWORK_MONTHLY_SQL = f"""
WITH f AS {F_SQL}
SELECT b.year, b.month, flights, routes, coalesce(a.airports, 0) AS airports, carriers, on_time_arr_pct
FROM (SELECT year, month, count(*) AS flights,
             count(DISTINCT CASE WHEN ORIGIN IS NOT NULL AND DEST IS NOT NULL THEN (ORIGIN, DEST) END) AS routes,
             count(DISTINCT OP_CARRIER) AS carriers, {PCT_ARR} AS on_time_arr_pct
      FROM f GROUP BY ALL) b
LEFT JOIN (SELECT year, month, count(DISTINCT code) AS airports FROM (
             SELECT year, month, ORIGIN AS code FROM f UNION ALL SELECT year, month, DEST FROM f) GROUP BY ALL) a
  ON b.year IS NOT DISTINCT FROM a.year AND b.month IS NOT DISTINCT FROM a.month
"""


# ---------------------------------------------------------------- airports and routes

def airport_monthly_departures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures, departure punctuality, mean delay and taxi-out per origin and month."""
    return aggregate(flights(spark, tables_dir), ["ORIGIN", "year", "month"], {
        "flights": F.count(F.lit(1)),
        "on_time_dep_pct": pct("on_time_dep"),
        "avg_dep_delay": mean("num_dep_delay"),
        "avg_taxi_out": mean("num_taxi_out"),
    })


AIRPORT_MONTHLY_SQL = f"""
SELECT ORIGIN, year, month, count(*) AS flights, {PCT_DEP} AS on_time_dep_pct,
       avg(x_dep_delay) AS avg_dep_delay, avg(x_taxi_out) AS avg_taxi_out
FROM {F_SQL} GROUP BY ALL
"""


def daily_departures_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and departure punctuality per origin and UTC flight day."""
    fl = flights(spark, tables_dir).withColumnRenamed("fl_day", "flight_day")
    return aggregate(fl, ["ORIGIN", "flight_day"], {
        "flights": F.count(F.lit(1)), "on_time_dep_pct": pct("on_time_dep")})


DAILY_DEPARTURES_SQL = f"""
SELECT ORIGIN, CAST(fl_ts AS DATE) AS flight_day, count(*) AS flights, {PCT_DEP} AS on_time_dep_pct
FROM {F_SQL} GROUP BY ALL
"""


def weekday_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival punctuality and mean arrival delay per carrier and ISO weekday (1 = Monday)."""
    fl = flights(spark, tables_dir).where(F.col("fl_ts").isNotNull())
    fl = fl.withColumn("weekday", F.weekday("fl_day") + 1)
    return aggregate(fl, ["OP_CARRIER", "weekday"], {
        "flights": F.count(F.lit(1)), "on_time_arr_pct": pct("on_time_arr"),
        "avg_arr_delay": mean("num_arr_delay")})


WEEKDAY_PROFILE_SQL = f"""
SELECT OP_CARRIER, CAST(isodow(fl_ts) AS INTEGER) AS weekday, count(*) AS flights,
       {PCT_ARR} AS on_time_arr_pct, avg(x_arr_delay) AS avg_arr_delay
FROM {F_SQL} WHERE fl_ts IS NOT NULL GROUP BY ALL
"""


def bottleneck_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin airports ranked by the bottleneck formula over their whole-period means."""
    fl = undated_flights(spark, tables_dir).where(F.col("ORIGIN").isNotNull())
    per = aggregate(fl, ["ORIGIN"], {
        "flights": F.count(F.lit(1)), "avg_taxi_out": mean("num_taxi_out"),
        "avg_taxi_in": mean("num_taxi_in"), "avg_air_time": mean("num_air_time")})
    per = per.withColumn("bottleneck", kpis.airport_bottleneck(
        F.col("avg_taxi_out"), F.col("avg_taxi_in"), F.col("avg_air_time")))
    valid = F.col("bottleneck").isNotNull() & ~F.isnan("bottleneck")
    # One row per airport: the ranking window spans the airports, not the flights.
    w = Window.partitionBy(valid).orderBy(F.col("bottleneck").desc())
    return per.withColumn("rank", F.when(valid, F.rank().over(w)))


BOTTLENECK_BY_ORIGIN_SQL = f"""
SELECT ORIGIN, flights, avg_taxi_out, avg_taxi_in, avg_air_time, bottleneck,
  CAST(CASE WHEN bottleneck IS NOT NULL AND NOT isnan(bottleneck)
       THEN rank() OVER (PARTITION BY bottleneck IS NOT NULL AND NOT isnan(bottleneck)
                         ORDER BY bottleneck DESC) END AS INTEGER) AS rank
FROM (SELECT ORIGIN, count(*) AS flights, avg(x_taxi_out) AS avg_taxi_out, avg(x_taxi_in) AS avg_taxi_in,
        avg(x_air_time) AS avg_air_time,
        (coalesce(avg(x_taxi_out), 0) + coalesce(avg(x_taxi_in), 0)) / nullif(coalesce(avg(x_air_time), 1), 0)
          AS bottleneck
      FROM {F_SQL} WHERE ORIGIN IS NOT NULL GROUP BY ALL)
"""


def carrier_share_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's share of departures at each origin, ranked within the origin."""
    fl = undated_flights(spark, tables_dir).where(F.col("ORIGIN").isNotNull())
    counts = fl.groupBy("ORIGIN", "OP_CARRIER").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("ORIGIN")
    return counts.select(
        "ORIGIN", "OP_CARRIER", "flights",
        (F.col("flights") * F.lit(100.0) / F.sum("flights").over(w)).alias("share"),
        F.rank().over(w.orderBy(F.col("flights").desc())).alias("rank"))


CARRIER_SHARE_SQL = f"""
SELECT ORIGIN, OP_CARRIER, flights, CAST(flights AS DOUBLE) * 100 / sum(flights) OVER (PARTITION BY ORIGIN) AS share,
       CAST(rank() OVER (PARTITION BY ORIGIN ORDER BY flights DESC) AS INTEGER) AS rank
FROM (SELECT ORIGIN, OP_CARRIER, count(*) AS flights FROM {F_SQL} WHERE ORIGIN IS NOT NULL GROUP BY ALL)
"""


def busiest_origins_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten origins per year by departures; ties at the boundary are all kept."""
    fl = flights(spark, tables_dir).where(_nn("year", "ORIGIN"))
    counts = fl.groupBy("year", "ORIGIN").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("year").orderBy(F.col("flights").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 10)


BUSIEST_ORIGINS_SQL = f"""
SELECT * FROM (
  SELECT year, ORIGIN, flights, CAST(rank() OVER (PARTITION BY year ORDER BY flights DESC) AS INTEGER) AS rank
  FROM (SELECT year, ORIGIN, count(*) AS flights FROM {F_SQL}
        WHERE year IS NOT NULL AND ORIGIN IS NOT NULL GROUP BY ALL)) WHERE rank <= 10
"""


def top_routes_by_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the route-carrier groups ranked in the top ten by operational health."""
    fl = flights(spark, tables_dir)
    groups = aggregate(fl, ["year", "month", "ORIGIN", "DEST", "OP_CARRIER"], gold_measures())
    scored = groups.withColumn("operational_health_score", kpis.score_columns()["operational_health_score"])
    ok = _nn("year", "month", "operational_health_score") & ~F.isnan("operational_health_score")
    w = Window.partitionBy("year", "month").orderBy(F.col("operational_health_score").desc())
    return (scored.where(ok).withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 10)
            .select("year", "month", "ORIGIN", "DEST", "OP_CARRIER", "total_flights",
                    "operational_health_score", "rank"))


TOP_ROUTES_SQL = f"""
SELECT * FROM (
  SELECT year, month, ORIGIN, DEST, OP_CARRIER, total_flights, operational_health_score,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY operational_health_score DESC) AS INTEGER) AS rank
  FROM (SELECT *, {kpi_sql()['operational_health_score']} AS operational_health_score
        FROM (SELECT year, month, ORIGIN, DEST, OP_CARRIER,
                     {GOLD_MEASURES_SQL.format(dep='on_time_dep', arr='on_time_arr')}
              FROM {F_SQL} GROUP BY ALL))
  WHERE year IS NOT NULL AND month IS NOT NULL AND operational_health_score IS NOT NULL
    AND NOT isnan(operational_health_score)) WHERE rank <= 10
"""


def route_direction_asymmetry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay in both directions of each airport pair flown both ways."""
    fl = undated_flights(spark, tables_dir).where(
        _nn("ORIGIN", "DEST") & (F.col("ORIGIN") != F.col("DEST")))
    per_dir = fl.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("n"), mean("num_arr_delay").alias("d"))
    a = F.least("ORIGIN", "DEST")
    fwd = F.col("ORIGIN") == a
    pairs = per_dir.groupBy(a.alias("a"), F.greatest("ORIGIN", "DEST").alias("b")).agg(
        F.sum(F.when(fwd, F.col("n"))).alias("flights_ab"),
        F.sum(F.when(~fwd, F.col("n"))).alias("flights_ba"),
        F.max(F.when(fwd, F.col("d"))).alias("avg_arr_delay_ab"),
        F.max(F.when(~fwd, F.col("d"))).alias("avg_arr_delay_ba"))
    return (pairs.where(F.col("flights_ab").isNotNull() & F.col("flights_ba").isNotNull())
            .withColumn("diff", F.col("avg_arr_delay_ab") - F.col("avg_arr_delay_ba")))


ROUTE_ASYMMETRY_SQL = f"""
WITH d AS (SELECT ORIGIN, DEST, count(*) AS n, avg(x_arr_delay) AS dl FROM {F_SQL}
           WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND ORIGIN <> DEST GROUP BY ALL)
SELECT x.ORIGIN AS a, x.DEST AS b, x.n AS flights_ab, y.n AS flights_ba, x.dl AS avg_arr_delay_ab,
       y.dl AS avg_arr_delay_ba, x.dl - y.dl AS diff
FROM d x JOIN d y ON x.ORIGIN = y.DEST AND x.DEST = y.ORIGIN WHERE x.ORIGIN < x.DEST
"""


def year_over_year_route_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per route, carrier and month against the same month a year before."""
    fl = flights(spark, tables_dir).where(_nn("year", "month"))
    counts = fl.groupBy("ORIGIN", "DEST", "OP_CARRIER", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("ORIGIN", "DEST", "OP_CARRIER", "month").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("flights").over(w), F.lit(0)).cast("bigint")
    out = counts.withColumn("prev_year_flights", prev)
    return out.withColumn("change_pct", F.when(
        F.col("prev_year_flights") != 0,
        (F.col("flights") - F.col("prev_year_flights")) * F.lit(100.0) / F.col("prev_year_flights")))


YOY_ROUTE_SQL = f"""
WITH c AS (SELECT ORIGIN, DEST, OP_CARRIER, year, month, count(*) AS flights FROM {F_SQL}
           WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
SELECT c.ORIGIN, c.DEST, c.OP_CARRIER, c.year, c.month, c.flights, coalesce(p.flights, 0) AS prev_year_flights,
       CASE WHEN coalesce(p.flights, 0) <> 0
            THEN CAST(c.flights - p.flights AS DOUBLE) * 100 / p.flights END AS change_pct
FROM c LEFT JOIN c p ON c.ORIGIN IS NOT DISTINCT FROM p.ORIGIN AND c.DEST IS NOT DISTINCT FROM p.DEST
  AND c.OP_CARRIER IS NOT DISTINCT FROM p.OP_CARRIER AND c.month = p.month AND p.year = c.year - 1
"""


def carrier_route_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers per route and year, and the leading carrier's share of flights."""
    fl = flights(spark, tables_dir).where(_nn("ORIGIN", "DEST", "year", "OP_CARRIER"))
    per = fl.groupBy("ORIGIN", "DEST", "year", "OP_CARRIER").agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("ORIGIN", "DEST", "year").agg(
        F.count(F.lit(1)).alias("carriers"), F.sum("n").alias("flights"),
        F.min_by("OP_CARRIER", F.struct(-F.col("n"), F.col("OP_CARRIER"))).alias("leader"),
        F.max("n").alias("_lead_n"))
    return out.select("ORIGIN", "DEST", "year", "carriers", "flights", "leader",
                      (F.col("_lead_n") * F.lit(100.0) / F.col("flights")).alias("leader_share"))


ROUTE_OVERLAP_SQL = f"""
SELECT ORIGIN, DEST, year, count(*) AS carriers, sum(n) AS flights,
       arg_min(OP_CARRIER, (-n, OP_CARRIER)) AS leader, CAST(max(n) AS DOUBLE) * 100 / sum(n) AS leader_share
FROM (SELECT ORIGIN, DEST, year, OP_CARRIER, count(*) AS n FROM {F_SQL}
      WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND year IS NOT NULL AND OP_CARRIER IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


# ---------------------------------------------------------------- bands and distributions

def _band_report(fl: DataFrame, band: Column, measures: dict[str, Column]) -> DataFrame:
    return aggregate(fl.withColumn("band", band), ["band"], measures)


def precip_band_on_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure punctuality and mean delay by origin precipitation band."""
    p = F.col("num_o_prcp")
    band = (F.when(p.isNull() | F.isnan(p), F.lit("unknown")).when(p == 0, F.lit("none"))
            .when(p <= 0.1, F.lit("light")).when(p <= 0.5, F.lit("moderate")).otherwise(F.lit("heavy")))
    return _band_report(undated_flights(spark, tables_dir), band, {
        "flights": F.count(F.lit(1)), "on_time_dep_pct": pct("on_time_dep"),
        "avg_dep_delay": mean("num_dep_delay")})


PRECIP_BAND_SQL = f"""
SELECT CASE WHEN x_o_prcp IS NULL OR isnan(x_o_prcp) THEN 'unknown' WHEN x_o_prcp = 0 THEN 'none'
            WHEN x_o_prcp <= 0.1 THEN 'light' WHEN x_o_prcp <= 0.5 THEN 'moderate' ELSE 'heavy' END AS band,
       count(*) AS flights, {PCT_DEP} AS on_time_dep_pct, avg(x_dep_delay) AS avg_dep_delay
FROM {F_SQL} GROUP BY ALL
"""


def distance_band_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Air time, arrival delay and punctuality by route-length band."""
    d = F.col("num_distance")
    band = (F.when(d.isNull() | F.isnan(d), F.lit("unknown")).when(d < 500, F.lit("<500"))
            .when(d < 1000, F.lit("500-999")).when(d < 2000, F.lit("1000-1999")).otherwise(F.lit("2000+")))
    return _band_report(undated_flights(spark, tables_dir), band, {
        "flights": F.count(F.lit(1)), "avg_air_time": mean("num_air_time"),
        "avg_arr_delay": mean("num_arr_delay"), "on_time_arr_pct": pct("on_time_arr")})


DISTANCE_BAND_SQL = f"""
SELECT CASE WHEN x_distance IS NULL OR isnan(x_distance) THEN 'unknown' WHEN x_distance < 500 THEN '<500'
            WHEN x_distance < 1000 THEN '500-999' WHEN x_distance < 2000 THEN '1000-1999' ELSE '2000+' END AS band,
       count(*) AS flights, avg(x_air_time) AS avg_air_time, avg(x_arr_delay) AS avg_arr_delay,
       {PCT_ARR} AS on_time_arr_pct
FROM {F_SQL} GROUP BY ALL
"""

# Scheduled departure: one to four ASCII digits, hhmm, at most 2359.
CRS_TIME_PATTERN = r"\A[0-9]{1,4}\z"


def scheduled_hour_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure punctuality and mean delay by scheduled departure hour."""
    t = F.col("CRS_DEP_TIME")
    v = t.try_cast("int")
    hour = F.when(t.rlike(CRS_TIME_PATTERN) & (v <= 2359), (v / 100).cast("int"))
    return _band_report(undated_flights(spark, tables_dir), hour, {
        "flights": F.count(F.lit(1)), "on_time_dep_pct": pct("on_time_dep"),
        "avg_dep_delay": mean("num_dep_delay")}).withColumnRenamed("band", "hour")


SCHEDULED_HOUR_SQL = f"""
SELECT CASE WHEN regexp_full_match(CRS_DEP_TIME, '[0-9]{{1,4}}') AND CAST(CRS_DEP_TIME AS INTEGER) <= 2359
            THEN CAST(CAST(CRS_DEP_TIME AS INTEGER) // 100 AS INTEGER) END AS hour,
       count(*) AS flights, {PCT_DEP} AS on_time_dep_pct, avg(x_dep_delay) AS avg_dep_delay
FROM {F_SQL} GROUP BY ALL
"""


def precip_delay_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of origin precipitation and departure delay per origin."""
    fl = undated_flights(spark, tables_dir)
    x, y = F.col("num_o_prcp"), F.col("num_dep_delay")
    pairs = fl.where(F.col("ORIGIN").isNotNull())
    ok = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    xs, ys = F.when(ok, x), F.when(ok, y)
    # covar_pop / sqrt(var_pop x var_pop) is Pearson's r; unlike corr() it never
    # divides by n - 1, so single-pair groups cannot fail under strict arithmetic.
    per = pairs.groupBy("ORIGIN").agg(
        F.count(xs).alias("n"), F.covar_pop(xs, ys).alias("_c"),
        F.var_pop(xs).alias("_vx"), F.var_pop(ys).alias("_vy"),
        F.min(xs).alias("_x0"), F.max(xs).alias("_x1"), F.min(ys).alias("_y0"), F.max(ys).alias("_y1"))
    flat = (F.col("_x0") == F.col("_x1")) | (F.col("_y0") == F.col("_y1"))
    r = F.try_divide(F.col("_c"), F.sqrt(F.col("_vx") * F.col("_vy")))
    return per.select("ORIGIN", "n", F.when((F.col("n") >= 2) & ~flat, r).alias("corr"))


PRECIP_CORR_SQL = f"""
SELECT ORIGIN, count(xs) AS n,
       CASE WHEN count(xs) >= 2 AND min(xs) < max(xs) AND min(ys) < max(ys) THEN corr(ys, xs) END AS corr
FROM (SELECT ORIGIN,
        CASE WHEN x_o_prcp IS NOT NULL AND x_dep_delay IS NOT NULL AND NOT isnan(x_o_prcp)
              AND NOT isnan(x_dep_delay) THEN x_o_prcp END AS xs,
        CASE WHEN x_o_prcp IS NOT NULL AND x_dep_delay IS NOT NULL AND NOT isnan(x_o_prcp)
              AND NOT isnan(x_dep_delay) THEN x_dep_delay END AS ys
      FROM {F_SQL} WHERE ORIGIN IS NOT NULL) GROUP BY ALL
"""


def taxi_out_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights taxiing out more than three standard deviations above their airport-month mean."""
    fl = flights(spark, tables_dir)
    t = F.col("num_taxi_out")
    ref = fl.where(_nn("ORIGIN", "year", "month") & t.isNotNull() & ~F.isnan(t))
    stats = ref.groupBy("ORIGIN", "year", "month").agg(
        F.avg(t).alias("group_mean"), F.stddev_samp(t).alias("group_sd")).where(
        F.col("group_sd").isNotNull())
    # Statistics have one row per airport and month.  They are checkpointed
    # once (so the size check does not recompute them) and broadcast, so a
    # hub's flights stay where they are instead of converging on one task.
    stats = cut_lineage(stats)
    joined = ref.join(bounded_broadcast(stats), ["ORIGIN", "year", "month"])
    return joined.where(t > F.col("group_mean") + F.lit(3.0) * F.col("group_sd")).select(
        "source_file", "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "year", "month",
        t.alias("taxi_out"), "group_mean", "group_sd")


TAXI_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM {F_SQL} WHERE ORIGIN IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
           AND x_taxi_out IS NOT NULL AND NOT isnan(x_taxi_out)),
s AS (SELECT ORIGIN, year, month, avg(x_taxi_out) AS group_mean, stddev_samp(x_taxi_out) AS group_sd
      FROM r GROUP BY ALL)
SELECT r.source_file, r.FL_DATE, r.OP_CARRIER, r.OP_CARRIER_FL_NUM, r.ORIGIN, r.year, r.month,
       r.x_taxi_out AS taxi_out, s.group_mean, s.group_sd
FROM r JOIN s USING (ORIGIN, year, month)
WHERE s.group_sd IS NOT NULL AND r.x_taxi_out > s.group_mean + 3 * s.group_sd
"""


def health_score_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline gold rows and flights per 25-point band of operational health."""
    gold = build_gold_airline_job(spark, tables_dir)
    s = F.col("operational_health_score")
    bucket = F.when(s.isNotNull() & ~F.isnan(s), F.floor(s / 25) * F.lit(25.0)).cast("double")
    return gold.groupBy(bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_flights").alias("flights"))


def health_distribution_sql(gold_airline_sql: str) -> str:
    return f"""
SELECT CAST(CASE WHEN operational_health_score IS NOT NULL AND NOT isnan(operational_health_score)
            THEN floor(operational_health_score / 25) * 25 END AS DOUBLE) AS bucket_low,
       count(*) AS rows, sum(total_flights) AS flights
FROM ({gold_airline_sql}) GROUP BY ALL
"""
