"""The gold build: raw flight rows to the ``customers`` and ``airline`` tables.

Plan shape (one shuffle): scan the raw columns the build uses -> parse and
flag (narrow, code-generated) -> partial aggregation per map task ->
exchange on the five group keys -> final aggregation -> three broadcast
left joins against size-checked lookups -> five score columns.
Aggregation happens before the joins, so the lookups meet one row per
group rather than one per flight.

Each ``*_job(spark, tables_dir)`` function reads the landing-zone tables
from ``tables_dir`` and returns the query's DataFrame.  Where dates are used,
each distinct date text is parsed in a first job while the query is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions import kpis
from aerolith.functions.flags import ON_TIME_MINUTES
from aerolith.operators.aggregate import aggregate, gold_measures
from aerolith.operators.enrich import attach_name, attach_names, project_lookup
from aerolith.operators.prepare import coerce_measures, measured_flights, numeric_name, parse_dates, prepare_flights
from aerolith.plans.sql_base import GOLD_MEASURES_SQL, PREPARED_FLIGHTS_SQL, kpi_sql
from aerolith.schema import (
    AIRLINE_COLUMNS, CUSTOMERS_COLUMNS, GROUP_KEYS, LOOKUPS, MEASURES,
)
from aerolith.session import bounded_broadcast
from aerolith.sources.tables import read_flight_rows, read_lookups, read_table

GROUP_OUT = ["OP_CARRIER", "DEST", "ORIGIN", "year", "month"]


# ---------------------------------------------------------------- transforms

def monthly_groups(raw: DataFrame, threshold: int = ON_TIME_MINUTES, truncate: bool = True) -> DataFrame:
    """The twelve measures per (year, month, ORIGIN, DEST, OP_CARRIER)."""
    flights = prepare_flights(raw, threshold, truncate)
    return aggregate(flights, GROUP_KEYS, gold_measures())


def build_customers(raw: DataFrame, lookups: dict[str, DataFrame], threshold: int = ON_TIME_MINUTES,
                    truncate: bool = True, normalise_codes: bool = False) -> DataFrame:
    """customers gold: monthly measures plus origin, destination and carrier names."""
    groups = monthly_groups(raw, threshold, truncate)
    return attach_names(groups, lookups, normalise_codes).select(*CUSTOMERS_COLUMNS)


def add_scores(customers: DataFrame) -> DataFrame:
    """airline gold: customers rows plus the five score columns."""
    return customers.withColumns(kpis.score_columns()).select(*AIRLINE_COLUMNS)


def build_airline(raw: DataFrame, lookups: dict[str, DataFrame], threshold: int = ON_TIME_MINUTES,
                  truncate: bool = True) -> DataFrame:
    """airline gold straight from raw rows and lookups."""
    return add_scores(build_customers(raw, lookups, threshold, truncate))


def first_copies(raw_files: DataFrame) -> DataFrame:
    """Object keys of redelivered copies that are not the first copy of their content.

    Copies share an etag; the first is the earliest landed_at, ties going to
    the smallest key.  The result has one row per file, so it is bounded by
    the listing, not by the flights.
    """
    w = Window.partitionBy("etag").orderBy(F.col("landed_at").asc(), F.col("object_key").asc())
    return (raw_files.select("object_key", "etag", "landed_at")
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") > 1)
            .select(F.col("object_key").alias("source_file")))


def drop_later_copies(raw: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Flight rows without the rows of later copies of a redelivered file."""
    return raw.join(bounded_broadcast(first_copies(raw_files)), on="source_file", how="left_anti")


# ---------------------------------------------------------------- jobs

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_rows(spark, tables_dir)


def build_gold_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers gold table from the landing-zone tables."""
    return build_customers(_raw(spark, tables_dir), read_lookups(spark, tables_dir))


def build_gold_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """airline gold table from the landing-zone tables."""
    return add_scores(build_gold_customers_job(spark, tables_dir))


def strict_threshold_gold_airline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """airline gold where on time means a delay of at most 15.0 minutes exactly."""
    return add_scores(build_customers(_raw(spark, tables_dir), read_lookups(spark, tables_dir), truncate=False))


def enrich_with_normalised_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customers gold matching names on trimmed, upper-cased codes."""
    return build_customers(_raw(spark, tables_dir), read_lookups(spark, tables_dir), normalise_codes=True)


def build_gold_airline_dedup_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """airline gold counting each redelivered raw file once."""
    raw = drop_later_copies(_raw(spark, tables_dir), read_table(spark, tables_dir, "raw_files"))
    return add_scores(build_customers(raw, read_lookups(spark, tables_dir)))


def _groups_with(spark: SparkSession, tables_dir: str, names: list[str]) -> DataFrame:
    measures = gold_measures()
    flights = prepare_flights(_raw(spark, tables_dir))
    return aggregate(flights, GROUP_KEYS, {n: measures[n] for n in names}).select(*GROUP_OUT, *names)


def agg_flight_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights per (year, month, ORIGIN, DEST, OP_CARRIER); NULL dates and codes form their own groups."""
    return _groups_with(spark, tables_dir, ["total_flights"])


def agg_mean_delays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signed departure and arrival delay per monthly route-carrier group."""
    return _groups_with(spark, tables_dir, ["avg_dep_delay", "avg_arr_delay"])


def agg_mean_phase_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean taxi-out, taxi-in and air time per monthly route-carrier group."""
    return _groups_with(spark, tables_dir, ["avg_taxi_out", "avg_taxi_in", "avg_air_time"])


def agg_on_time_pct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all the group's flights that departed and that arrived on time, 0 to 100."""
    return _groups_with(spark, tables_dir, ["on_time_dep_pct", "on_time_arr_pct"])


def agg_mean_weather_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-weighted mean precipitation and wind at both ends per monthly group."""
    return _groups_with(spark, tables_dir, ["avg_o_prcp", "avg_o_wspd", "avg_d_prcp", "avg_d_wspd"])


def _join_one(spark: SparkSession, tables_dir: str, which: str) -> DataFrame:
    counts = agg_flight_counts_job(spark, tables_dir)
    lookup = read_lookups(spark, tables_dir)[which]
    _, name_out, _ = LOOKUPS[which]
    return attach_name(counts, lookup, which).select(*GROUP_OUT, "total_flights", name_out)


def join_origin_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight counts per group with the origin airport name attached (exact codes, fan-out kept)."""
    return _join_one(spark, tables_dir, "origin")


def join_dest_airport_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight counts per group with the destination airport name from its own lookup."""
    return _join_one(spark, tables_dir, "dest")


def join_carrier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight counts per group with the carrier's full name attached."""
    return _join_one(spark, tables_dir, "carrier")


def _kpi(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    groups = monthly_groups(_raw(spark, tables_dir))
    return groups.withColumns(kpis.score_columns()).select(*GROUP_OUT, name)


def kpi_journey_friction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey friction per group: the four mean delay and taxi minutes, missing means as 0."""
    return _kpi(spark, tables_dir, "journey_friction_index")


def kpi_airport_bottleneck_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport bottleneck per group: mean taxi minutes over mean air time (NULL for zero air time)."""
    return _kpi(spark, tables_dir, "airport_bottleneck_score")


def kpi_airline_reliability_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline reliability per group: arrival and departure punctuality weighted 60 to 40."""
    return _kpi(spark, tables_dir, "airline_reliability_score")


def kpi_weather_disruption_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather disruption per group: mean precipitation plus wind at both ends."""
    return _kpi(spark, tables_dir, "weather_disruption_index")


def kpi_operational_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operational health per group from the four other scores; unbounded, NULL with the bottleneck."""
    return _kpi(spark, tables_dir, "operational_health_score")


def parse_flight_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's date text and its parsed UTC timestamp."""
    return parse_dates(_raw(spark, tables_dir)).select("source_file", "FL_DATE", F.col("fl_ts").alias("fl_date"))


def derive_year_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw row's date text with the UTC calendar year and month of its parsed date."""
    return parse_dates(_raw(spark, tables_dir)).select("FL_DATE", "year", "month")


def coerce_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine raw measures of each row read as numbers (junk becomes NULL, NaN stays NaN)."""
    typed = coerce_measures(_raw(spark, tables_dir), MEASURES)
    return typed.select("source_file", *[F.col(numeric_name(c)).alias(c) for c in MEASURES])


def flag_on_time_departure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's departure delay text and its on-time flag (whole minutes at most 15)."""
    return measured_flights(_raw(spark, tables_dir)).select("DEP_DELAY", "on_time_dep")


def flag_on_time_arrival_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's arrival delay text and its on-time flag (whole minutes at most 15)."""
    return measured_flights(_raw(spark, tables_dir)).select("ARR_DELAY", "on_time_arr")


def project_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lookup rows as (lookup, key_column, code, name_column, name), unchanged."""
    parts = []
    for which, frame in read_lookups(spark, tables_dir).items():
        key, name_out, _ = LOOKUPS[which]
        parts.append(project_lookup(frame, which).select(
            F.lit(which).alias("lookup"), F.lit(key).alias("key_column"), F.col(key).alias("code"),
            F.lit(name_out).alias("name_column"), F.col(name_out).alias("name")))
    return reduce(DataFrame.unionAll, parts)


# ---------------------------------------------------------------- reference SQL

_G = ", ".join(GROUP_OUT)
_K = kpi_sql("g")

MONTHLY_GROUPS_SQL = f"""
SELECT OP_CARRIER, DEST, ORIGIN, year, month,
{GOLD_MEASURES_SQL.format(dep='on_time_dep', arr='on_time_arr')}
FROM ({PREPARED_FLIGHTS_SQL}) f GROUP BY ALL
"""

STRICT_MONTHLY_GROUPS_SQL = f"""
SELECT OP_CARRIER, DEST, ORIGIN, year, month,
{GOLD_MEASURES_SQL.format(dep='strict_dep', arr='strict_arr')}
FROM ({PREPARED_FLIGHTS_SQL}) f GROUP BY ALL
"""

_NAMES = """
LEFT JOIN origin_airports o ON g.ORIGIN = o.code
LEFT JOIN dest_airports d ON g.DEST = d.code
LEFT JOIN carrier_names c ON g.OP_CARRIER = c.code
"""
_CUSTOMER_COLS = ("g.OP_CARRIER, g.DEST, g.ORIGIN, g.year, g.month, g.total_flights, g.avg_dep_delay, "
                  "g.avg_arr_delay, g.avg_taxi_out, g.avg_taxi_in, g.avg_air_time, g.on_time_dep_pct, "
                  "g.on_time_arr_pct, g.avg_o_prcp, g.avg_o_wspd, g.avg_d_prcp, g.avg_d_wspd, "
                  "o.airport_name AS origin_airport_name, d.airport_name AS dest_airport_name, "
                  "c.airline_name AS carrier_full_name")
_SCORE_COLS = ", ".join(f"{v} AS {k}" for k, v in _K.items())

GOLD_CUSTOMERS_SQL = f"SELECT {_CUSTOMER_COLS} FROM ({MONTHLY_GROUPS_SQL}) g {_NAMES}"
GOLD_AIRLINE_SQL = f"SELECT {_CUSTOMER_COLS}, {_SCORE_COLS} FROM ({MONTHLY_GROUPS_SQL}) g {_NAMES}"
STRICT_GOLD_AIRLINE_SQL = f"SELECT {_CUSTOMER_COLS}, {_SCORE_COLS} FROM ({STRICT_MONTHLY_GROUPS_SQL}) g {_NAMES}"

_NORM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
NORMALISED_CUSTOMERS_SQL = f"""
SELECT {_CUSTOMER_COLS} FROM ({MONTHLY_GROUPS_SQL}) g
LEFT JOIN (SELECT DISTINCT {_NORM.format(c='code')} AS k, airport_name FROM origin_airports
           WHERE code IS NOT NULL) o ON {_NORM.format(c='g.ORIGIN')} = o.k
LEFT JOIN (SELECT DISTINCT {_NORM.format(c='code')} AS k, airport_name FROM dest_airports
           WHERE code IS NOT NULL) d ON {_NORM.format(c='g.DEST')} = d.k
LEFT JOIN (SELECT DISTINCT {_NORM.format(c='code')} AS k, airline_name FROM carrier_names
           WHERE code IS NOT NULL) c ON {_NORM.format(c='g.OP_CARRIER')} = c.k
"""

DEDUP_FILES_AIRLINE_SQL = GOLD_AIRLINE_SQL.replace(
    "FROM flight_rows",
    """FROM flight_rows WHERE source_file NOT IN (
         SELECT object_key FROM (
           SELECT object_key, row_number() OVER (PARTITION BY etag ORDER BY landed_at, object_key) AS n
           FROM raw_files) WHERE n > 1)""",
)

FLIGHT_COUNTS_SQL = f"SELECT {_G}, total_flights FROM ({MONTHLY_GROUPS_SQL})"
MEAN_DELAYS_SQL = f"SELECT {_G}, avg_dep_delay, avg_arr_delay FROM ({MONTHLY_GROUPS_SQL})"
MEAN_PHASE_TIMES_SQL = f"SELECT {_G}, avg_taxi_out, avg_taxi_in, avg_air_time FROM ({MONTHLY_GROUPS_SQL})"
ON_TIME_PCT_SQL = f"SELECT {_G}, on_time_dep_pct, on_time_arr_pct FROM ({MONTHLY_GROUPS_SQL})"
MEAN_WEATHER_SQL = (f"SELECT {_G}, avg_o_prcp, avg_o_wspd, avg_d_prcp, avg_d_wspd "
                    f"FROM ({MONTHLY_GROUPS_SQL})")

ORIGIN_NAME_JOIN_SQL = (f"SELECT g.OP_CARRIER, g.DEST, g.ORIGIN, g.year, g.month, g.total_flights, "
                        f"o.airport_name AS origin_airport_name FROM ({MONTHLY_GROUPS_SQL}) g "
                        f"LEFT JOIN origin_airports o ON g.ORIGIN = o.code")
DEST_NAME_JOIN_SQL = (f"SELECT g.OP_CARRIER, g.DEST, g.ORIGIN, g.year, g.month, g.total_flights, "
                      f"d.airport_name AS dest_airport_name FROM ({MONTHLY_GROUPS_SQL}) g "
                      f"LEFT JOIN dest_airports d ON g.DEST = d.code")
CARRIER_NAME_JOIN_SQL = (f"SELECT g.OP_CARRIER, g.DEST, g.ORIGIN, g.year, g.month, g.total_flights, "
                         f"c.airline_name AS carrier_full_name FROM ({MONTHLY_GROUPS_SQL}) g "
                         f"LEFT JOIN carrier_names c ON g.OP_CARRIER = c.code")

KPI_SQL = {name: f"SELECT g.OP_CARRIER, g.DEST, g.ORIGIN, g.year, g.month, {expr} AS {name} "
                 f"FROM ({MONTHLY_GROUPS_SQL}) g" for name, expr in _K.items()}

PARSED_DATES_SQL = f"SELECT source_file, FL_DATE, fl_ts AS fl_date FROM ({PREPARED_FLIGHTS_SQL})"
YEAR_MONTH_SQL = f"SELECT FL_DATE, year, month FROM ({PREPARED_FLIGHTS_SQL})"
COERCED_MEASURES_SQL = (
    "SELECT source_file, " + ", ".join(f"x_{m.lower()} AS {m}" for m in MEASURES)
    + f" FROM ({PREPARED_FLIGHTS_SQL})"
)
DEPARTURE_FLAG_SQL = f"SELECT DEP_DELAY, on_time_dep FROM ({PREPARED_FLIGHTS_SQL})"
ARRIVAL_FLAG_SQL = f"SELECT ARR_DELAY, on_time_arr FROM ({PREPARED_FLIGHTS_SQL})"
PROJECTED_LOOKUPS_SQL = """
SELECT 'origin' AS lookup, 'ORIGIN' AS key_column, code, 'origin_airport_name' AS name_column,
       airport_name AS name FROM origin_airports
UNION ALL
SELECT 'dest', 'DEST', code, 'dest_airport_name', airport_name FROM dest_airports
UNION ALL
SELECT 'carrier', 'OP_CARRIER', code, 'carrier_full_name', airline_name FROM carrier_names
"""
