"""Reference SQL fragments (DuckDB dialect) shared by the query modules.

The query modules state, next to each Spark query, plain SQL that computes
the same result over the landing-zone tables registered as views under
their own names.  The tests run that SQL with DuckDB and compare.  These
fragments type the raw text the same way ``prepare_flights`` does.
"""

# Flight date text: yyyy-m-d, optional [ T]hh:mm:ss and optional Z/+hh:mm.
DATE_REGEX = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2}):(\d{2})(Z|[+-]\d{2}:\d{2})?)?$"
# A decimal or scientific number, or NaN, with optional surrounding white space.
NUMBER_REGEX = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN)\s*$"


def num(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{NUMBER_REGEX}', 1), '') AS DOUBLE)"


def flag(col: str, strict: bool = False) -> str:
    limit = f"{col} <= 15.0" if strict else f"{col} < 16.0"
    return f"CASE WHEN {col} IS NOT NULL AND NOT isnan({col}) AND {limit} THEN 1 ELSE 0 END"


# Raw rows plus fl_ts (UTC timestamp), year, month, x_<measure> numbers and flags.
# (DuckDB names are case-insensitive, hence the prefixes.)
PREPARED_FLIGHTS_SQL = f"""
WITH _p AS (
  SELECT *, regexp_extract(FL_DATE, '{DATE_REGEX}', ['y','mo','d','hh','mi','ss','z']) AS _dp
  FROM flight_rows
), _d AS (
  SELECT *,
    TRY_CAST(_dp.y || '-' || lpad(_dp.mo, 2, '0') || '-' || lpad(_dp.d, 2, '0') || ' ' ||
             CASE WHEN _dp.hh = '' THEN '00:00:00' ELSE _dp.hh || ':' || _dp.mi || ':' || _dp.ss END
             AS TIMESTAMP)
    - to_minutes(CASE WHEN length(_dp.z) = 6
                      THEN (CASE WHEN _dp.z[1] = '-' THEN -1 ELSE 1 END)
                           * (TRY_CAST(_dp.z[2:3] AS INTEGER) * 60 + TRY_CAST(_dp.z[5:6] AS INTEGER))
                      ELSE 0 END) AS fl_ts
  FROM _p
), _n AS (
  SELECT *, CAST(year(fl_ts) AS INTEGER) AS year, CAST(month(fl_ts) AS INTEGER) AS month,
    {num('DEP_DELAY')} AS x_dep_delay, {num('ARR_DELAY')} AS x_arr_delay,
    {num('TAXI_OUT')} AS x_taxi_out, {num('TAXI_IN')} AS x_taxi_in, {num('AIR_TIME')} AS x_air_time,
    {num('O_PRCP')} AS x_o_prcp, {num('O_WSPD')} AS x_o_wspd, {num('D_PRCP')} AS x_d_prcp,
    {num('D_WSPD')} AS x_d_wspd, {num('DISTANCE')} AS x_distance
  FROM _d
)
SELECT *, {flag('x_dep_delay')} AS on_time_dep, {flag('x_arr_delay')} AS on_time_arr,
  {flag('x_dep_delay', True)} AS strict_dep, {flag('x_arr_delay', True)} AS strict_arr
FROM _n
"""


def pct_sql(flag_col: str) -> str:
    return f"CAST(100 AS DOUBLE) * sum({flag_col}) / count(*)"


GOLD_MEASURES_SQL = """
  count(*) AS total_flights,
  avg(x_dep_delay) AS avg_dep_delay, avg(x_arr_delay) AS avg_arr_delay,
  avg(x_taxi_out) AS avg_taxi_out, avg(x_taxi_in) AS avg_taxi_in, avg(x_air_time) AS avg_air_time,
  CAST(100 AS DOUBLE) * sum({dep}) / count(*) AS on_time_dep_pct,
  CAST(100 AS DOUBLE) * sum({arr}) / count(*) AS on_time_arr_pct,
  avg(x_o_prcp) AS avg_o_prcp, avg(x_o_wspd) AS avg_o_wspd,
  avg(x_d_prcp) AS avg_d_prcp, avg(x_d_wspd) AS avg_d_wspd
"""


def kpi_sql(t: str = "") -> dict[str, str]:
    """The five score expressions over a relation alias ``t``."""
    p = f"{t}." if t else ""
    friction = (f"(coalesce({p}avg_dep_delay, 0) + coalesce({p}avg_arr_delay, 0) + "
                f"coalesce({p}avg_taxi_out, 0) + coalesce({p}avg_taxi_in, 0))")
    bottleneck = (f"((coalesce({p}avg_taxi_out, 0) + coalesce({p}avg_taxi_in, 0)) / "
                  f"nullif(coalesce({p}avg_air_time, 1), 0))")
    reliability = f"({p}on_time_arr_pct * CAST(0.6 AS DOUBLE) + {p}on_time_dep_pct * CAST(0.4 AS DOUBLE))"
    weather = (f"(coalesce({p}avg_o_prcp, 0) + coalesce({p}avg_o_wspd, 0) + "
               f"coalesce({p}avg_d_prcp, 0) + coalesce({p}avg_d_wspd, 0))")
    health = f"(100.0::DOUBLE - {friction} - {bottleneck} * 10.0 - {weather} * 2.0 + {reliability})"
    return {
        "journey_friction_index": friction,
        "airport_bottleneck_score": bottleneck,
        "airline_reliability_score": reliability,
        "weather_disruption_index": weather,
        "operational_health_score": health,
    }
