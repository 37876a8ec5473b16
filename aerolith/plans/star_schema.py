"""Additive flight facts with clean airport and carrier dimensions.

Facts hold counts and sums only, so a dashboard gets right totals and
averages for any slice.  Each dimension holds a code once, so a join with it
never adds, drops or doubles a flight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.functions.numbers import WHITE_SPACE
from aerolith.operators.aggregate import aggregate
from aerolith.plans.clean_flights import CLEAN_FLIGHTS_SQL, clean_flight_rows
from aerolith.schema import GOLD_DATABASE
from aerolith.session import bounded_broadcast_all, work_dir
from aerolith.sources.catalog import register_tables
from aerolith.sources.files import overwrite_parquet
from aerolith.sources.tables import read_lookups

FACT_KEYS = ["year", "month", "op_carrier", "origin", "dest"]
STAR_TABLES = ["dim_airport", "dim_carrier", "fact_flights"]


def flight_facts(flights: DataFrame) -> DataFrame:
    """Counts and sums per month, carrier and route; NULL is a value of its own."""
    dated = flights.withColumns({"year": F.year("flight_date"), "month": F.month("flight_date")})
    delays = {"dep": F.col("dep_delay"), "arr": F.col("arr_delay")}
    measures = {"flights": F.count(F.lit(1))}
    measures |= {f"{k}_measured": F.count(d) for k, d in delays.items()}
    measures |= {f"{k}_delay_sum": F.coalesce(F.sum(d), F.lit(0.0)) for k, d in delays.items()}
    measures |= {f"{k}_on_time": F.count_if(d < 16) for k, d in delays.items()}
    return aggregate(dated, FACT_KEYS, measures)


def _trimmed(text: Column) -> Column:
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def dimension(codes: list[DataFrame], lookups: list[DataFrame]) -> DataFrame:
    """(code, name): every code of the one-column ``codes`` and of the lookups, once.

    The name is the smallest by text of the first lookup that names the code,
    or the code itself.
    """
    unnamed = [F.lit(None).cast("string").alias(f"n{i}") for i in range(len(lookups))]
    parts = [c.toDF("code").distinct().select("code", *unnamed) for c in codes]
    for i, lookup in enumerate(lookups):
        name = F.when(_trimmed(F.col("name")).isNotNull(), F.col("name"))
        parts.append(lookup.select(F.upper(_trimmed(F.col("code"))).alias("code"),
                                   *[name.alias(f"n{i}") if i == j else u for j, u in enumerate(unnamed)]))
    names = [F.min(f"n{i}") for i in range(len(lookups))]
    return (reduce(DataFrame.unionAll, parts).where(F.col("code").isNotNull())
            .groupBy("code").agg(F.coalesce(*names, F.col("code")).alias("name")))


def publish_star(flights: DataFrame, lookups: dict[str, DataFrame], root: str,
                 database: str = GOLD_DATABASE, db_location: str | None = None) -> dict[str, DataFrame]:
    """Write both dimensions and the facts under ``root`` over earlier ones, and register the three tables."""
    spark = flights.sparkSession
    paths = {name: f"{root.rstrip('/')}/{name}" for name in STAR_TABLES}
    overwrite_parquet(flight_facts(flights), paths["fact_flights"])
    facts = spark.read.parquet(paths["fact_flights"])
    overwrite_parquet(dimension([facts.select("origin"), facts.select("dest")], [lookups["origin"], lookups["dest"]]),
                      paths["dim_airport"])
    overwrite_parquet(dimension([facts.select("op_carrier")], [lookups["carrier"]]), paths["dim_carrier"])
    register_tables(spark, database, paths, db_location)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def named_facts(star: dict[str, DataFrame]) -> DataFrame:
    """The facts with the names of their carrier and airports; a NULL code has none."""
    dims = bounded_broadcast_all({name: star[name] for name in ("dim_airport", "dim_carrier")})
    named = star["fact_flights"]
    measures = [c for c in named.columns if c not in FACT_KEYS]
    for code, out, dim in [("op_carrier", "carrier_name", "dim_carrier"), ("origin", "origin_name", "dim_airport"),
                           ("dest", "dest_name", "dim_airport")]:
        named = named.join(dims[dim].select(F.col("code").alias(code), F.col("name").alias(out)), code, "left")
    return named.select(*FACT_KEYS, "carrier_name", "origin_name", "dest_name", *measures)


def publish_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish facts and dimensions; return the facts with names."""
    root = work_dir(spark, "star")
    return named_facts(publish_star(clean_flight_rows(spark, tables_dir), read_lookups(spark, tables_dir), root,
                                    GOLD_DATABASE, f"{root}/{GOLD_DATABASE}.db"))


# ---------------------------------------------------------------- reference SQL

_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _names_sql(table: str, name: str) -> str:
    return (f"(SELECT upper(trim(code, {_BLANKS})) AS code, min({name}) FILTER (trim({name}, {_BLANKS}) <> '') AS name "
            f"FROM {table} GROUP BY ALL)")


STAR_FACTS_SQL = f"""
WITH f AS (
  SELECT year(flight_date)::INTEGER AS year, month(flight_date)::INTEGER AS month, op_carrier, origin, dest, count(*) AS flights,
    count(dep_delay) AS dep_measured, count(arr_delay) AS arr_measured,
    coalesce(sum(dep_delay), 0) AS dep_delay_sum, coalesce(sum(arr_delay), 0) AS arr_delay_sum,
    count(*) FILTER (dep_delay < 16) AS dep_on_time, count(*) FILTER (arr_delay < 16) AS arr_on_time
  FROM ({CLEAN_FLIGHTS_SQL}) GROUP BY ALL)
SELECT f.year, f.month, f.op_carrier, f.origin, f.dest, coalesce(c.name, f.op_carrier) AS carrier_name,
  coalesce(oo.name, od.name, f.origin) AS origin_name, coalesce(xo.name, xd.name, f.dest) AS dest_name,
  flights, dep_measured, arr_measured, dep_delay_sum, arr_delay_sum, dep_on_time, arr_on_time
FROM f LEFT JOIN {_names_sql("carrier_names", "airline_name")} c ON f.op_carrier = c.code
LEFT JOIN {_names_sql("origin_airports", "airport_name")} oo ON f.origin = oo.code
LEFT JOIN {_names_sql("dest_airports", "airport_name")} od ON f.origin = od.code
LEFT JOIN {_names_sql("origin_airports", "airport_name")} xo ON f.dest = xo.code
LEFT JOIN {_names_sql("dest_airports", "airport_name")} xd ON f.dest = xd.code
"""
