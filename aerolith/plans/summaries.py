"""Stored monthly summaries of arrival delays that answer percentiles for any carriers and period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.plans.clean_flights import clean_flight_rows
from aerolith.session import work_dir
from aerolith.sources.files import overwrite_parquet

# Size parameter of the sketches: rank errors stay well under one percent, also after merging.
SKETCH_SIZE = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_delay_summaries(flights: DataFrame, path: str) -> DataFrame:
    """Write (op_carrier, month, n, sketch) over an earlier table; a sketch's size doesn't grow with the flights."""
    known = flights.where("flight_date IS NOT NULL AND op_carrier IS NOT NULL AND arr_delay IS NOT NULL")
    overwrite_parquet(known.groupBy("op_carrier", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("arr_delay", F.lit(SKETCH_SIZE)).alias("sketch")), path)
    return flights.sparkSession.read.parquet(path)


def trailing_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Delay quantiles of the ``months`` calendar months up to each month flown.

    Rows are per carrier, and with op_carrier NULL for all carriers together.
    Everything comes from the summaries.
    """
    everyone = summaries.groupBy("month").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    each = summaries.unionByName(everyone.withColumn("op_carrier", F.lit(None).cast("string")))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spread = each.withColumn("later", later).withColumn("last_month", F.add_months("month", F.col("later")))
    periods = spread.groupBy("op_carrier", "last_month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"), F.min("later").alias("latest"))
    return periods.where("latest = 0").select(
        "op_carrier", "last_month", "n",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])


def delay_quantiles_any_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the monthly summaries and answer twelve-month quantiles from them."""
    path = f"{work_dir(spark, 'summaries')}/arrival_delays"
    return trailing_quantiles(write_delay_summaries(clean_flight_rows(spark, tables_dir), path))
