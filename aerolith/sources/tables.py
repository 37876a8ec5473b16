"""Reading the landing-zone tables kept as Parquet.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reads are lazy, so the
columns and filters a query uses are pruned and pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.schema import LOOKUPS, LOOKUP_TABLES


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, lazily, from ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight rows: one row per CSV data line, every field text."""
    return read_table(spark, tables_dir, "flight_rows")


def read_lookup_table(spark: SparkSession, tables_dir: str, lookup: str) -> DataFrame:
    """One lookup table as (code, name), exactly as stored."""
    table, code, name = LOOKUP_TABLES[lookup]
    return read_table(spark, tables_dir, table).select(
        F.col(code).alias("code"), F.col(name).alias("name")
    )


def read_lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All three lookups as (code, name) frames keyed 'origin', 'dest', 'carrier'."""
    return {k: read_lookup_table(spark, tables_dir, k) for k in LOOKUPS}
