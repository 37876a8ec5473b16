"""Every past version of each gold figure, as files landed.

A published number can be reproduced for any time, and its later change explained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.operators.aggregate import additive_totals, measures_of_totals
from aerolith.operators.prepare import prepare_flights
from aerolith.plans.sql_base import GOLD_MEASURES_SQL, PREPARED_FLIGHTS_SQL
from aerolith.schema import GROUP_KEYS
from aerolith.session import bounded_broadcast
from aerolith.sources.tables import read_flight_rows, read_table

GROUP_FIRST = ["OP_CARRIER", "DEST", "ORIGIN", "year", "month"]


def revision_history(raw: DataFrame, raw_files: DataFrame) -> DataFrame:
    """One row per gold group and landing time that changed it, valid until the group's next one.

    Rows of unlisted files are left out.  Flights are summed per group and
    landing time in one pass; versions are running totals over these few rows.
    """
    landed = raw_files.groupBy(F.col("object_key").alias("source_file")).agg(F.min("landed_at").alias("valid_from"))
    known = prepare_flights(raw).join(bounded_broadcast(landed), "source_file")
    arrivals = additive_totals(known, [*GROUP_KEYS, "valid_from"])
    in_order = Window.partitionBy(*GROUP_KEYS).orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [c for c in arrivals.columns if c not in (*GROUP_KEYS, "valid_from")]
    versions = arrivals.select(
        *GROUP_FIRST, "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        F.col("total_flights").alias("added_flights"), *[F.sum(c).over(so_far).alias(c) for c in totals])
    return measures_of_totals(versions, [*GROUP_FIRST, "valid_from", "valid_to", "added_flights"])


def gold_revision_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the gold groups by landing time."""
    return revision_history(read_flight_rows(spark, tables_dir), read_table(spark, tables_dir, "raw_files"))


# Reference SQL: each version is computed afresh from all rows known by then.
REVISION_HISTORY_SQL = f"""
WITH k AS (SELECT p.*, landed_at FROM ({PREPARED_FLIGHTS_SQL}) p JOIN raw_files ON source_file = object_key),
g AS (SELECT OP_CARRIER, DEST, ORIGIN, year, month, landed_at AS valid_from, count(*) AS added_flights FROM k GROUP BY ALL),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY OP_CARRIER, DEST, ORIGIN, year, month ORDER BY valid_from) AS valid_to FROM g)
SELECT v.OP_CARRIER, v.DEST, v.ORIGIN, v.year, v.month, valid_from, valid_to, added_flights,
  {GOLD_MEASURES_SQL.format(dep="on_time_dep", arr="on_time_arr")}
FROM v JOIN k ON v.OP_CARRIER IS NOT DISTINCT FROM k.OP_CARRIER AND v.DEST IS NOT DISTINCT FROM k.DEST
  AND v.ORIGIN IS NOT DISTINCT FROM k.ORIGIN AND v.year IS NOT DISTINCT FROM k.year
  AND v.month IS NOT DISTINCT FROM k.month AND landed_at <= valid_from
GROUP BY ALL
"""
