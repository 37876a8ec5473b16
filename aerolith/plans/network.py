"""Airport-network queries: components, hub ranking and reachability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.operators.graph import (
    airports, connected_components, cut_nodes, hops_from, route_edges, route_pairs, weighted_rank,
)
from aerolith.plans.clean_flights import clean_flight_rows
from aerolith.session import cut_lineage
from aerolith.sources.tables import read_flight_rows


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route pairs with their flight counts, materialised once for the iterations."""
    return cut_lineage(route_pairs(read_flight_rows(spark, tables_dir)))


def airport_network_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's connected part of the undirected route network and its size."""
    pairs = _pairs(spark, tables_dir)
    comp = connected_components(airports(pairs), route_edges(pairs))
    sized = comp.withColumn("component_size", F.count(F.lit(1)).over(Window.partitionBy("component")))
    return sized.select(F.col("id").alias("airport"), "component", sized["component_size"].cast("bigint"))


def airport_hub_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight-weighted random-walk importance of each airport."""
    pairs = _pairs(spark, tables_dir)
    return weighted_rank(airports(pairs), route_edges(pairs)).select(F.col("id").alias("airport"), "rank")


def busiest_origin(pairs: DataFrame) -> str:
    """The non-NULL origin with most rows, ties to the smallest code (one value)."""
    counts = pairs.where(F.col("ORIGIN").isNotNull()).groupBy("ORIGIN").agg(F.sum("n").alias("n"))
    return counts.select(F.min(F.struct(-F.col("n"), F.col("ORIGIN"))).getField("ORIGIN")).first()[0]


def hops_from_hub_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest route legs from the busiest origin to every reachable airport."""
    pairs = _pairs(spark, tables_dir)
    hub = busiest_origin(pairs)
    edges = route_edges(pairs)
    return hops_from(hub, edges).select(F.col("id").alias("airport"), F.col("hops").cast("int"))


def critical_airports(flights: DataFrame) -> DataFrame:
    """Per year, the airports whose closure splits their network: the parts left, and the airports outside the largest."""
    def stop(code: str) -> Column:
        return F.struct(F.year("flight_date").alias("year"), F.col(code).alias("airport"))

    routes = flights.dropna(subset=["flight_date", "origin", "dest"]).select(stop("origin").alias("src"), stop("dest").alias("dst")).distinct()
    return cut_nodes(routes).select("id.year", "id.airport", "parts", "cut_off")


def critical_airports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports whose closure would cut others off, per year."""
    return critical_airports(clean_flight_rows(spark, tables_dir))


# Reference SQL: components by recursive reachability over undirected edges.
COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT ORIGIN AS a, DEST AS b FROM flight_rows WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND ORIGIN <> DEST
  UNION SELECT DISTINCT DEST, ORIGIN FROM flight_rows WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL AND ORIGIN <> DEST),
n AS (SELECT ORIGIN AS id FROM flight_rows WHERE ORIGIN IS NOT NULL UNION SELECT DEST FROM flight_rows WHERE DEST IS NOT NULL),
r(id, reach) AS (SELECT id, id FROM n UNION SELECT r.id, e.b FROM r JOIN e ON r.reach = e.a),
c AS (SELECT id, min(reach) AS component FROM r GROUP BY id)
SELECT id AS airport, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""

HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ORIGIN AS a, DEST AS b FROM flight_rows WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL),
hub AS (SELECT ORIGIN FROM flight_rows WHERE ORIGIN IS NOT NULL GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1),
r(id, hops) AS (SELECT ORIGIN, 0 FROM hub UNION SELECT e.b, r.hops + 1 FROM r JOIN e ON r.id = e.a WHERE r.hops < 64)
SELECT id AS airport, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY id
"""
