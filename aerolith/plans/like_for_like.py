"""Carriers' arrival delays net of the routes and months they fly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.graph import connected_components
from aerolith.plans.clean_flights import clean_flight_rows
from aerolith.session import materialize

CELL = ["origin", "dest", "year", "month"]
EFFECT_SCHEMA = "op_carrier string, linked_set string, flights long, mean_delay double, effect double"


def shared_cells(totals: DataFrame) -> DataFrame:
    """(op_carrier, other, weight, difference) for carriers that fly the same route in the same month.

    With n flights of each carrier in a cell of N flights, the weight adds up
    n x n' / N over the shared cells, and the difference that times the gap
    between their mean delays.  A cell lists its carriers, not its flights.
    """
    cells = totals.groupBy(*CELL).agg(F.sum("n").alias("all"), F.collect_list(F.struct("op_carrier", "n", "mean")).alias("flown"))
    pairs = (cells.where(F.size("flown") > 1).select("all", "flown", F.explode("flown").alias("a"))
             .select("all", "a", F.explode("flown").alias("b")).where("a.op_carrier <> b.op_carrier"))
    weight = F.col("a.n") * F.col("b.n") / F.col("all")
    return pairs.groupBy(F.col("a.op_carrier").alias("op_carrier"), F.col("b.op_carrier").alias("other")).agg(
        F.sum(weight).alias("weight"), F.sum(weight * (F.col("a.mean") - F.col("b.mean"))).alias("difference"))


def linked_effects(carriers: pd.DataFrame) -> pd.DataFrame:
    """Least-squares effects of one linked set of carriers, with mean 0 over its flights."""
    carriers = carriers.sort_values("op_carrier", ignore_index=True)
    place = {code: i for i, code in enumerate(carriers["op_carrier"])}
    system, right = np.zeros((len(place), len(place))), np.zeros(len(place))
    for i, shared in enumerate(carriers["shared"]):
        for pair in shared:
            system[i, place[pair["other"]]] -= pair["weight"]
            system[i, i] += pair["weight"]
            right[i] += pair["difference"]
    effect = np.zeros(len(place))
    effect[1:] = np.linalg.solve(system[1:, 1:], right[1:])
    carriers["effect"] = effect - np.average(effect, weights=carriers["flights"])
    return carriers[["op_carrier", "linked_set", "flights", "mean_delay", "effect"]]


def carrier_effects(flights: DataFrame) -> DataFrame:
    """Each carrier's mean delay, and its effect once the delays of its routes and months are taken out.

    A flight's delay is modelled as the value of its route and month plus the
    effect of its carrier.  Solving for the cell values first leaves one equation
    per carrier, so a task holds carriers only, however many flights there are.
    """
    known = flights.dropna(subset=["flight_date", "op_carrier", "origin", "dest", "arr_delay"])
    totals = materialize(known.groupBy("op_carrier", "origin", "dest", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
                         .agg(F.count(F.lit(1)).alias("n"), F.avg("arr_delay").alias("mean")), "cells")
    pairs = materialize(shared_cells(totals), "carrier-pairs")
    carriers = totals.groupBy("op_carrier").agg(F.sum("n").alias("flights"), (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("mean_delay"))
    sets = connected_components(carriers.select(F.col("op_carrier").alias("id")),
                                pairs.select(F.col("op_carrier").alias("src"), F.col("other").alias("dst")))
    shared = pairs.groupBy("op_carrier").agg(F.collect_list(F.struct("other", "weight", "difference")).alias("shared"))
    return (carriers.join(sets.select(F.col("id").alias("op_carrier"), F.col("component").alias("linked_set")), "op_carrier")
            .join(shared, "op_carrier", "left").withColumn("shared", F.coalesce("shared", F.array().cast(shared.schema["shared"].dataType)))
            .groupBy("linked_set").applyInPandas(linked_effects, EFFECT_SCHEMA))


def carrier_delay_like_for_like_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers' arrival delays net of their routes and months."""
    return carrier_effects(clean_flight_rows(spark, tables_dir))
