"""Where carriers lose time, and how far their ranking depends on the score weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions import kpis
from aerolith.functions.dates import flight_day
from aerolith.functions.numbers import finite_number
from aerolith.operators.aggregate import aggregate, gold_measures
from aerolith.plans.reports import flights
from aerolith.plans.sql_base import GOLD_MEASURES_SQL, PREPARED_FLIGHTS_SQL, kpi_sql
from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_flight_rows

PHASES = ["departure", "taxi_out", "airborne", "taxi_in"]
# Phases judged against what is usual: their minutes, and the airport or route whose median counts.
USUAL = {"taxi_out": ("_taxi_out", ["ORIGIN"]), "airborne": ("_air_time", ["ORIGIN", "DEST"]), "taxi_in": ("_taxi_in", ["DEST"])}
# What each measure counts for in a carrier's health.
WEIGHTS = {"friction": 1.0, "bottleneck": float(kpis.BOTTLENECK_WEIGHT), "weather": float(kpis.WEATHER_WEIGHT),
           "arrival": kpis.ARRIVAL_WEIGHT, "departure": kpis.DEPARTURE_WEIGHT}
# The weights that each set doubles.
DOUBLED = {"default": [], "friction": ["friction"], "bottleneck": ["bottleneck"], "weather": ["weather"],
           "reliability": ["arrival", "departure"]}


def phase_medians(typed: DataFrame) -> DataFrame:
    """(phase, then its keys, median): the exact median minutes of each phase of ``USUAL`` per airport or route, stored once.

    The median is the lower middle value; it merges counts per distinct
    minute, so a hub's rows never meet in one place.
    """
    parts = []
    for phase, (value, keys) in USUAL.items():
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value})")
        names = [(F.col(k) if k in keys else F.lit(None).cast("string")).alias(f"_{k}") for k in ("ORIGIN", "DEST")]
        parts.append(typed.groupBy(*keys).agg(median.alias("_median")).select(F.lit(phase).alias("_phase"), *names, "_median"))
    return materialize(reduce(DataFrame.unionAll, parts), "medians")


def over_median(df: DataFrame, medians: DataFrame, phase: str) -> DataFrame:
    """Add ``phase``: its minutes above the median of the row's airport or route, at least 0.

    The medians are sent to the rows where their number allows it.
    """
    value, keys = USUAL[phase]
    own = bounded_broadcast(medians.where(F.col("_phase") == phase).select(*[f"_{k}" for k in keys], "_median"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    late = F.greatest(F.col(value) - F.col("_median"), F.lit(0.0))
    return df.join(own, same, "left").withColumn(phase, F.coalesce(late, F.lit(0.0))).drop(*[f"_{k}" for k in keys], "_median")


def delay_causes(raw: DataFrame) -> DataFrame:
    """Per carrier and month: minutes lost and each phase's share of them.

    Departure counts its delay; the other phases count what exceeds the
    median of the airport or route.
    """
    day = flight_day(F.col("FL_DATE"))
    typed = raw.select("OP_CARRIER", "ORIGIN", "DEST", F.year(day).alias("year"), F.month(day).alias("month"),
                       *[finite_number(F.col(c)).alias(f"_{c.lower()}") for c in ("DEP_DELAY", "TAXI_OUT", "AIR_TIME", "TAXI_IN")])
    medians = phase_medians(typed)
    timed = reduce(lambda df, phase: over_median(df, medians, phase), USUAL, typed)
    timed = timed.withColumn("departure", F.greatest(F.coalesce("_dep_delay", F.lit(0.0)), F.lit(0.0)))
    sums = timed.groupBy("OP_CARRIER", "year", "month").agg(*[F.sum(p).alias(p) for p in PHASES])
    total = reduce(lambda a, b: a + b, [F.col(p) for p in PHASES])
    return sums.select("OP_CARRIER", "year", "month", total.alias("delay_minutes"),
                       *[F.try_divide(F.col(p) * 100.0, total).alias(f"{p}_share") for p in PHASES])


def weighted_ranks(groups: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """Health and rank of each carrier under each weight set, from monthly route groups.

    All sets are summed in one pass over the groups; only one row per carrier
    and set is ranked.  Groups without a finite score don't count.
    """
    parts = kpis.score_columns()
    measures = {"friction": -parts["journey_friction_index"], "bottleneck": -parts["airport_bottleneck_score"],
                "weather": -parts["weather_disruption_index"], "arrival": F.col("on_time_arr_pct"), "departure": F.col("on_time_dep_pct")}
    means = []
    for name, doubled in DOUBLED.items():
        score = reduce(lambda a, b: a + b, [m * (weights[k] * (2 if k in doubled else 1)) for k, m in measures.items()],
                       F.lit(float(kpis.HEALTH_BASE)))
        flown = F.when(F.abs(score) < float("inf"), F.col("total_flights"))
        means.append(F.try_divide(F.sum(score * flown), F.sum(flown)).alias(name))
    health = groups.groupBy("OP_CARRIER").agg(*means).unpivot("OP_CARRIER", list(DOUBLED), "weight_set", "health")
    place = F.rank().over(Window.partitionBy("weight_set").orderBy(F.desc_nulls_last("health")))
    ranked = health.withColumn("rank", F.when(F.col("health").isNotNull(), place))
    usual = F.max(F.when(F.col("weight_set") == "default", F.col("rank"))).over(Window.partitionBy("OP_CARRIER"))
    return ranked.select("weight_set", "OP_CARRIER", "health", "rank", (F.col("rank") - usual).alias("shift"))


def carrier_delay_causes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of delay minutes by phase, per carrier and month."""
    return delay_causes(read_flight_rows(spark, tables_dir))


def health_weight_sensitivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier ranks by operational health under five sets of weights."""
    return weighted_ranks(aggregate(flights(spark, tables_dir), ["OP_CARRIER", "DEST", "ORIGIN", "year", "month"], gold_measures()))


# ---------------------------------------------------------------- reference SQL

def _late(measure: str, keys: str) -> str:
    value = f"CASE WHEN isfinite(x_{measure}) THEN x_{measure} END"
    return f"greatest(coalesce({value} - quantile_disc({value}, 0.5) OVER (PARTITION BY {keys}), 0), 0)"


DELAY_CAUSES_SQL = f"""
SELECT OP_CARRIER, year, month, sum(d + o + a + i) AS delay_minutes,
  {", ".join(f"100 * sum({c}) / nullif(sum(d + o + a + i), 0) AS {p}_share" for c, p in zip("doai", PHASES, strict=True))}
FROM (SELECT OP_CARRIER, year, month, CASE WHEN isfinite(x_dep_delay) AND x_dep_delay > 0 THEN x_dep_delay ELSE 0 END AS d,
        {_late("taxi_out", "ORIGIN")} AS o, {_late("air_time", "ORIGIN, DEST")} AS a, {_late("taxi_in", "DEST")} AS i
      FROM ({PREPARED_FLIGHTS_SQL}))
GROUP BY ALL
"""

_K = kpi_sql()
WEIGHT_SENSITIVITY_SQL = f"""
WITH g AS (
  SELECT OP_CARRIER, DEST, ORIGIN, year, month, {GOLD_MEASURES_SQL.format(dep="on_time_dep", arr="on_time_arr")}
  FROM ({PREPARED_FLIGHTS_SQL}) GROUP BY ALL),
w(weight_set, f, b, w, a, d) AS (
  VALUES ('default', 1, 10, 2, 0.6, 0.4), ('friction', 2, 10, 2, 0.6, 0.4), ('bottleneck', 1, 20, 2, 0.6, 0.4),
         ('weather', 1, 10, 4, 0.6, 0.4), ('reliability', 1, 10, 2, 1.2, 0.8)),
s AS (
  SELECT weight_set, OP_CARRIER, total_flights, 100 - f * {_K["journey_friction_index"]} - b * {_K["airport_bottleneck_score"]}
    - w * {_K["weather_disruption_index"]} + a::DOUBLE * on_time_arr_pct + d::DOUBLE * on_time_dep_pct AS score
  FROM g CROSS JOIN w),
h AS (
  SELECT weight_set, OP_CARRIER, sum(score * total_flights) FILTER (isfinite(score))
    / sum(total_flights) FILTER (isfinite(score)) AS health FROM s GROUP BY ALL),
r AS (
  SELECT *, CASE WHEN health IS NOT NULL THEN rank() OVER (PARTITION BY weight_set ORDER BY health DESC NULLS LAST) END AS rank FROM h)
SELECT r.weight_set, r.OP_CARRIER, r.health, r.rank, r.rank - u.rank AS shift
FROM r JOIN r u ON u.weight_set = 'default' AND r.OP_CARRIER IS NOT DISTINCT FROM u.OP_CARRIER
"""
