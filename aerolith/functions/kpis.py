"""The five gold scores, computed from one group's means and percentages.

z(x) is x, or 0 when x is NULL.  Nothing is rounded or clamped and NaN
propagates; division by a zero mean air time gives NULL rather than an
error or infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of arrival and departure punctuality in the reliability score.
ARRIVAL_WEIGHT = 0.6
DEPARTURE_WEIGHT = 0.4
# Multipliers of the bottleneck and weather scores in operational health.
BOTTLENECK_WEIGHT = 10
WEATHER_WEIGHT = 2
HEALTH_BASE = 100


def z(c: Column) -> Column:
    """x, or 0 when x is NULL."""
    return F.coalesce(c, F.lit(0.0))


def journey_friction(dep: Column, arr: Column, taxi_out: Column, taxi_in: Column) -> Column:
    """Sum of mean departure delay, arrival delay, taxi-out and taxi-in; can be negative."""
    return z(dep) + z(arr) + z(taxi_out) + z(taxi_in)


def airport_bottleneck(taxi_out: Column, taxi_in: Column, air_time: Column) -> Column:
    """Mean taxi minutes over mean air time (1 when missing); NULL when the air time is 0."""
    return F.try_divide(z(taxi_out) + z(taxi_in), F.coalesce(air_time, F.lit(1.0)))


def airline_reliability(on_time_arr_pct: Column, on_time_dep_pct: Column) -> Column:
    """Arrival and departure punctuality weighted 60 to 40; between 0 and 100."""
    return on_time_arr_pct * F.lit(ARRIVAL_WEIGHT) + on_time_dep_pct * F.lit(DEPARTURE_WEIGHT)


def weather_disruption(o_prcp: Column, o_wspd: Column, d_prcp: Column, d_wspd: Column) -> Column:
    """Sum of mean precipitation and wind at origin and destination; units not normalised."""
    return z(o_prcp) + z(o_wspd) + z(d_prcp) + z(d_wspd)


def operational_health(friction: Column, bottleneck: Column, reliability: Column, weather: Column) -> Column:
    """100 - friction - 10 x bottleneck - 2 x weather + reliability; not clamped."""
    return (
        F.lit(float(HEALTH_BASE))
        - friction
        - bottleneck * F.lit(float(BOTTLENECK_WEIGHT))
        - weather * F.lit(float(WEATHER_WEIGHT))
        + reliability
    )


def score_columns(prefix: str = "") -> dict[str, Column]:
    """The five score columns over the standard gold mean/percentage columns.

    Returned in gold order; operational health refers to the other four by
    expression so that a single ``withColumns`` call computes all five.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    friction = journey_friction(c("avg_dep_delay"), c("avg_arr_delay"), c("avg_taxi_out"), c("avg_taxi_in"))
    bottleneck = airport_bottleneck(c("avg_taxi_out"), c("avg_taxi_in"), c("avg_air_time"))
    reliability = airline_reliability(c("on_time_arr_pct"), c("on_time_dep_pct"))
    weather = weather_disruption(c("avg_o_prcp"), c("avg_o_wspd"), c("avg_d_prcp"), c("avg_d_wspd"))
    return {
        "journey_friction_index": friction,
        "airport_bottleneck_score": bottleneck,
        "airline_reliability_score": reliability,
        "weather_disruption_index": weather,
        "operational_health_score": operational_health(friction, bottleneck, reliability, weather),
    }
