"""Hand-made flights with every edge case, checked value by value."""

import math

import pytest
from pyspark.sql import functions as F

from aerolith.plans.gold import add_scores, build_customers
from aerolith.schema import AIRLINE_COLUMNS

COLS = ["FL_DATE", "ORIGIN", "DEST", "OP_CARRIER", "DEP_DELAY", "ARR_DELAY", "TAXI_OUT", "TAXI_IN",
        "AIR_TIME", "O_PRCP", "O_WSPD", "D_PRCP", "D_WSPD"]
# Flights made up for the test; blank CSV fields arrive as NULL.
FLIGHTS = [
    ("2019-01-01", "AAA", "BBB", "C1", "15.0", "16", "10", "4", "90", "0", "4", "0", "4"),
    ("2019-01-10", "AAA", "BBB", "C1", "16", "34", "20", "6", "110", "2", "8", "1", "4"),
    ("2019-01-20", "AAA", "BBB", "C1", "-1", "-5", "15", "5", "100", "1", "6", "0.5", "4"),
    ("2019-01-31", "AAA", "BBB", "C1", None, None, None, None, None, "1", "6", "NA", "4"),
    ("2019-02-01", "AAA", "BBB", "C1", None, None, None, None, None, None, None, None, None),
    ("2019-01-05", "BBB", "AAA", "C2", "15.5", "-4", "8", "4", "0", "0", "2", "0", "2"),
    ("2019-01-06", "ZZZ", "AAA", "C9", "30", None, "12", "6", None, None, "3", None, "1"),
    ("1/7/2019", "BBB", None, "C2", "-5", "-10", "10", "5", "150", "0", "0", "0", "0"),
]
LOOKUPS = {
    "origin": [("AAA", "Alpha Origin"), ("BBB", "Bravo Origin")],
    "dest": [("AAA", "Alpha Dest"), ("BBB", "Bravo Dest")],
    "carrier": [("C1", "Carrier One"), ("C2", "Carrier Two")],
}
N = None
# Expected airline rows keyed by (OP_CARRIER, DEST, ORIGIN, year, month).
EXPECTED = {
    ("C1", "BBB", "AAA", 2019, 1): dict(
        total_flights=4, avg_dep_delay=10, avg_arr_delay=15, avg_taxi_out=15, avg_taxi_in=5, avg_air_time=100,
        on_time_dep_pct=50, on_time_arr_pct=25, avg_o_prcp=1, avg_o_wspd=6, avg_d_prcp=0.5, avg_d_wspd=4,
        origin_airport_name="Alpha Origin", dest_airport_name="Bravo Dest", carrier_full_name="Carrier One",
        journey_friction_index=45, airport_bottleneck_score=0.2, airline_reliability_score=35,
        weather_disruption_index=11.5, operational_health_score=65),
    ("C1", "BBB", "AAA", 2019, 2): dict(
        total_flights=1, avg_dep_delay=N, avg_arr_delay=N, avg_taxi_out=N, avg_taxi_in=N, avg_air_time=N,
        on_time_dep_pct=0, on_time_arr_pct=0, avg_o_prcp=N, avg_o_wspd=N, avg_d_prcp=N, avg_d_wspd=N,
        origin_airport_name="Alpha Origin", dest_airport_name="Bravo Dest", carrier_full_name="Carrier One",
        journey_friction_index=0, airport_bottleneck_score=0, airline_reliability_score=0,
        weather_disruption_index=0, operational_health_score=100),
    ("C2", "AAA", "BBB", 2019, 1): dict(
        total_flights=1, avg_dep_delay=15.5, avg_arr_delay=-4, avg_taxi_out=8, avg_taxi_in=4, avg_air_time=0,
        on_time_dep_pct=100, on_time_arr_pct=100, avg_o_prcp=0, avg_o_wspd=2, avg_d_prcp=0, avg_d_wspd=2,
        origin_airport_name="Bravo Origin", dest_airport_name="Alpha Dest", carrier_full_name="Carrier Two",
        journey_friction_index=23.5, airport_bottleneck_score=N, airline_reliability_score=100,
        weather_disruption_index=4, operational_health_score=N),
    ("C9", "AAA", "ZZZ", 2019, 1): dict(
        total_flights=1, avg_dep_delay=30, avg_arr_delay=N, avg_taxi_out=12, avg_taxi_in=6, avg_air_time=N,
        on_time_dep_pct=0, on_time_arr_pct=0, avg_o_prcp=N, avg_o_wspd=3, avg_d_prcp=N, avg_d_wspd=1,
        origin_airport_name=N, dest_airport_name="Alpha Dest", carrier_full_name=N,
        journey_friction_index=48, airport_bottleneck_score=18, airline_reliability_score=0,
        weather_disruption_index=4, operational_health_score=-136),
    ("C2", N, "BBB", N, N): dict(
        total_flights=1, avg_dep_delay=-5, avg_arr_delay=-10, avg_taxi_out=10, avg_taxi_in=5, avg_air_time=150,
        on_time_dep_pct=100, on_time_arr_pct=100, avg_o_prcp=0, avg_o_wspd=0, avg_d_prcp=0, avg_d_wspd=0,
        origin_airport_name="Bravo Origin", dest_airport_name=N, carrier_full_name="Carrier Two",
        journey_friction_index=0, airport_bottleneck_score=0.1, airline_reliability_score=100,
        weather_disruption_index=0, operational_health_score=199),
}


def _frames(spark, carriers=None):
    raw = spark.createDataFrame(FLIGHTS, ", ".join(f"{c} string" for c in COLS))
    lk = {k: spark.createDataFrame(v, "code string, name string") for k, v in LOOKUPS.items()}
    if carriers is not None:
        lk["carrier"] = spark.createDataFrame(carriers, "code string, name string")
    return raw, lk


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(b, str) or isinstance(a, str):
        return a == b
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_golden_airline_rows(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        raw, lk = _frames(spark)
        rows = add_scores(build_customers(raw, lk)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert len(rows) == 5
    for r in rows:
        key = (r["OP_CARRIER"], r["DEST"], r["ORIGIN"], r["year"], r["month"])
        want = EXPECTED[key]
        for col, val in want.items():
            assert _close(r[col], val), (key, col, r[col], val)
    assert list(rows[0].asDict()) == AIRLINE_COLUMNS


def test_strict_threshold_changes_only_flags(spark):
    raw, lk = _frames(spark)
    rows = {(r["OP_CARRIER"], r["DEST"]): r for r in add_scores(build_customers(raw, lk, truncate=False)).collect()}
    g3 = rows[("C2", "AAA")]
    assert g3["on_time_dep_pct"] == 0 and math.isclose(g3["airline_reliability_score"], 60)


def test_repeated_lookup_code_duplicates_rows(spark):
    raw, lk = _frames(spark, carriers=[("C1", "Carrier One"), ("C1", "Carrier Uno"), ("C2", "Carrier Two")])
    rows = build_customers(raw, lk).collect()
    assert len(rows) == 7
    c1 = [r for r in rows if r["OP_CARRIER"] == "C1"]
    assert sorted(r["carrier_full_name"] for r in c1) == ["Carrier One", "Carrier One", "Carrier Uno", "Carrier Uno"]


def test_flight_counts_add_up_and_repartitioning_changes_nothing(spark):
    raw, lk = _frames(spark)
    a = build_customers(raw, lk)
    b = build_customers(raw.repartition(5), lk)
    assert a.agg(F.sum("total_flights")).first()[0] == len(FLIGHTS)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_redelivered_file_doubles_counts_only(spark):
    raw, lk = _frames(spark)
    once = {tuple(r[:5]): r for r in build_customers(raw, lk).collect()}
    twice = {tuple(r[:5]): r for r in build_customers(raw.unionAll(raw), lk).collect()}
    assert once.keys() == twice.keys()
    for key, r in once.items():
        t = twice[key]
        assert t["total_flights"] == 2 * r["total_flights"]
        for col in ("avg_dep_delay", "on_time_dep_pct", "on_time_arr_pct", "avg_d_wspd", "carrier_full_name"):
            assert _close(t[col], r[col]), (key, col)
