"""Physical plans: the gold build shuffles once, broadcasts its lookups and stays in the JVM."""

import contextlib
import io
import os
import random
import re

from pyspark.sql import functions as F

from aerolith.plans import gold, insights, reports
from aerolith.plans.gold import add_scores, build_customers


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_gold_plan_shape(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = gold.build_gold_airline_job(spark, _tables("sf0.001"))
        plan = _plan(df)
        formatted = _plan(df, "formatted")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # Flight rows cross the network once, keyed by the group; the parsed-date
    # dimension was built (and checkpointed) before the query was planned.
    assert exchanges == ["year"], plan
    # Three name lookups and the date dimension are broadcast.
    assert plan.count("BroadcastHashJoin") == 4, plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    read = re.search(r"flight_rows.parquet\]?\n(?:.*\n)*?ReadSchema: struct<(.*)>\n", formatted)
    columns = {c.split(":")[0].strip() for c in read.group(1).split(",")}
    assert columns == {"FL_DATE", "ORIGIN", "DEST", "OP_CARRIER", "DEP_DELAY", "ARR_DELAY", "TAXI_OUT", "TAXI_IN",
                       "AIR_TIME", "O_PRCP", "O_WSPD", "D_PRCP", "D_WSPD"}


def test_report_filters_reach_the_scan(spark):
    from aerolith.plans.reports import busiest_origins_by_year_job
    plan = _plan(busiest_origins_by_year_job(spark, _tables("sf0.001")))
    assert re.search(r"PushedFilters: \[IsNotNull\(ORIGIN\)", plan), plan


COLS = ["FL_DATE", "ORIGIN", "DEST", "OP_CARRIER", "DEP_DELAY", "ARR_DELAY", "TAXI_OUT", "TAXI_IN",
        "AIR_TIME", "O_PRCP", "O_WSPD", "D_PRCP", "D_WSPD"]


def _random_rows(n, seed=11):
    # Dirty rows made up for the test from a fixed seed.
    rnd = random.Random(seed)
    dates = ["2019-01-05", "2019-1-6", "2019-02-28T23:30:00-05:00", "2019-02-30", "n/a", "", None, "1/5/2019"]
    codes = ["AAA", "BBB", "aaa", "AAA ", None, ""]
    nums = ["12", "15.9", "-3", "1e1", " 7", "NaN", "NA", "T", "--", "", None, "0"]
    return [(rnd.choice(dates), rnd.choice(codes), rnd.choice(codes), rnd.choice(["C1", "C2", None]),
             *[rnd.choice(nums) for _ in range(9)]) for _ in range(n)]


def test_properties_on_random_dirty_rows(spark):
    raw = spark.createDataFrame(_random_rows(400), ", ".join(f"{c} string" for c in COLS))
    unique = {k: spark.createDataFrame([("AAA", "A"), ("BBB", "B"), ("C1", "One")], "code string, name string")
              for k in ("origin", "dest", "carrier")}
    customers = build_customers(raw, unique)
    airline = add_scores(customers)
    stats = airline.agg(
        F.sum("total_flights"), F.min("on_time_dep_pct"), F.max("on_time_dep_pct"),
        F.min("on_time_arr_pct"), F.max("on_time_arr_pct"),
        F.min("airline_reliability_score"), F.max("airline_reliability_score")).first()
    assert stats[0] == 400
    assert 0 <= stats[1] <= stats[2] <= 100 and 0 <= stats[3] <= stats[4] <= 100
    assert 0 <= stats[5] <= stats[6] <= 100
    keys = ["OP_CARRIER", "DEST", "ORIGIN", "year", "month"]
    assert customers.select(*keys).exceptAll(airline.select(*keys)).count() == 0
    assert customers.count() == airline.count() == customers.select(*keys).distinct().count()


def test_queries_without_dates_read_none(spark):
    jobs = [
        gold.flag_on_time_departure_job, gold.flag_on_time_arrival_job, reports.carrier_origin_rollup_job,
        reports.dep_delay_histogram_job, reports.bottleneck_by_origin_job, reports.carrier_share_by_origin_job,
        reports.route_direction_asymmetry_job, reports.precip_band_on_time_job, reports.distance_band_stats_job,
        reports.scheduled_hour_profile_job, reports.precip_delay_correlation_job, insights.airport_weather_sensitivity_job,
    ]
    for job in jobs:
        assert "FL_DATE" not in _plan(job(spark, _tables("sf0.001")), "formatted").split("== Physical Plan ==")[1], job.__name__
