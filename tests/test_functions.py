"""Lenient parsing, flags and scores on odd values, with strict casting on and off."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from aerolith.functions.dates import parse_flight_date
from aerolith.functions.flags import on_time_flag
from aerolith.functions.numbers import to_number

DATES = [
    ("2021-03-05", dt.datetime(2021, 3, 5)),
    ("2021-3-5", dt.datetime(2021, 3, 5)),
    ("2021-03-05 00:00:00", dt.datetime(2021, 3, 5)),
    ("2021-03-31T21:30:00-05:00", dt.datetime(2021, 4, 1, 2, 30)),
    ("2021-03-05T10:00:00Z", dt.datetime(2021, 3, 5, 10)),
    ("3/5/2021", None), ("20210305", None), ("2021-02-30", None), ("0000-00-00", None),
    ("n/a", None), ("", None), (None, None), ("2021-03-05 24:00:00", None), ("2021-03-05T1:00:00", None),
]
NUMBERS = [
    ("12", 12.0), ("12.0", 12.0), ("15.9", 15.9), ("-3", -3.0), ("0.25", 0.25), ("1e1", 10.0), (" 12", 12.0),
    ("NaN", "nan"), ("NA", None), ("T", None), ("--", None), ("", None), (None, None),
    ("Infinity", None), ("1.5d", None), ("error: sensor offline, value unavailable", None), ("1.2.3", None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.unset("spark.sql.ansi.enabled")


def test_dates(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(parse_flight_date(F.col("t"))).collect()]
    assert got == [w for _, w in DATES]


def test_dates_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-31T21:30:00-05:00",)], "t string")
        micros = df.select(F.unix_micros(parse_flight_date(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2021, 4, 1, 2, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_numbers(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(to_number(F.col("t"))).collect()]
    for (text, want), g in zip(NUMBERS, got):
        if want == "nan":
            assert g is not None and math.isnan(g), text
        else:
            assert g == want, text


def test_flags(spark, ansi):
    texts = ["15", "15.0", "15.9", "-30", "1e1", "16", "16.0", "NA", "NaN", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    loose = [r[0] for r in df.select(on_time_flag(to_number(F.col("t")))).collect()]
    strict = [r[0] for r in df.select(on_time_flag(to_number(F.col("t")), truncate=False)).collect()]
    assert loose == [1, 1, 1, 1, 1, 0, 0, 0, 0, 0, 0]
    assert strict == [1, 1, 0, 1, 1, 0, 0, 0, 0, 0, 0]


def test_date_dimension_and_inline_parsing_agree(spark, monkeypatch):
    import os
    from aerolith.operators import prepare
    from aerolith.sources.tables import read_flight_rows
    raw = read_flight_rows(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    cols = ["source_file", "FL_DATE", "fl_ts", "fl_day", "year", "month"]
    via_dimension = sorted(map(tuple, prepare.parse_dates(raw).select(*cols).collect()), key=repr)
    monkeypatch.setattr(prepare, "DATE_TEXT_LIMIT", 0)
    inline = sorted(map(tuple, prepare.parse_dates(raw).select(*cols).collect()), key=repr)
    assert via_dimension == inline


def test_numbers_may_stand_in_any_white_space(spark):
    from aerolith.functions.numbers import to_number
    df = spark.createDataFrame([("\f12",), ("\v3.5\n",), (" \f",)], "x string")
    assert [r[0] for r in df.select(to_number(df["x"])).collect()] == [12.0, 3.5, None]
