"""A typed flight table without repeated deliveries, and the reports that need one.

- build_clean_flights: one typed row per distinct raw line of the first copy of each file;
- carrier_completion_rates: cancelled, diverted and operated flights by the carriers' notices;
- taxi_out_by_departure_load: taxi-out time by the number of departures scheduled nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.functions.dates import general_instant, plain_date
from aerolith.functions.numbers import WHITE_SPACE, finite_number
from aerolith.plans.gold import drop_later_copies
from aerolith.plans.landing import content_digest
from aerolith.plans.sql_base import PREPARED_FLIGHTS_SQL
from aerolith.session import work_dir
from aerolith.sources.files import overwrite_parquet
from aerolith.sources.tables import read_flight_rows, read_table

CODES = {"op_carrier": "OP_CARRIER", "flight_number": "OP_CARRIER_FL_NUM", "origin": "ORIGIN", "dest": "DEST"}
CLEAN_MEASURES = ["dep_delay", "arr_delay", "taxi_out", "taxi_in", "air_time", "distance", "o_prcp", "o_wspd", "d_prcp", "d_wspd"]
NEARBY_MINUTES = 15
DAY_MINUTES = 24 * 60
# Rows that one task searches for repeated lines, so its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def written_date(text: Column) -> Column:
    """The calendar date as written, whatever time and offset follow; also month/day/year."""
    plain, day = plain_date(text)
    iso = F.regexp_extract(text, r"^\d{4}-\d{1,2}-\d{1,2}", 0)
    slashed = F.regexp_replace(text, r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$1-$2")
    return (F.when(plain, day)
            .when(general_instant(text).isNotNull(), iso.try_cast("date"))
            .when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}\z"), slashed.try_cast("date")))


def minute_of_day(text: Column) -> Column:
    """Minutes after midnight of an hhmm text of one to four digits, else NULL."""
    v = F.when(text.rlike(r"^[0-9]{1,4}\z"), text.try_cast("int"))
    hour, minute = F.floor(v / 100), v % 100
    return F.when((hour < 24) & (minute < 60), hour * 60 + minute).cast("int")


def task_count(raw: DataFrame) -> int:
    """Tasks that flights are dealt to, so that each gets about ``ROWS_PER_TASK`` of them at most."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // ROWS_PER_TASK + 1)


def clean_flights(raw: DataFrame, raw_files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed flights: later copies of a file and repeated lines within a file are left out.

    Values that can't be read are NULL; no row goes for them.  Lines are told
    apart by a digest of their whole text, so only that and ``columns`` (by
    default all) are shuffled.  They are dealt to the tasks first: searching for
    repeats before the shuffle would hold most of an input split in memory and find few.
    Text is read before the shuffle, once per line.  Equal digests mean equal
    texts, so the search groups by the text columns too: Spark hashes groups only
    if what it keeps beside their keys has a fixed width, and else sorts the lines.
    """
    digest = ["digest_1", "digest_2"]
    typed = {"source_file": F.col("source_file"), "flight_date": written_date(F.col("FL_DATE")),
             **{name: F.nullif(F.upper(F.btrim(F.col(c), F.lit(WHITE_SPACE))), F.lit("")) for name, c in CODES.items()},
             "sched_dep_minute": minute_of_day(F.col("CRS_DEP_TIME")), **{m: finite_number(F.col(m.upper())) for m in CLEAN_MEASURES}}
    columns = columns or list(typed)
    lines = (drop_later_copies(raw, raw_files).select(*content_digest(raw.columns), *[typed[c].alias(c) for c in columns])
             .repartition(task_count(raw), *digest))
    texts = [c for c in columns if c == "source_file" or c in CODES]
    return lines.dropDuplicates([*digest, *texts]).select(*columns)


def deal(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Rows with equal ``keys`` in one of ``tasks`` tasks; by default as many as the session shuffles to."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def completion_rates(flights: DataFrame, notices: DataFrame) -> DataFrame:
    """Per carrier and month: how many flights operated, and their punctuality.

    The latest notice about a flight decides whether it was cancelled or
    diverted.  An operated flight without an arrival delay lost its measurement.
    """
    keys = ["flight_date", "op_carrier", "flight_number", "origin"]
    latest = notices.withColumnRenamed("carrier", "op_carrier").groupBy(*keys).agg(
        F.max_by("status", F.struct("issued_at", "notice_id")).alias("status"))
    known = flights.where("flight_date IS NOT NULL AND op_carrier IS NOT NULL").join(latest, keys, "left")
    cancelled, diverted = (F.coalesce(F.col("status") == s, F.lit(False)) for s in ("cancelled", "diverted"))
    operated, delay = ~cancelled & ~diverted, F.col("arr_delay")
    measured = operated & delay.isNotNull()
    return known.groupBy("op_carrier", F.year("flight_date").alias("year"), F.month("flight_date").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"), F.count_if(diverted).alias("diverted"),
        F.count_if(operated).alias("operated"), F.count_if(operated & delay.isNull()).alias("unmeasured"),
        (F.count_if(operated) * 100.0 / F.count(F.lit(1))).alias("completion_pct"),
        F.try_divide(F.count_if(measured & (delay < 16)) * 100.0, F.count_if(measured)).alias("on_time_arr_pct"))


def taxi_out_by_load(flights: DataFrame, within: int = NEARBY_MINUTES, tasks: int | None = None) -> DataFrame:
    """Per origin and number of other departures scheduled within ``within`` minutes: mean taxi-out.

    Each day of an airport is a window of its own, which also sees the minutes
    around midnight of the days beside it, so a hub's years don't meet in one
    task.  Its flights are dealt to ``tasks`` tasks, counted per minute and
    put in order there.
    """
    minute = F.unix_date("flight_date") * DAY_MINUTES + F.col("sched_dep_minute")
    days = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-within), F.lit(within)),
                                        lambda shift: F.floor((F.col("minute") + shift) / DAY_MINUTES)))
    dealt = (flights.where("flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL AND origin IS NOT NULL")
             .select("origin", minute.alias("minute"), "taxi_out").withColumn("day", F.explode(days)))
    slots = deal(dealt, tasks, "origin", "day").groupBy("origin", "day", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.count("taxi_out").alias("timed"), F.sum("taxi_out").alias("total"))
    around = Window.partitionBy("origin", "day").orderBy("minute").rangeBetween(-within, within)
    loaded = (slots.withColumn("nearby", F.sum("n").over(around) - 1)
              .where((F.col("day") == F.floor(F.col("minute") / DAY_MINUTES)) & (F.col("timed") > 0)))
    return loaded.groupBy("origin", "nearby").agg(
        F.sum("timed").alias("flights"), (F.sum("total") / F.sum("timed")).alias("avg_taxi_out"))


def clean_flight_rows(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The clean flights of the landing tables, or some columns of theirs, not yet written anywhere."""
    return clean_flights(read_flight_rows(spark, tables_dir), read_table(spark, tables_dir, "raw_files"), columns)


def publish_clean_flights(flights: DataFrame, path: str) -> DataFrame:
    """Write the clean table over an earlier one and return it as read back."""
    overwrite_parquet(flights, path)
    return flights.sparkSession.read.parquet(path)


def build_clean_flights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the typed flight table."""
    return publish_clean_flights(clean_flight_rows(spark, tables_dir), f"{work_dir(spark, 'clean')}/flights")


def carrier_completion_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completion and punctuality per carrier and month."""
    flights = clean_flight_rows(spark, tables_dir, ["flight_date", "op_carrier", "flight_number", "origin", "arr_delay"])
    return completion_rates(flights, read_table(spark, tables_dir, "flight_notices"))


def taxi_out_by_departure_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi-out time by scheduled departures nearby, per origin."""
    flights = clean_flight_rows(spark, tables_dir, ["flight_date", "origin", "sched_dep_minute", "taxi_out"])
    return taxi_out_by_load(flights, tasks=task_count(read_flight_rows(spark, tables_dir)))


# ---------------------------------------------------------------- reference SQL

_FIRST_COPIES = """FROM (SELECT DISTINCT * FROM flight_rows WHERE source_file NOT IN (
    SELECT object_key FROM (SELECT object_key, row_number() OVER (PARTITION BY etag ORDER BY landed_at, object_key) AS n
                            FROM raw_files) WHERE n > 1))"""
_SLASHED = "regexp_extract(FL_DATE, '^(\\d{1,2})/(\\d{1,2})/(\\d{4})$', ['m', 'd', 'y'])"

CLEAN_FLIGHTS_SQL = f"""
SELECT source_file,
  CASE WHEN fl_ts IS NOT NULL THEN TRY_CAST(_dp.y || '-' || lpad(_dp.mo, 2, '0') || '-' || lpad(_dp.d, 2, '0') AS DATE)
       ELSE TRY_CAST({_SLASHED}.y || '-' || lpad({_SLASHED}.m, 2, '0') || '-' || lpad({_SLASHED}.d, 2, '0') AS DATE) END AS flight_date,
  {", ".join(f"nullif(upper(trim({c})), '') AS {name}" for name, c in CODES.items())},
  CASE WHEN regexp_full_match(CRS_DEP_TIME, '[0-9]{{1,4}}') AND TRY_CAST(CRS_DEP_TIME AS INT) // 100 < 24
            AND TRY_CAST(CRS_DEP_TIME AS INT) % 100 < 60
       THEN TRY_CAST(CRS_DEP_TIME AS INT) // 100 * 60 + TRY_CAST(CRS_DEP_TIME AS INT) % 100 END AS sched_dep_minute,
  {", ".join(f"CASE WHEN isfinite(x_{m}) THEN x_{m} END AS {m}" for m in CLEAN_MEASURES)}
FROM ({PREPARED_FLIGHTS_SQL.replace("FROM flight_rows", _FIRST_COPIES)})
"""

COMPLETION_RATES_SQL = f"""
WITH latest AS (
  SELECT * FROM flight_notices
  QUALIFY row_number() OVER (PARTITION BY flight_date, carrier, flight_number, origin ORDER BY issued_at DESC, notice_id DESC) = 1),
f AS (
  SELECT c.*, coalesce(n.status, '') AS status, coalesce(n.status, '') NOT IN ('cancelled', 'diverted') AS op
  FROM ({CLEAN_FLIGHTS_SQL}) c LEFT JOIN latest n ON c.flight_date = n.flight_date AND c.op_carrier = n.carrier
    AND c.flight_number = n.flight_number AND c.origin = n.origin
  WHERE c.flight_date IS NOT NULL AND c.op_carrier IS NOT NULL)
SELECT op_carrier, year(flight_date) AS year, month(flight_date) AS month, count(*) AS flights,
  count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (status = 'diverted') AS diverted,
  count(*) FILTER (op) AS operated, count(*) FILTER (op AND arr_delay IS NULL) AS unmeasured,
  100.0::DOUBLE * count(*) FILTER (op) / count(*) AS completion_pct,
  100.0::DOUBLE * count(*) FILTER (op AND arr_delay < 16) / nullif(count(*) FILTER (op AND arr_delay IS NOT NULL), 0) AS on_time_arr_pct
FROM f GROUP BY ALL
"""

TAXI_OUT_BY_LOAD_SQL = f"""
WITH f AS (
  SELECT origin, taxi_out, date_diff('day', DATE '1970-01-01', flight_date) * 1440 + sched_dep_minute AS t
  FROM ({CLEAN_FLIGHTS_SQL}) WHERE origin IS NOT NULL AND flight_date IS NOT NULL AND sched_dep_minute IS NOT NULL)
SELECT origin, nearby, count(taxi_out) AS flights, avg(taxi_out) AS avg_taxi_out
FROM (SELECT *, count(*) OVER (PARTITION BY origin ORDER BY t RANGE BETWEEN 15 PRECEDING AND 15 FOLLOWING) - 1 AS nearby FROM f)
GROUP BY ALL HAVING count(taxi_out) > 0
"""
