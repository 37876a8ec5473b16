"""Landing-zone and data-quality queries.

They look at how raw data arrived (notifications, listing, headers,
redeliveries, lateness) and at what the gold build silently tolerates
(unreadable values, missing codes, unmatched or repeated lookup codes).
Everything is aggregated per file, per code or per notification before it
meets the listing or a lookup, so joins see small inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.operators.landing import (
    header_report, parse_notifications, reconcile, redelivered_files,
)
from aerolith.operators.prepare import coerce_measures, parse_dates
from aerolith.operators.quality import rejection_reason, unreadable_measure
from aerolith.plans.sql_base import NUMBER_REGEX, PREPARED_FLIGHTS_SQL
from aerolith.schema import FLIGHT_ROW_COLUMNS, LOOKUPS, MEASURES, USED_COLUMNS
from aerolith.session import bounded_broadcast, settings, work_dir
from aerolith.sources.tables import read_flight_rows, read_lookups, read_table

F_SQL = f"({PREPARED_FLIGHTS_SQL})"

# With a file open for each reason, a task needn't sort its rows by reason first.
OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_measures(parse_dates(read_flight_rows(spark, tables_dir)), MEASURES)


# ---------------------------------------------------------------- notifications and listing

def parse_landing_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage notifications as one row per notified object, repeats and tests removed."""
    return parse_notifications(read_table(spark, tables_dir, "landing_events"))


DECODED_KEY_SQL = "url_decode(replace(r.s3.object.key, '+', ' '))"
PARSED_EVENTS_SQL = f"""
WITH d AS (
  SELECT message_id, received_at, min(received_at) OVER (PARTITION BY message_id) AS first_received,
         unnest(from_json(payload, '{{"Records":[{{"eventTime":"VARCHAR","eventName":"VARCHAR",
           "s3":{{"bucket":{{"name":"VARCHAR"}},"object":{{"key":"VARCHAR","size":"BIGINT","eTag":"VARCHAR"}}}}}}]}}').Records) AS r
  FROM landing_events)
SELECT DISTINCT message_id, first_received AS received_at, strptime(r.eventTime, '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
       r.eventName AS event_name, r.s3.bucket.name AS bucket, {DECODED_KEY_SQL} AS object_key, r.s3.object.size AS size,
       r.s3.object.eTag AS etag
FROM d
"""


def reconcile_listing_with_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects listed without a notification, and notified objects missing from the listing."""
    notified = parse_notifications(read_table(spark, tables_dir, "landing_events"))
    return reconcile(read_table(spark, tables_dir, "raw_files"), notified)


def reconcile_sql(parsed_events_sql: str) -> str:
    return f"""
WITH n AS (SELECT DISTINCT object_key FROM ({parsed_events_sql}) WHERE object_key IS NOT NULL)
SELECT coalesce(l.object_key, n.object_key) AS object_key, l.object_key IS NOT NULL AS listed,
       n.object_key IS NOT NULL AS notified, l.landed_at
FROM raw_files l FULL OUTER JOIN n ON l.object_key = n.object_key
WHERE l.object_key IS NULL OR n.object_key IS NULL
"""


def _rows_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_rows(spark, tables_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))


def detect_redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of raw objects with identical content, and the rows their later copies add."""
    return redelivered_files(read_table(spark, tables_dir, "raw_files"), _rows_per_file(spark, tables_dir))


REDELIVERED_FILES_SQL = """
WITH f AS (SELECT object_key, etag, landed_at, count(*) OVER (PARTITION BY etag) AS n_objects,
                  arg_min(object_key, (landed_at, object_key)) OVER (PARTITION BY etag) AS first_key
           FROM raw_files),
r AS (SELECT source_file, count(*) AS n FROM flight_rows GROUP BY ALL)
SELECT etag, n_objects, first_key, list_sort(list(object_key)) AS object_keys,
       coalesce(sum(CASE WHEN object_key <> first_key THEN n END), 0)::BIGINT AS extra_rows
FROM f LEFT JOIN r ON f.object_key = r.source_file WHERE n_objects >= 2 GROUP BY etag, n_objects, first_key
"""


def validate_raw_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files whose header differs from the standard layout, and how."""
    return header_report(read_table(spark, tables_dir, "raw_files"), USED_COLUMNS)


_USED_LIST = "[" + ", ".join(f"'{c}'" for c in USED_COLUMNS) + "]"
RAW_HEADERS_SQL = f"""
WITH s AS (SELECT header_line AS std FROM raw_files GROUP BY header_line
           ORDER BY count(*) DESC, header_line LIMIT 1),
f AS (SELECT object_key, header_line, string_split(header_line, ',') AS cols, string_split(std, ',') AS sc
      FROM raw_files, s WHERE header_line <> std)
SELECT object_key, header_line,
  list_sort(list_filter({_USED_LIST}, lambda x: NOT list_contains(cols, x))) AS missing_used,
  list_filter(cols, lambda x: NOT list_contains(sc, x)) AS added,
  list_filter(sc, lambda x: NOT list_contains(cols, x)) AS dropped,
  list_filter(cols, lambda x: list_contains(sc, x)) <> list_filter(sc, lambda x: list_contains(cols, x)) AS reordered
FROM f
"""


def late_rows_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per flight month that landed after the following month had ended."""
    typed = parse_dates(read_flight_rows(spark, tables_dir)).where(
        F.col("year").isNotNull() & F.col("month").isNotNull())
    per_file = typed.groupBy("source_file", "year", "month").agg(F.count(F.lit(1)).alias("n"))
    listing = read_table(spark, tables_dir, "raw_files").select(
        F.col("object_key").alias("source_file"), "landed_at")
    joined = per_file.join(bounded_broadcast(listing), "source_file", "left")
    due = F.add_months(F.make_date("year", "month", F.lit(1)), 2)
    cutoff = F.make_timestamp(F.year(due), F.month(due), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    late = F.when(F.col("landed_at") >= cutoff, F.col("n")).otherwise(F.lit(0))
    out = joined.groupBy("year", "month").agg(F.sum("n").alias("flights"), F.sum(late).alias("late_flights"))
    return out.withColumn("late_pct", F.col("late_flights") * F.lit(100.0) / F.col("flights"))


LATE_ROWS_SQL = f"""
SELECT year, month, count(*) AS flights,
       count(*) FILTER (WHERE l.landed_at >= make_timestamptz(
           year(date_add(make_date(year, month, 1), INTERVAL 2 MONTH)),
           month(date_add(make_date(year, month, 1), INTERVAL 2 MONTH)), 1, 0, 0, 0, 'UTC')) AS late_flights,
       CAST(100 AS DOUBLE) * count(*) FILTER (WHERE l.landed_at >= make_timestamptz(
           year(date_add(make_date(year, month, 1), INTERVAL 2 MONTH)),
           month(date_add(make_date(year, month, 1), INTERVAL 2 MONTH)), 1, 0, 0, 0, 'UTC')) / count(*) AS late_pct
FROM {F_SQL} f LEFT JOIN raw_files l ON f.source_file = l.object_key
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""


# ---------------------------------------------------------------- row quality

def content_digest(columns: list[str] | None = None) -> list[Column]:
    """128 bits, in two columns, that tell the contents of flight rows apart, by default whatever file they are in.

    Hashes pass over NULL, so they also take in which values are missing.
    """
    values = [F.col(c) for c in columns or FLIGHT_ROW_COLUMNS if columns or c != "source_file"]
    missing = F.array(*[v.isNull() for v in values])
    return [F.xxhash64(F.lit(seed), missing, *values).alias(f"digest_{seed}") for seed in (1, 2)]


def raw_file_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: rows and the defects the gold build tolerates without a word.

    Rows are first grouped on the digest of their content: identical lines
    collapse into one row with a count (their defect flags are identical too),
    so the per-file totals and the distinct-line count come from one further,
    small aggregation.
    """
    typed = _typed(spark, tables_dir)
    null_code = F.col("ORIGIN").isNull() | F.col("DEST").isNull() | F.col("OP_CARRIER").isNull()
    flagged = typed.select("source_file", *content_digest(),
                           F.col("fl_ts").isNull().cast("int").alias("bad_date"),
                           null_code.cast("int").alias("null_code"),
                           unreadable_measure(typed).cast("int").alias("bad_number"))
    lines = flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("c"))
    per = lines.groupBy("source_file").agg(
        F.sum("c").alias("rows"),
        F.sum(F.col("c") * F.col("bad_date")).alias("bad_dates"),
        F.sum(F.col("c") * F.col("null_code")).alias("null_codes"),
        F.sum(F.col("c") * F.col("bad_number")).alias("bad_numbers"),
        F.count(F.lit(1)).alias("_distinct"))
    listing = read_table(spark, tables_dir, "raw_files").select(
        F.col("object_key").alias("source_file"), "landed_at")
    return per.join(bounded_broadcast(listing), "source_file", "left").select(
        "source_file", "rows", "bad_dates", "null_codes", "bad_numbers",
        (F.col("rows") - F.col("_distinct")).alias("repeated_lines"), "landed_at")


def _sql_unreadable() -> str:
    return " OR ".join(
        f"(regexp_replace({m}, '^\\s+|\\s+$', '', 'g') <> '' AND x_{m.lower()} IS NULL)" for m in MEASURES)


RAW_FILE_QUALITY_SQL = f"""
WITH q AS (SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE fl_ts IS NULL) AS bad_dates,
             count(*) FILTER (WHERE ORIGIN IS NULL OR DEST IS NULL OR OP_CARRIER IS NULL) AS null_codes,
             count(*) FILTER (WHERE {_sql_unreadable()}) AS bad_numbers
           FROM {F_SQL} GROUP BY ALL),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT {", ".join(FLIGHT_ROW_COLUMNS)} FROM flight_rows)
      GROUP BY ALL)
SELECT q.source_file, rows, bad_dates, null_codes, bad_numbers, rows - d.n AS repeated_lines, l.landed_at
FROM q JOIN d ON q.source_file = d.source_file LEFT JOIN raw_files l ON q.source_file = l.object_key
"""


def quarantine(raw: DataFrame) -> DataFrame:
    """All raw rows, unchanged, with the first rejection reason (NULL when clean)."""
    typed = coerce_measures(parse_dates(raw), MEASURES)
    return typed.select(*raw.columns, rejection_reason(typed).alias("reason"))


def write_quarantine(raw: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows to two folders in one pass over the input.

    Returns the folder of the clean rows and the one that holds all.  Rows
    are split by their ``reason``, ``clean`` being one, so the files hold the
    raw columns only and the input is read and validated once.
    """
    tagged = quarantine(raw).withColumn("reason", F.coalesce("reason", F.lit("clean")))
    with settings(raw.sparkSession, OPEN_FILES):
        tagged.write.mode("overwrite").partitionBy("reason").parquet(out_dir)
    return f"{out_dir}/reason=clean", out_dir


def read_clean_rows(spark: SparkSession, clean_path: str, raw_schema: T.StructType) -> DataFrame:
    """The clean output of ``write_quarantine`` with exactly the raw columns."""
    return spark.read.schema(raw_schema).parquet(clean_path)


def quarantine_bad_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean and quarantined rows; return the quarantined rows with their reason."""
    raw = read_flight_rows(spark, tables_dir)
    _, bad_path = write_quarantine(raw, work_dir(spark, "quarantine"))
    schema = T.StructType(raw.schema.fields + [T.StructField("reason", T.StringType())])
    bad = spark.read.schema(schema).parquet(bad_path).where("reason <> 'clean'")
    return bad.select(*raw.columns, "reason")


def _sql_invalid() -> str:
    parts = []
    for m in MEASURES:
        t = f"regexp_replace({m}, '^\\s+|\\s+$', '', 'g')"
        x = f"x_{m.lower()}"
        parts.append(f"({t} <> '' AND NOT ({x} IS NOT NULL AND NOT isnan({x})) AND {t} NOT IN ('NA', 'T'))")
    return " OR ".join(parts)


def _sql_blank(c: str) -> str:
    return f"({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"


QUARANTINED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(FLIGHT_ROW_COLUMNS)},
    CASE WHEN fl_ts IS NULL THEN 'bad_date'
         WHEN {_sql_blank('ORIGIN')} OR {_sql_blank('DEST')} OR {_sql_blank('OP_CARRIER')} THEN 'missing_code'
         WHEN {_sql_invalid()} THEN 'bad_number' END AS reason
  FROM {F_SQL}) WHERE reason IS NOT NULL
"""


def repeated_flight_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flight identities found on more than one raw row.

    Identities are counted first, a light aggregation over four columns;
    only the rows of identities seen twice or more (a small share) go on to
    the distinct counts of files and content variants, as digests.
    """
    typed = parse_dates(read_flight_rows(spark, tables_dir))
    ident = ["fl_ts", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]
    cond = F.lit(True)
    for c in ident:
        cond = cond & F.col(c).isNotNull()
    keyed = typed.where(cond).select(*ident, "source_file", F.struct(*content_digest()).alias("content"))
    repeated = keyed.groupBy(*ident).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select(*ident)
    rows = keyed.join(repeated, ident, "left_semi")
    out = rows.groupBy(*ident).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"),
        F.count_distinct("content").alias("variants"))
    return out.withColumnRenamed("fl_ts", "fl_date")


REPEATED_FLIGHT_KEYS_SQL = f"""
WITH k AS (SELECT * FROM {F_SQL} WHERE fl_ts IS NOT NULL AND OP_CARRIER IS NOT NULL
           AND OP_CARRIER_FL_NUM IS NOT NULL AND ORIGIN IS NOT NULL),
a AS (SELECT fl_ts, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, count(*) AS rows, count(DISTINCT source_file) AS files
      FROM k GROUP BY ALL HAVING count(*) >= 2),
v AS (SELECT fl_ts, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN, count(*) AS variants FROM (
        SELECT DISTINCT fl_ts, {", ".join(c for c in FLIGHT_ROW_COLUMNS if c != "source_file")} FROM k) GROUP BY ALL)
SELECT a.fl_ts AS fl_date, a.OP_CARRIER, a.OP_CARRIER_FL_NUM, a.ORIGIN, rows, files, variants
FROM a JOIN v USING (fl_ts, OP_CARRIER, OP_CARRIER_FL_NUM, ORIGIN)
"""


# ---------------------------------------------------------------- lookups

def unmatched_codes_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flown codes with no name in their lookup, with the flights each affects."""
    raw = read_flight_rows(spark, tables_dir)
    lookups = read_lookups(spark, tables_dir)
    parts = []
    for which, lk in lookups.items():
        key = LOOKUPS[which][0]
        counts = raw.groupBy(F.col(key).alias("code")).agg(F.count(F.lit(1)).alias("flights"))
        codes = lk.select("code").where(F.col("code").isNotNull()).distinct()
        miss = counts.join(bounded_broadcast(codes), "code", "left_anti")
        parts.append(miss.select(F.lit(which).alias("lookup"), "code", "flights"))
    return reduce(DataFrame.unionAll, parts)


UNMATCHED_CODES_SQL = """
SELECT 'origin' AS lookup, ORIGIN AS code, count(*) AS flights FROM flight_rows
WHERE ORIGIN IS NULL OR ORIGIN NOT IN (SELECT code FROM origin_airports WHERE code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'dest', DEST, count(*) FROM flight_rows
WHERE DEST IS NULL OR DEST NOT IN (SELECT code FROM dest_airports WHERE code IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT 'carrier', OP_CARRIER, count(*) FROM flight_rows
WHERE OP_CARRIER IS NULL OR OP_CARRIER NOT IN (SELECT code FROM carrier_names WHERE code IS NOT NULL) GROUP BY ALL
"""


def lookup_duplicate_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup codes listed more than once, which multiply gold rows."""
    parts = []
    for which, lk in read_lookups(spark, tables_dir).items():
        dup = lk.where(F.col("code").isNotNull()).groupBy("code").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("name").alias("n_names"))
        parts.append(dup.where(F.col("n_rows") >= 2).select(F.lit(which).alias("lookup"), "code", "n_rows", "n_names"))
    return reduce(DataFrame.unionAll, parts)


LOOKUP_DUPLICATES_SQL = """
SELECT 'origin' AS lookup, code, count(*) AS n_rows, count(DISTINCT airport_name) AS n_names
FROM origin_airports WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'dest', code, count(*), count(DISTINCT airport_name) FROM dest_airports WHERE code IS NOT NULL
GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'carrier', code, count(*), count(DISTINCT airline_name) FROM carrier_names WHERE code IS NOT NULL
GROUP BY code HAVING count(*) >= 2
"""
