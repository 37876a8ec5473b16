"""Landing-zone bookkeeping: storage notifications and the raw file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The parts of a storage notification payload the pipeline reads.
NOTIFICATION_SCHEMA = (
    "Records array<struct<eventTime: string, eventName: string, "
    "s3: struct<bucket: struct<name: string>, object: struct<key: string, size: bigint, eTag: string>>>>"
)
EVENT_TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "yyyy-MM-dd'T'HH:mm:ssXXX"]

PARSED_EVENT_COLUMNS = [
    "message_id", "received_at", "event_time", "event_name", "bucket", "object_key", "size", "etag",
]


def object_records(events: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per delivery and payload record; with ``keep_empty`` also one, all NULL, for a delivery without records."""
    records = F.from_json("payload", NOTIFICATION_SCHEMA)["Records"]
    rec = events.select("message_id", "received_at", (F.explode_outer if keep_empty else F.explode)(records).alias("r"))
    event_time = F.coalesce(*[F.try_to_timestamp(F.col("r.eventTime"), F.lit(f)) for f in EVENT_TIME_FORMATS])
    return rec.select(
        "message_id", "received_at",
        event_time.alias("event_time"),
        F.col("r.eventName").alias("event_name"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.try_url_decode(F.col("r.s3.object.key")).alias("object_key"),
        F.col("r.s3.object.size").alias("size"),
        F.col("r.s3.object.eTag").alias("etag"),
        *([F.col("r").isNotNull().alias("is_record")] if keep_empty else []),
    )


def parse_notifications(events: DataFrame) -> DataFrame:
    """Each distinct notified record once, stamped with its notification's first receipt.

    Deliveries sharing a message_id are one notification; its received_at
    is the earliest delivery, with records or without.
    """
    first = F.min("received_at").over(Window.partitionBy("message_id"))
    return object_records(events.withColumn("received_at", first)).select(*PARSED_EVENT_COLUMNS).distinct()


def reconcile(listing: DataFrame, notified: DataFrame) -> DataFrame:
    """Keys present on exactly one side: listed without a notification or notified but not listed."""
    listed = listing.select("object_key", "landed_at").withColumn("listed", F.lit(True))
    seen = notified.select("object_key").where(F.col("object_key").isNotNull()).distinct() \
        .withColumn("notified", F.lit(True))
    both = listed.join(seen, "object_key", "full_outer")
    return both.where(F.col("listed").isNull() | F.col("notified").isNull()).select(
        "object_key",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("notified", F.lit(False)).alias("notified"),
        "landed_at")


def redelivered_files(listing: DataFrame, rows_per_file: DataFrame) -> DataFrame:
    """Content hashes held by two or more objects, with their extra flight rows.

    ``rows_per_file`` is (source_file, n): flight rows already counted per
    file, so only one row per file meets the listing.
    """
    w = Window.partitionBy("etag")
    files = listing.select("object_key", "etag", "landed_at").withColumns({
        "n_objects": F.count(F.lit(1)).over(w),
        "first_key": F.min_by("object_key", F.struct("landed_at", "object_key")).over(w),
    }).where(F.col("n_objects") >= 2)
    extra = files.join(rows_per_file, files["object_key"] == rows_per_file["source_file"], "left")
    return extra.groupBy("etag", "n_objects", "first_key").agg(
        F.array_sort(F.collect_list("object_key")).alias("object_keys"),
        F.coalesce(F.sum(F.when(F.col("object_key") != F.col("first_key"), F.col("n"))), F.lit(0))
        .cast("bigint").alias("extra_rows"))


def header_report(listing: DataFrame, used_columns: list[str]) -> DataFrame:
    """Files whose header differs from the most common header (ties: smallest text)."""
    counts = listing.groupBy("header_line").agg(F.count(F.lit(1)).alias("n"))
    # The standard header is one string: fetch it once and use it as a literal.
    standard = counts.select(F.min(F.struct(-F.col("n"), F.col("header_line"))).getField("header_line")).first()[0]
    cols = F.split(F.col("header_line"), ",", -1)
    std = F.split(F.lit(standard), ",", -1)
    used = F.array(*[F.lit(c) for c in used_columns])
    shared_here = F.filter(cols, lambda x: F.array_contains(std, x))
    shared_std = F.filter(std, lambda x: F.array_contains(cols, x))
    return listing.where(F.col("header_line") != F.lit(standard)).select(
        "object_key", "header_line",
        F.array_sort(F.filter(used, lambda x: ~F.array_contains(cols, x))).alias("missing_used"),
        F.filter(cols, lambda x: ~F.array_contains(std, x)).alias("added"),
        F.filter(std, lambda x: ~F.array_contains(cols, x)).alias("dropped"),
        (shared_here != shared_std).alias("reordered"))
