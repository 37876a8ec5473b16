"""Structured Streaming jobs over arriving raw flight rows and notifications.

All jobs read a file stream with a declared schema and keep progress and
aggregation state in a checkpoint folder, so a stopped query resumes
without losing or double-counting a row.  No watermark is set: late rows
(files landing months after their flights) must still update their own
month, so group state is kept for every group.  That state grows with
months x routes x carriers, not with flights.

Results are written in ``foreachBatch`` as full overwrites, which makes a
replayed batch after a crash harmless; the notification log is appended by
Spark's file sink, which keeps each batch once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aerolith.functions.dates import utc_date
from aerolith.operators.aggregate import add_totals, additive_totals, aggregate, gold_measures, measures_of_totals
from aerolith.operators.enrich import attach_names
from aerolith.operators.landing import PARSED_EVENT_COLUMNS, object_records
from aerolith.operators.prepare import prepare_flights
from aerolith.plans.publish import publish
from aerolith.plans.reports import carrier_monthly_on_time
from aerolith.schema import CUSTOMERS_COLUMNS, GOLD_DATABASE, GROUP_KEYS, USED_COLUMNS
from aerolith.sources.files import list_raw_files, overwrite_parquet, path_below, read_raw_csv


def _start(frame: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool = True) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_gold_stream(spark: SparkSession, rows: DataFrame, lookups: Callable[[], dict[str, DataFrame]],
                      gold_root: str, checkpoint: str, database: str = GOLD_DATABASE,
                      db_location: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep both gold tables current as raw rows arrive.

    ``rows`` is a streaming DataFrame of raw flight rows; ``lookups`` is
    called at every batch, so lookup edits are picked up by the next batch.
    The running aggregate (one row per group) is kept in the checkpoint;
    every batch joins names onto it and republishes both tables.
    """
    groups = aggregate(prepare_flights(rows), GROUP_KEYS, gold_measures())

    def sink(batch: DataFrame, batch_id: int) -> None:
        customers = attach_names(batch, lookups()).select(*CUSTOMERS_COLUMNS)
        publish(customers, gold_root, batch.sparkSession, database, db_location)

    return _start(groups, "complete", sink, checkpoint, available_now)


def start_carrier_month_stream(rows: DataFrame, out_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Carrier-month punctuality kept current, late rows updating their own month."""
    result = carrier_monthly_on_time(prepare_flights(rows))

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_parquet(batch, out_path)

    return _start(result, "complete", sink, checkpoint, available_now)


def start_landed_per_day_stream(rows: DataFrame, read_listing: Callable[[SparkSession], DataFrame], out_path: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Files and rows landed per UTC day, from the listing's landing time of each row's file.

    State is one counter per file.  Every batch reads the listing anew, so a
    file that is listed after its rows came moves to its day then.
    """
    per_file = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        landed = read_listing(batch.sparkSession).select(
            F.col("object_key").alias("source_file"), utc_date(F.col("landed_at")).alias("landed_day"))
        files = batch.join(landed, "source_file", "left").groupBy("landed_day", "source_file").agg(F.sum("n").alias("n"))
        days = files.groupBy("landed_day").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"))
        overwrite_parquet(days, out_path)

    return _start(per_file, "complete", sink, checkpoint, available_now)


def first_seen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New records of one notification, stamped with its first receipt; the state holds that time and the records seen."""
    rows = pd.concat(list(parts), ignore_index=True)
    first, seen = state.get if state.exists else (None, [])
    first = rows["received_at"].min() if first is None else first
    known = set(seen)
    new = rows[rows["is_record"] & ~rows["record"].isin(known)].drop_duplicates("record").assign(received_at=first)
    state.update((first, [*seen, *new["record"]]))
    yield new[PARSED_EVENT_COLUMNS]


def start_notification_stream(events: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append each notified record once to the Parquet folder ``out_path``, however often or late it is redelivered.

    Notifications come in the order of their receipt.  State is kept per
    notification: its first receipt, with records or without, and a digest of each record.
    """
    rows = object_records(events, keep_empty=True)
    record = F.md5(F.to_json(F.struct(*[c for c in PARSED_EVENT_COLUMNS if c != "received_at"])))
    new = rows.withColumn("record", record).withColumn("size", F.col("size").cast("string")).groupBy("message_id").applyInPandasWithState(
        first_seen, "message_id string, received_at timestamp, event_time timestamp, event_name string, bucket string, object_key string, "
        "size string, etag string", "first timestamp, seen array<string>", "append", GroupStateTimeout.NoTimeout)
    writer = (new.withColumn("size", F.col("size").cast("bigint")).writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_csv_gold_stream(spark: SparkSession, raw_folder: str, lookups: Callable[[], dict[str, DataFrame]], gold_root: str,
                          checkpoint: str, totals: str, database: str = GOLD_DATABASE, db_location: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Keep both gold tables current as CSV files of any layout arrive at any depth of ``raw_folder``.

    The stream is one of file names; each batch reads its own files by their
    headers and adds their counts and sums to those of all files before.
    The folder ``totals`` holds them for the last two batches, in turns, so a batch that
    is replayed starts from the same totals again and counts no file twice.
    """
    names = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("recursiveFileLookup", "true").load(raw_folder).select("path"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keys = [r["key"] for r in batch.select(path_below(F.col("path"), raw_folder).alias("key")).toLocalIterator()]
        if not keys:
            return
        rows = read_raw_csv(session, raw_folder, list_raw_files(session, raw_folder, keys), USED_COLUMNS)
        new = additive_totals(prepare_flights(rows))
        if batch_id:
            new = add_totals(new.unionByName(session.read.parquet(f"{totals}/{(batch_id - 1) % 2}")))
        overwrite_parquet(new, f"{totals}/{batch_id % 2}")
        groups = measures_of_totals(session.read.parquet(f"{totals}/{batch_id % 2}"))
        publish(attach_names(groups, lookups()).select(*CUSTOMERS_COLUMNS), gold_root, session, database, db_location)

    return _start(names, "append", sink, checkpoint, available_now)
