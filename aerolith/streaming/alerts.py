"""Alerts on raw files for which no creation notification arrives in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.operators.landing import object_records

ALLOWED_MINUTES = 60
# Rows may arrive this much later than others of a later time.
DISORDER = "1 minute"


def unannounced_files(files: DataFrame, events: DataFrame, minutes: int = ALLOWED_MINUTES) -> DataFrame:
    """(object_key, landed_at, deadline) of files without a creation notice received by their deadline.

    ``files`` and ``events`` are streams of the listing and of notifications.
    State holds only files and notices of about the last ``minutes``; a file is judged
    once both streams have passed its deadline.
    """
    notices = object_records(events.withWatermark("received_at", DISORDER)).where("event_name LIKE 'ObjectCreated:%'").select(
        F.col("object_key").alias("_key"), "received_at")
    listed = files.select("object_key", "landed_at").withWatermark("landed_at", DISORDER)
    deadline = F.col("landed_at") + F.expr(f"INTERVAL {minutes} MINUTES")
    in_time = (F.col("object_key") == F.col("_key")) & (F.col("received_at") >= F.col("landed_at")) & (F.col("received_at") <= deadline)
    return listed.join(notices, in_time, "left").where("_key IS NULL").select("object_key", "landed_at", deadline.alias("deadline"))


def start_unannounced_stream(files: DataFrame, events: DataFrame, out_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append each alert once to the Parquet folder ``out_path``."""
    writer = unannounced_files(files, events).writeStream.format("parquet").outputMode("append").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
