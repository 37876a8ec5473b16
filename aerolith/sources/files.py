"""Raw and lookup CSV files, and the Parquet gold sink.

Raw flight files are headered CSV at any depth under a landing folder.
Their layouts differ (columns missing, swapped or appended), and Spark's
CSV reader binds columns by position, so files are grouped by header and
each group is read with its own header as schema; the groups are then
combined by column name.  Headers come from a landing listing if there is
one; else a first pass over the files finds them.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.schema import LOOKUP_FILE_NAMES, LOOKUPS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "recursiveFileLookup": "true",
}


def _text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def literal(path: str) -> str:
    """``path`` with the characters escaped that Spark would take for a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_csv_layout(spark: SparkSession, paths: list[str], columns: list[str], multi_line: bool = True) -> DataFrame:
    """Read the files of exactly these names, which share one header; a file whose header differs fails the read."""
    options = {**CSV_OPTIONS, "multiLine": str(multi_line).lower()}
    return (spark.read.options(**options).schema(_text_schema(columns)).csv([literal(p) for p in paths])
            .withColumn("_path", F.col("_metadata.file_path")))


def relative_key(path: Column, root: str) -> Column:
    """A file's path below ``root``, from the URI-encoded path of its metadata."""
    # Decoding keeps a literal '+'.
    return path_below(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), root)


def path_below(path: Column, root: str) -> Column:
    """A file's path below ``root``; the default store adds its scheme and host to a plain root."""
    folder = root.rstrip("/").split("://", 1)[-1].removeprefix("file:")
    return F.regexp_extract(path, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?/*\Q" + folder.lstrip("/") + r"\E/(.*)$", 1)


def list_raw_files(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """(object_key, header_line) of every file under ``root``, or of ``keys`` there, that has a first line.

    Reads the files once as lines; each task passes on one line per file.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(literal(root) if keys is None else [literal(f"{root.rstrip('/')}/{k}") for k in keys]).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"), "value")
    # Ids rise within a task, and one task reads the whole first block of a file.
    first = lines.where("_start = 0").groupBy("_path").agg(F.min_by("value", "_id").alias("_line"))
    return first.select(relative_key(F.col("_path"), root).alias("object_key"),
                        F.ltrim("_line", F.lit("\ufeff")).alias("header_line"))


def read_raw_csv(spark: SparkSession, root: str, listing: DataFrame | None, columns: list[str],
                 multi_line: bool = True) -> DataFrame:
    """Every raw file under ``root`` as text fields bound by header name.

    ``listing`` has one row per file: ``object_key`` (path relative to
    ``root``) and ``header_line``; None reads every file that is there.
    Only the distinct layouts and their file names reach the driver; rows
    never do.  The result has ``source_file`` (the key) and ``columns``; a
    column absent from a file's header is NULL.

    ``multi_line`` (the default) parses quoted fields spanning line breaks,
    which makes every file one task.  Landing zones whose files never quote
    a line break can pass ``False`` so that Spark splits large files.
    """
    base = root.rstrip("/")
    by_layout: dict[str, list[str]] = defaultdict(list)
    listing = list_raw_files(spark, root) if listing is None else listing
    for row in listing.select("header_line", "object_key").toLocalIterator():
        by_layout[row["header_line"]].append(row["object_key"])
    parts = []
    for header, keys in by_layout.items():
        layout = next(csv.reader([header]))
        frame = read_csv_layout(spark, [f"{base}/{k}" for k in keys], layout, multi_line)
        for c in columns:
            if c not in layout:
                frame = frame.withColumn(c, F.lit(None).cast("string"))
        parts.append(frame.select("_path", *columns))
    if not parts:
        return spark.createDataFrame([], _text_schema(["source_file"] + columns))
    combined = reduce(lambda a, b: a.unionByName(b), parts)
    return combined.select(relative_key(F.col("_path"), base).alias("source_file"), *columns)


def read_lookup_csv(spark: SparkSession, path: str, name_header: str) -> DataFrame:
    """One headered lookup file as (code, name) text; empty fields read as NULL."""
    frame = spark.read.options(**{**CSV_OPTIONS, "enforceSchema": "false"}).schema(
        _text_schema(["Code", name_header])).csv(path)
    return frame.select(F.col("Code").alias("code"), F.col(name_header).alias("name"))


def read_lookup_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three lookups from their standard file names inside ``folder``."""
    base = folder.rstrip("/")
    return {which: read_lookup_csv(spark, f"{base}/{LOOKUP_FILE_NAMES[which]}", LOOKUPS[which][2])
            for which in LOOKUPS}


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder's contents with ``df`` as unpartitioned Parquet.

    Spark's commit protocol writes into a temporary area and moves finished
    files in at job commit, so readers never see partial files as data.
    """
    df.write.mode("overwrite").parquet(path)
