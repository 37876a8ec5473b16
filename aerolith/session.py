"""Session-level helpers: the shared working folder and small-side checks."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Largest row count a join side may have to be shipped to every executor.
# Lookups and per-key statistics are far below it; anything above it is
# joined with a shuffle instead (where AQE can still split skewed keys).
BROADCAST_ROW_LIMIT = 1_000_000

# Frees the shuffle files of a query when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Working copies made by this process.
_made: list[str] = []


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a local-mode session that names none (a test, a laptop) gets a
    private folder; a cluster session without one is refused, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="aerolith-ckpt-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def release_work(spark: SparkSession) -> None:
    """Delete the working copies that this process has made; frames that read them are void afterwards."""
    path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    while _made:
        path = path_type(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting at most ``max_rows`` rows.

    The count runs in all tasks at once.  A larger side is returned unmarked,
    so the planner falls back to a shuffle join.
    """
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    log.info("join side has %d rows; not broadcasting", n)
    return df


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Spark SQL settings for the queries run inside; the session's own come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` does, but computes the plan a
    single time (a reliable checkpoint of an unpersisted Dataset computes it
    twice), and the copy survives the loss of any executor.  The shuffle files
    behind it are freed at once, so a job of many steps holds those of one.
    """
    path = work_dir(df.sparkSession, label)
    _made.append(path)
    with settings(df.sparkSession, FREE_SHUFFLES):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The state of an iterative algorithm, stored between rounds."""
    return materialize(df, "state")


def bounded_broadcast_all(frames: dict[str, DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> dict[str, DataFrame]:
    """``bounded_broadcast`` for several small sides, checked together in one job."""
    tagged = [df.select(F.lit(name).alias("_side")).limit(max_rows + 1) for name, df in frames.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionAll(t)
    sizes = {r["_side"]: r["n"] for r in union.groupBy("_side").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = {}
    for name, df in frames.items():
        if sizes.get(name, 0) <= max_rows:
            out[name] = F.broadcast(df)
        else:
            log.info("join side %s has more than %d rows; not broadcasting", name, max_rows)
            out[name] = df
    return out
