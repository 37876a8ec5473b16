"""Gapless numbering of rows, within groups or over the whole table, however large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.session import bounded_broadcast, materialize


def numbered(rows: DataFrame, groups: list[str], key: str, ties: list[str | Column], name: str,
             blocks: int = 1024) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2, ... without gaps inside each group.

    A window over a whole group would sort a hot group in one task.  Each
    group is therefore split into ``blocks`` by a hash of ``key``; rows are
    numbered inside their block and shifted by the sizes of the blocks before
    it.  The sizes need only ``groups`` and ``key``, so a column-pruned scan
    of the input yields them.  ``ties`` orders rows that share a key.
    """
    split = rows.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    before = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (split.groupBy(*groups, "_block").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*groups, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*groups, "_block").orderBy(key, *ties)
    return (split.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, [*groups, "_block"])
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_block", "_start", "_place"))


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` plus ``name``: 1, 2, 3, ... in the given order over all rows.

    Rows are sorted in parts over the whole cluster and stored; each part's
    numbers start after the sizes of the parts before it.
    """
    stored = materialize(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    # The id holds the sorted part in its upper bits and the place in it below.
    stored = stored.withColumn("_part", F.shiftright("_at", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(bounded_broadcast(starts), "_part").withColumn(name, F.col("_start") + place + 1).drop("_at", "_part", "_start")
