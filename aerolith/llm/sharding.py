"""Dealing records over weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.ordering import numbered
from aerolith.llm.words import text_or_empty
from aerolith.sources.tables import read_table

SHARDS = 24


def rendezvous_shard(key: str, weights: list[float]) -> Column:
    """The shard, 0 to len(weights) - 1, that wins the record with this key.

    Each shard draws an exponential waiting time from the hash of key and
    shard number, divided by its weight; the shortest wins.  Draws don't
    depend on each other, so one more shard only takes records into itself,
    and a shard's share of the keys follows its weight.  A NULL key hashes
    like a value of its own.
    """
    def wait(shard: int, weight: float) -> Column:
        spread = (F.pmod(F.xxhash64(F.lit("shard"), F.lit(shard), F.col(key)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.ln(spread) / weight).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[wait(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(records: DataFrame, key: str, weights: list[float], ties: list[str | Column]) -> DataFrame:
    """``records`` plus their ``shard`` and gapless ``slot`` in it.

    Records with equal keys land in one shard; ``ties`` fixes their order
    there.  Columns already named shard or slot are replaced.
    """
    placed = records.drop("shard", "slot").withColumn("shard", rendezvous_shard(key, weights))
    return numbered(placed, ["shard"], key, ties, "slot")


def write_shards(records: DataFrame, key: str, weights: list[float], path: str) -> None:
    """Write records as Parquet with one folder per shard; a shard may have several files."""
    records.drop("shard").withColumn("shard", rendezvous_shard(key, weights)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 24 equal ones, its slot there, and its shard if a 25th is added."""
    text = text_or_empty("text").cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = assign_shards(docs, "doc_id", [1.0] * SHARDS, ["text_crc32", "size"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                        rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)).alias("grown_shard"))
