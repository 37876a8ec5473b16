"""Removing lines that several documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.words import WHITE_SPACE, ascii_lower, text_or_empty
from aerolith.sources.tables import read_table

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus n_lines and n_dropped.

    Lines are compared without surrounding white space and with A to Z in
    lower case.  One of at least ``min_chars`` characters that occurs in at
    least ``min_documents`` documents stays only in the smallest doc_id that
    holds it, there in every place.  NULL and empty texts are one empty line.
    A row without doc_id keeps all its lines and doesn't count as a holder;
    rows that repeat a doc_id are one document.

    Lines travel as two 64-bit hashes, and a line found in a large share of
    all documents is first counted within each task.  The texts themselves are shuffled
    once, to meet the positions that they lose.
    """
    added = ["n_lines", "n_dropped"]
    docs = docs.drop(*added).withColumn("text", text_or_empty("text")).withColumn("_text", F.xxhash64("text"))
    lines = F.split("text", "\n", -1)
    found = (docs.select("doc_id", "_text", F.posexplode(lines).alias("_at", "_line"))
             .withColumn("_line", F.btrim("_line", F.lit(WHITE_SPACE)))
             .where(F.char_length("_line") >= min_chars)
             .withColumn("_line", ascii_lower(F.col("_line")))
             .select("doc_id", "_text", "_at", F.xxhash64("_line").alias("_a"), F.xxhash64(F.lit(1), "_line").alias("_b")))
    shared = (found.groupBy("_a", "_b").agg(F.min("doc_id").alias("_first"), F.count_distinct("doc_id").alias("_n"))
              .where(F.col("_n") >= min_documents).drop("_n"))
    lost = (found.join(shared, ["_a", "_b"]).where(F.col("doc_id") != F.col("_first"))
            .groupBy("doc_id", "_text").agg(F.collect_set("_at").alias("_lost")))
    places = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), F.col("_lost"))
    kept = F.array_join(F.transform(places, lambda i: F.col("_lines")[i]), "\n")
    return (docs.join(lost, ["doc_id", "_text"], "left")
            .withColumn("_lines", lines)
            .withColumn("n_lines", F.size("_lines"))
            .withColumn("text", F.when(F.col("_lost").isNull(), F.col("text")).otherwise(kept))
            .withColumn("n_dropped", F.coalesce(F.size("_lost"), F.lit(0)))
            .drop("_text", "_lines", "_lost"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines found and dropped per document, and a digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
