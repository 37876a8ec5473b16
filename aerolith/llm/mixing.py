"""Mixing text sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.words import word_count
from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
DRAWS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources take ``weights`` in turn, in code point order with NULL last, and
    share the size of the whole corpus.  A target stops at ``max_repeats``
    times its source's size; what it cannot use goes to the other sources by
    weight.  Ordered by the share of the corpus at which each source is full,
    the full ones come first, so running sums find where they end.  The
    windows without a key see one row per source, never documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    full_first = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0)))
             / F.sum("_weight").over(onwards))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("_most", F.col("source_size") * max_repeats)
            .withColumn("_level", level)
            .withColumn("_full", F.col("_most") <= F.col("_level") * F.col("_weight"))
            .withColumn("_share", F.min(F.when(~F.col("_full"), F.struct(F.col("_most") / F.col("_weight"), "_level")))
                        .over(everything)["_level"])
            .select("source", "source_size",
                    F.when(F.col("_full"), F.col("_most")).otherwise(F.col("_share") * F.col("_weight"))
                    .cast("double").alias("target")))


def copies(key: str, rate: str | Column, draw: str | Column) -> Column:
    """floor(rate) copies and, with the probability of the fraction, one more.

    The draw depends on the document's key and the draw's number only.
    """
    rate = F.col(rate) if isinstance(rate, str) else rate
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(key), draw), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)


def mixing_rates(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                 draws: int = DRAWS) -> DataFrame:
    """(source, source_size, target, rate, draw): how often each source's documents are taken.

    A few large documents can move a small source off its target, so
    ``draws`` numbered draws are summed up per source in one pass and the one
    whose total lies nearest the target is used.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    rates = materialize(
        source_targets(sizes, weights, max_repeats)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))),
        "mix-rates")
    rated = sizes.join(bounded_broadcast(rates.withColumnRenamed("source", "_source")),
                       F.col("source").eqNullSafe(F.col("_source")))
    totals = rated.groupBy("source").agg(
        F.first("target").alias("target"),
        *[F.sum(F.col("size") * copies("doc_id", "rate", F.lit(i))).alias(f"_{i}") for i in range(draws)])
    missed = F.array(*[F.struct(F.abs(F.col(f"_{i}") - F.col("target")).alias("by"), F.lit(i).alias("draw"))
                       for i in range(draws)])
    best = totals.select(F.col("source").alias("_source"), F.array_min(missed)["draw"].alias("draw"))
    return materialize(rates.join(best, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"), "mix-draws")


def with_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with their source's source_size, target and rate, and their number of ``copies``.

    Needs doc_id, source and text; columns of ``docs`` with one of the added
    names are replaced.  NULL and empty texts have size 0, a source without
    words has target 0 and is left out, and repeated rows are drawn alike.
    The sources' table is joined by broadcast after a check of its size.
    """
    added = ["source_size", "target", "rate", "draw", "copies"]
    rates = mixing_rates(docs, weights, max_repeats).withColumnRenamed("source", "_source")
    joined = docs.drop(*added).join(bounded_broadcast(rates), F.col("source").eqNullSafe(F.col("_source")))
    return joined.withColumn("copies", copies("doc_id", "rate", F.col("draw"))).drop("_source", "draw")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: each document as often as its source's rate says, with the columns of ``docs``."""
    names = [F.col(f"_doc.`{c}`") for c in docs.columns]
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_doc"))
    return (with_copies(packed, weights, max_repeats).where("copies > 0")
            .select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*names))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mixture takes from each document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return (with_copies(docs).withColumn("size", word_count("text"))
            .select("doc_id", "size", F.col("source_size").cast("long"), "target",
                    (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies"))
