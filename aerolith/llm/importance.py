"""Drawing the documents that most resemble a target collection.

Words are counted in hashed buckets over all documents and over the target.
A document's weight adds up how much more common its words are in the target;
seeded noise turns the best scores into a random draw by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.ordering import ranked
from aerolith.llm.text_arrays import Texts, pieces
from aerolith.session import materialize
from aerolith.sources.tables import read_table

BUCKETS = 10_000
PERCENT = 10
MIN_WORDS = 20
SEED = 2024
# Keys drawn as pivots in each round of the selection.
PIVOTS = 24
# ASCII bytes that are neither digits nor letters stand between words.
BETWEEN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word of the texts, A to Z in lower case."""
    texts = Texts(column, lower=True)
    start, end = texts.words(BETWEEN)
    return texts.of(start), texts.span_crcs(start, end) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall into each bucket; a task passes on one row per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch):
                total += np.bincount(word_buckets(piece["text"], buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row["bucket"]] = row["n"]
    return found


def bucket_gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word of each bucket adds to a weight: 1000 times the logarithm of its smoothed ratio of shares."""
    size, s_all, t_all = len(everywhere), int(everywhere.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for s, t in zip(everywhere.tolist(), target.tolist(), strict=True)], np.int64)


def score_documents(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score): words, weight, and weight plus seeded noise, of each document.

    ``docs`` needs doc_id and text, ``target`` text.  NULL and empty texts have
    no words and weight 0.  The noise follows from the seed and doc_id alone.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                row, bucket = word_buckets(piece["text"], buckets)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(piece)))])
                sums = np.concatenate([[0], np.cumsum(gains[bucket])])[ends]
                yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(np.diff(ends)), pa.array(np.diff(sums))],
                                                 ["doc_id", "n_features", "weight"])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_features long, weight long").withColumn("score", F.col("weight") + noise)


def place() -> Column:
    """doc_id; a row without one comes before all others of its score."""
    return F.coalesce(F.col("doc_id"), F.lit(-1 << 63))


def after(key: tuple[int, int]) -> Column:
    """Whether a row comes after ``key`` by falling score and then rising doc_id."""
    return (F.col("score") < key[0]) | (F.col("score") == key[0]) & (place() > key[1])


def at(key: tuple[int, int]) -> Column:
    return (F.col("score") == key[0]) & (place() == key[1])


def nth_key(keys: DataFrame, n: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The n-th of all (score, doc_id), by falling score and then rising doc_id.

    Each round draws pivots among the keys still in question, counts exactly
    how many keys come before, at and after each of them, and so narrows the
    range by about their number.  Only pivots and counts reach the driver.
    """
    inside, low, high, turn = keys, None, None, 0
    while True:
        drawn = inside.orderBy(F.xxhash64("score", place(), F.lit(turn))).limit(pivots).select("score", place().alias("doc_id"))
        drawn = sorted({(r["score"], r["doc_id"]) for r in drawn.collect()}, key=lambda k: (-k[0], k[1]))
        counts = keys.select(F.count(F.lit(1)), *[F.count_if(test(k)) for k in drawn for test in (at, after)]).first()
        for key, equal, later in zip(drawn, counts[1::2], counts[2::2], strict=True):
            if n <= counts[0] - later - equal:
                high = key
                break
            if n <= counts[0] - later:
                return key
            low = key
        inside = keys
        if low:
            inside = inside.where(after(low))
        if high:
            inside = inside.where(~after(high) & ~at(high))
        turn += 1


def draw(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` plus rank: 1, 2, 3, ... for the drawn rows by falling score, NULL for all others.

    Of the rows with at least ``min_words`` words, ``percent`` of a hundred are
    drawn, rounded down; ties go to the smaller doc_id, then to either row.
    Only drawn rows are sorted.
    """
    scored = materialize(scored, "scores")
    able = F.col("n_features") >= min_words
    keys = scored.where(able).select("score", "doc_id")
    n = keys.count() * percent // 100
    if n == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    first = able & ~after(nth_key(keys, n))
    winners = ranked(scored.where(first), [F.desc("score"), F.asc("doc_id")], "rank")
    winners = winners.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return winners.unionByName(scored.where(~first).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """The drawn rows of ``docs``, whose words resemble those of ``target``."""
    drawn = draw(score_documents(docs, target), percent, min_words).where("rank IS NOT NULL")
    return docs.join(drawn.select(F.col("doc_id").alias("_drawn")).distinct(), F.col("doc_id") == F.col("_drawn"), "left_semi")


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document against the benchmark texts."""
    return draw(score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")))
