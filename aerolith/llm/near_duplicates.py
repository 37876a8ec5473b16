"""Groups of near-duplicate documents from bottom-k sketches.

One hash function orders the runs of words ("shingles") of every text; the
smallest values are its sketch.  Documents that share a rare value of their
sketches are candidates, the sketches' union estimates their similarity, and
the full sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.text_arrays import Texts, mixed, pieces, windows
from aerolith.operators.graph import component_labels
from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH = 64
# Lists of up to this many documents are compared pair by pair, longer ones in blocks
# of about so many documents and values of each.
SHORT_LIST = 32
BLOCK_SETS = 1000
BLOCK_VALUES = 1024
# Values that more sets of a block share are counted by matrix products.
OFTEN = 32
# Standard deviations of an estimate that are allowed for before a pair is given up.
CAUTION = 5
_ROW_BITS = 14


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of ``size`` words; a text with fewer words is one run."""
    start, end = texts.words()
    row, words = texts.of(start), texts.span_hashes(start, end)
    first, hashes = windows(words, row, size)
    rows, found = [row[first]], [hashes]
    counts = np.bincount(row, minlength=len(texts))
    for n in range(1, size):
        short = counts[row] == n
        first, hashes = windows(words[short], row[short], n)
        rows.append(row[short][first])
        found.append(mixed(hashes + np.uint64(n)))
    return np.concatenate(rows), np.concatenate(found)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_hash, n, a, b, sketch): size, identity and smallest values of each text's set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows, hashes = shingles(Texts(piece["text"], lower=True), size)
                n_rows = len(piece)
                # The row in the top bits makes one sort find and order every text's distinct values.
                values = np.sort(rows.astype(np.uint64) << np.uint64(64 - _ROW_BITS) | hashes >> np.uint64(_ROW_BITS))
                values = values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
                row = (values >> np.uint64(64 - _ROW_BITS)).astype(np.int64)
                value = values & np.uint64((1 << 64 - _ROW_BITS) - 1)
                n = np.bincount(row, minlength=n_rows)
                start = np.concatenate([[0], np.cumsum(n)])
                place = np.arange(len(row)) - start[row]
                kept = place < SKETCH
                totals = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(value ^ np.uint64(salt)), dtype=np.uint64)])
                          for salt in (0x5BD1E995, 0x1B873593)]
                a, b = ((t[start[1:]] - t[start[:-1]]).view(np.int64) for t in totals)
                ends = np.concatenate([[0], np.cumsum(np.minimum(n, SKETCH))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], piece["text_hash"], pa.array(n.astype(np.int64)), pa.array(a), pa.array(b),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(value[kept].astype(np.int64)))],
                    ["doc_id", "text_hash", "n", "a", "b", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        sketch, "doc_id long, text_hash long, n long, a long, b long, sketch array<long>")


def rare_values(sets: DataFrame, percent: int) -> DataFrame:
    """(key, set, n, rank): the sketch values through which each set must meet a similar one.

    Two sketches of similar sets share at least ``need`` values, so they also
    share one of their rarest size - need + 1.  Values that no other sketch
    holds use up these places first: a set with enough of them has no partner.
    ``rank`` counts them, so the most typical set of a group has the lowest.
    """
    t = percent / 100
    need = math.floor(SKETCH * t - CAUTION * math.sqrt(SKETCH * t * (1 - t)))
    values = sets.select("set", "n", F.size("sketch").alias("_size"), F.explode("sketch").alias("key"))
    common = values.groupBy("key").agg(F.count(F.lit(1)).alias("_df")).where("_df > 1")
    places = F.col("_size") - F.when(F.col("n") <= t * SKETCH, F.ceil(F.col("n") * percent / 100)).otherwise(need) + 1
    held = (values.join(common, "key").groupBy("set", "n", "_size")
            .agg(F.array_sort(F.collect_list(F.struct("_df", "key"))).alias("_held"))
            .withColumn("rank", F.col("_size") - F.size("_held"))
            .withColumn("_left", places - F.col("rank")).where("_left > 0"))
    rarest = F.slice("_held", F.lit(1), F.col("_left").cast("int"))
    return held.select(F.explode(F.transform(rarest, lambda x: x["key"])).alias("key"), "set", "n", "rank")


def candidates(lists: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs from lists of up to SHORT_LIST documents, from (key, set, n).

    The pairs' sizes must allow the similarity.
    """
    short = lists.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("n", "set"))).alias("_all"))
    return (short.select("_all", F.posexplode("_all").alias("_i", "_x"))
            .select("_x", F.explode(F.slice("_all", F.col("_i") + 2, F.lit(SHORT_LIST))).alias("_y"))
            .where(F.col("_y.n") * percent <= F.col("_x.n") * 100)
            .select(F.least("_x.set", "_y.set").alias("a"), F.greatest("_x.set", "_y.set").alias("b")).distinct())


def estimated(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity, estimated on the union of their sketches, may reach ``percent``."""
    t = percent / 100
    low = t - CAUTION * math.sqrt(t * (1 - t) / SKETCH)
    sketch = sets.select("set", "sketch")
    union = F.slice(F.array_sort(F.array_union("_a", "_b")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("_a", "_b")))
    return pairs.join(sketch.toDF("a", "_a"), "a").join(sketch.toDF("b", "_b"), "b").where(both >= low * F.size(union)).select("a", "b")


def full_sets(wanted: DataFrame, sets: DataFrame, docs: DataFrame, size: int, sampled: bool = False) -> DataFrame:
    """(set, values) of the sets in ``wanted``, from their texts.

    With ``sampled``, a set keeps the values in the lower part of the hash
    range that its size band shares, about BLOCK_VALUES of them at most.
    """
    names = sets.select("set", "doc_id", "text_hash").join(bounded_broadcast(wanted), "set")
    texts = docs.withColumn("text_hash", F.xxhash64("text")).join(bounded_broadcast(names), ["doc_id", "text_hash"])

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows, hashes = shingles(Texts(piece["text"], lower=True), size)
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                new = np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])[: len(rows)]
                rows, hashes = rows[new], hashes[new]
                if sampled:
                    band = size_band(np.bincount(rows, minlength=len(piece)))
                    kept = hashes >> np.uint64(11) < (sampled_share(band) * (1 << 53)).astype(np.uint64)[rows]
                    rows, hashes = rows[kept], hashes[kept]
                ends = np.searchsorted(rows, np.arange(len(piece) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece["set"], pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))], ["set", "values"])

    return texts.dropDuplicates(["set"]).select("set", "text").mapInArrow(values, "set long, values array<long>")


def linked(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets are similar."""
    full = materialize(full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), sets, docs, size), "near-sets")
    both = F.size(F.array_intersect("_a", "_b"))
    return pairs.join(full.toDF("a", "_a"), "a").join(full.toDF("b", "_b"), "b").where(
        100 * both >= percent * (F.size("_a") + F.size("_b") - both)).select("a", "b")


def size_band(n: np.ndarray) -> np.ndarray:
    """Similar sets lie in the same or in neighbouring bands."""
    return np.frexp(n.astype(float))[1]


def sampled_share(band: np.ndarray) -> np.ndarray:
    """The share of the hash range in which sets of a band keep their values."""
    return np.minimum(1.0, BLOCK_VALUES / 2.0**band)


def common_counts(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` sets share (above the diagonal), from (row, value) without repeats."""
    order = np.lexsort((rows, values))
    rows, values = rows[order], values[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    held = np.diff(np.append(starts, len(values)))
    often = np.repeat(held > OFTEN, held)
    # Values that few sets hold give their pairs one distance in the list after the other.
    out = np.zeros(n * n, np.float32)
    r, v = rows[~often].astype(np.int64), values[~often]
    for step in range(1, min(OFTEN, len(v))):
        same = v[step:] == v[:-step]
        if not same.any():
            break
        out += np.bincount(r[:-step][same] * n + r[step:][same], minlength=n * n).astype(np.float32)
    out = out.reshape(n, n)
    # The others make a matrix of sets and values, multiplied in slices.
    column = np.repeat(np.cumsum(held > OFTEN) - 1, held)[often]
    r = rows[often]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        table = np.zeros((n, 4096), np.float32)
        table[r[part], column[part] - first] = 1
        out += table @ table.T
    return np.triu(out, 1)


def forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tree, a, b): the connected part of each node, and links that hold the parts together, from a symmetric matrix."""
    tree = np.arange(len(near))
    open_, links = near.any(axis=1), []
    while open_.any():
        start = int(open_.argmax())
        front, open_[start] = np.array([start]), False
        while len(front):
            reached = near[front] & open_
            new = np.flatnonzero(reached.any(axis=0))
            links.append(np.stack([front[reached[:, new].argmax(axis=0)], new]))
            tree[new], open_[new] = start, False
            front = new
    a, b = np.concatenate(links, axis=1) if links else np.zeros((2, 0), int)
    return tree, a, b


def block_pairs(percent: int) -> Callable[[pa.Table], pa.Table]:
    """For two blocks of one list, (a, b): pairs to compare in full so that no link between unconnected sets is lost.

    Similar sets are joined to trees, which takes one pair less than there are
    sets.  Where sets are sampled, pairs too close to call are added if they
    would join two trees.
    """
    t = percent / 100

    def compare(group: pa.Table) -> pa.Table:
        names, n, label, block = (np.asarray(group[c]) for c in ("set", "n", "group", "block"))
        band, size = size_band(n), len(names)
        values = group["values"].combine_chunks()
        held = np.asarray(pc.list_value_length(values))
        rows, flat = np.repeat(np.arange(size), held), np.asarray(values.flatten())
        low, i, j = int(group["band"][0].as_py()), int(group["i"][0].as_py()), int(group["j"][0].as_py())
        sure, maybe = np.zeros((size, size), bool), np.zeros((size, size), bool)
        # Pairs within the lower band, then those with a set of the next one, which keeps a smaller share of values.
        for upper in (low, low + 1):
            if not ((band == low).any() and (band == upper).any()):
                continue
            share = float(sampled_share(np.array(upper)))
            kept = (flat.view(np.uint64) >> np.uint64(11) < np.uint64(share * (1 << 53))) & (band[rows] <= upper)
            common = common_counts(rows[kept], flat[kept], size)
            own = np.bincount(rows[kept], minlength=size)
            union = own[:, None] + own - common
            asked = np.maximum(band[:, None], band) == upper
            asked &= np.minimum(band[:, None], band) == low
            asked &= label[:, None] != label
            if i != j:
                asked &= block[:, None] != block
            slack = 0.0 if share == 1 else CAUTION * np.sqrt(t * (1 - t) / np.maximum(union, 1))
            sure |= asked & (common > 0) & (100 * common >= (percent + 100 * slack) * union)
            if share < 1:
                maybe |= asked & (common >= (t - slack) * union) & np.triu(np.ones((size, size), bool), 1)
        tree, a, b = forest(sure | sure.T)
        c, d = np.nonzero(maybe & (tree[:, None] != tree))
        a, b = names[np.concatenate([a, c])], names[np.concatenate([b, d])]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return compare


def long_list_pairs(lists: DataFrame, labels: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): pairs from longer lists that join what ``labels`` (set, group) leaves apart.

    Lists with the same most typical member (lowest rank) are one.  Its members are dealt to
    blocks of bounded size, and each two blocks meet in one task, so no
    task holds a whole list and no list yields all its pairs.
    """
    hub = lists.groupBy("key").agg(F.min(F.struct("rank", "set"))["set"].alias("hub"))
    members = lists.join(hub, "key").select("hub", "set", "n").distinct().join(labels, "set", "left").withColumn("group", F.coalesce("group", "set"))
    apart = members.groupBy("hub").agg(F.count(F.lit(1)).alias("_m"), (F.min("group") < F.max("group")).alias("_open")).where("_open")
    members = materialize(members.join(apart, "hub").withColumn("_blocks", F.ceil(F.col("_m") / BLOCK_SETS).cast("int")), "near-lists")
    values = full_sets(members.select("set").distinct(), sets, docs, size, sampled=True)
    block = F.pmod(F.xxhash64("set"), F.col("_blocks")).cast("int")
    band = (F.floor(F.log2("n")) + 1).cast("int")
    met = members.withColumn("block", block).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    met = met.withColumn("band", F.explode(F.array(band, band - 1))).select(
        "hub", "set", "n", "group", "block", "band", F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"))
    return met.join(values, "set").groupBy("hub", "band", "i", "j").applyInArrow(block_pairs(percent), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each document.

    Needs doc_id and text.  Two documents are linked if their sets of
    ``size``-word runs, A to Z in lower case, have at least ``percent`` of
    their union in common.  component_id is the smallest doc_id that links
    lead to.  A text with fewer words is one run; NULL, empty and blank texts
    have none and stay alone.  Rows that repeat a doc_id keep one row each.

    Equal sets are compared once.  Documents that share a rare value of their
    sketches form a list.  Short lists are compared pair by pair, longer ones
    in blocks that pass on only what joins groups.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(sketches(docs, size).withColumn("row", F.monotonically_increasing_id()), "near-sketches")
    identity = ["a", "b", "n"]
    first = F.min(F.struct("row", "doc_id", "text_hash")).alias("_first")
    classes = found.where("n > 0").groupBy(*identity).agg(first, F.min("doc_id").alias("smallest"))
    classes = materialize(classes.select(*identity, F.col("_first.row").alias("set"), "_first.doc_id", "_first.text_hash", "smallest"),
                          "near-classes")
    sets = materialize(classes.select("set", "doc_id", "text_hash", "n").join(
        found.select(F.col("row").alias("set"), "sketch"), "set"), "near-sets")

    lists = materialize(rare_values(sets, percent), "near-keys")
    sized = lists.groupBy("key").agg(F.count(F.lit(1)).alias("_m")).where("_m > 1")
    lists = lists.join(sized, "key")
    likely = materialize(estimated(candidates(lists.where(F.col("_m") <= SHORT_LIST), percent), sets, percent), "near-likely")
    links = materialize(linked(likely, sets, docs, size, percent), "near-links")
    labels = component_labels(links.toDF("src", "dst")).toDF("set", "group")
    further = materialize(long_list_pairs(lists.where(F.col("_m") > SHORT_LIST), labels, sets, docs, size, percent), "near-further")
    links = links.unionAll(linked(further, sets, docs, size, percent))
    labels = materialize(component_labels(links.toDF("src", "dst")), "near-labels")

    grouped = classes.join(labels.toDF("set", "_group"), "set", "left").withColumn("_group", F.coalesce("_group", "set"))
    smallest = grouped.groupBy("_group").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "_group").select(*identity, "component_id")
    return (found.select("doc_id", *identity).join(named, identity, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id; one row per doc_id."""
    kept = near_duplicate_groups(docs, size, percent).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.dropDuplicates(["doc_id"]).join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word runs at 85 percent similarity."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=3, percent=85)
