"""Removing long passages that documents share, byte by byte.

All strings of the wanted length that lie next to each other and have the same
anchor, the smallest hash of the short strings inside them, form a run.  Equal strings
have equal anchors, so they can only stand in runs of one anchor.  The first step
finds runs that an earlier document holds as a whole.  Only anchors that are
left with different runs of several documents go on to the second step,
which gets the bytes of these runs and compares their strings one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.text_arrays import PIECE_BYTES, Texts, mixed, pieces
from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_table

MIN_BYTES = 50
# Bytes of text whose strings are compared in one group, and the least number of groups.
GROUP_BYTES = 8 << 20
LEAST_GROUPS = 256
# Runs dealt to the groups at a time: with fewer, the rows get short and pack badly.
RUNS_AT_ONCE = 1 << 18
RUNS = "bucket int, anchors binary, contents binary, docs binary, starts binary, sizes binary"
FOUND = "doc_id long, gone binary, open binary"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def anchored_runs(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, anchor) of runs of string starts that share an anchor.

    The anchor of a string of ``size`` bytes is the smallest hash of the
    strings of half its length inside it, so equal strings have equal anchors.
    """
    n, part = len(texts.bytes), size // 2
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(n - part + 1)
    anchor = np.zeros(n + 1, np.uint64)
    anchor[: n - size + 1] = sliding_min(texts.span_hashes(start, start + part) | np.uint64(1), size - part + 1)
    # Strings that would run past the end of their text have none.
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, np.maximum(texts.at[:-1], texts.at[1:] - size + 1), 1)
    np.add.at(change, texts.at[1:], -1)
    anchor[np.cumsum(change) > 0] = 0
    anchor[n] = 0
    edge = np.ones(n + 1, bool)
    edge[1:] = anchor[1:] != anchor[:-1]
    edge[texts.at] = True
    runs = np.flatnonzero(edge)
    length = np.diff(np.append(runs, n + 1))
    full = anchor[runs] > 0
    return runs[full], length[full], anchor[runs[full]]


def gathered(parts: Iterator[tuple[np.ndarray, ...]], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of consecutive parts together, at least ``least`` at a time but for the last ones."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= least:
            yield tuple(np.concatenate(column) for column in zip(*held, strict=True))
            held, n = [], 0
    if n:
        yield tuple(np.concatenate(column) for column in zip(*held, strict=True))


def dealt(anchor: np.ndarray, contents: np.ndarray, docs: np.ndarray, start: np.ndarray, size: np.ndarray, buckets: int, width: int = 0) -> pa.RecordBatch:
    """One row per bucket with its runs.

    ``contents`` has one hash for each run, or, with strings of ``width`` bytes, all bytes of each run.
    """
    bucket = (mixed(anchor.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, size = bucket[order], size.astype(np.int32)
    if width:
        n_bytes = size.astype(np.int64) + width - 1
        contents = contents[every_start(np.stack([np.cumsum(n_bytes) - n_bytes, n_bytes], axis=1)[order])]
        at = np.concatenate([[0], np.cumsum(n_bytes[order])])
    else:
        contents, at = contents[order], np.arange(len(order) + 1)
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    columns = [pa.array([by_place(x[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())
               for x, ends in ((anchor[order], cuts), (contents, at[cuts]), (docs.astype(np.int64)[order], cuts),
                               (start.astype(np.int32)[order], cuts), (size[order], cuts))]
    return pa.RecordBatch.from_arrays([pa.array(bucket[cuts[:-1]]), *columns], ["bucket", "anchors", "contents", "docs", "starts", "sizes"])


def string_hashes(data: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """A hash for each string of ``width`` bytes, from the bytes of runs of ``size`` strings."""
    n_bytes = size.astype(np.int64) + width - 1
    ends = np.cumsum(n_bytes)
    found, a = [np.zeros(0, np.uint64)], 0
    while a < len(size):
        first = ends[a] - n_bytes[a]
        b = max(a + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        start = every_start(np.stack([ends[a:b] - n_bytes[a:b] - first, size[a:b]], axis=1))
        found.append(Texts.of_bytes(data[first : ends[b - 1]]).span_hashes(start, start + width))
        a = b
    return np.concatenate(found)


def by_place(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on: their upper bytes are alike and take little room packed."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers that ``by_place`` has written to each row."""
    width = np.dtype(kind).itemsize
    rows = [np.frombuffer(row, np.uint8).reshape(width, -1) for row in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate(rows, axis=1).T).view(kind).ravel()


def groups(*keys: np.ndarray) -> np.ndarray:
    """The start of each group of equal rows in sorted columns."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def held_before(group: pa.Table, width: int = 0) -> pa.Table:
    """(doc_id, gone, open) for the runs of one bucket.

    ``gone`` holds (start, length) of what stands in a document with a smaller
    doc_id.  Other runs are ``open``, as (start, length, anchor), if their anchor has
    others of another document.  Runs that come with their bytes are taken apart
    into strings of ``width`` bytes.
    """
    columns = [joined(group[c], k) for c, k in (("anchors", np.uint32), ("contents", np.uint8 if width else np.uint64), ("docs", np.int64),
                                                ("starts", np.int32), ("sizes", np.int32))]
    if width:
        anchor, data, docs, start, size = columns
        start = every_start(np.stack([start, size], axis=1)).astype(np.int32)
        columns = [np.repeat(anchor, size), string_hashes(data, size, width), np.repeat(docs, size), start, np.ones(len(start), np.int32)]
    order = np.lexsort((columns[2], columns[1], columns[0]))
    anchor, hashes, docs, start, size = (c[order] for c in columns)
    same = groups(anchor, hashes)
    again = docs > np.repeat(docs[same], np.diff(np.append(same, len(docs))))
    left = np.flatnonzero(~again)
    open_ = np.zeros(len(docs), bool)
    if len(left) and not width:
        first = groups(anchor[left])
        several = np.minimum.reduceat(docs[left], first) < np.maximum.reduceat(docs[left], first)
        open_[left] = np.repeat(several, np.diff(np.append(first, len(left))))
    kept = np.flatnonzero(again | open_)
    kept = kept[np.lexsort((start[kept], docs[kept]))]
    spans = np.stack([start[kept], size[kept], anchor[kept].view(np.int32)], axis=1)
    cuts = np.append(groups(docs[kept]), len(kept))
    parts = [(spans[a:b], again[kept[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table({"doc_id": pa.array(docs[kept][cuts[:-1]], pa.int64()), "gone": pa.array([merged(x[g, :2]).tobytes() for x, g in parts], pa.binary()),
                     "open": pa.array([x[~g].tobytes() for x, g in parts], pa.binary())})


def by_document(found: DataFrame) -> DataFrame:
    return found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("gone").alias("gone"), F.collect_list("open").alias("open"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted (start, length) with neighbours joined."""
    if not len(spans):
        return spans
    ends = spans.sum(axis=1)
    first = np.flatnonzero(np.concatenate([[True], spans[1:, 0] != ends[:-1]]))
    return np.stack([spans[first, 0], ends[np.append(first[1:], len(spans)) - 1] - spans[first, 0]], axis=1).astype(np.int32)


def every_start(spans: np.ndarray) -> np.ndarray:
    """All string starts of (start, length) runs."""
    size = spans[:, 1].astype(np.int64)
    ends = np.cumsum(size)
    return np.repeat(spans[:, 0] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text without the passages of earlier documents.

    Needs doc_id and text.  A byte goes if a string of ``min_bytes`` bytes
    covers it that also stands in a document with a smaller doc_id; ``kept``
    is what remains, as bytes.  NULL is an empty text.  Repeats within one document, or
    within rows of equal doc_id, stay.

    Whole copies are told by their hashes and take no part in either step.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    names = materialize(docs.select("doc_id", F.octet_length("text").cast("long").alias("n"), F.xxhash64("text").alias("a"),
                                    F.xxhash64(F.lit(1), "text").alias("b")), "repeat-names")
    total = names.agg(F.sum("n")).first()[0] or 0
    buckets = LEAST_GROUPS + total // GROUP_BYTES
    first = names.where(F.col("n") >= min_bytes).groupBy("n", "a", "b").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
    copies = materialize(names.join(first, ["n", "a", "b"]).where("doc_id > _first").select(F.col("doc_id").alias("_copy")).distinct(),
                         "repeat-copies")
    known = bounded_broadcast(copies)
    own = docs.join(known, F.col("doc_id") == F.col("_copy"), "left_anti")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for piece in pieces(batch):
                    texts = Texts(piece["text"])
                    start, length, anchor = anchored_runs(texts, min_bytes)
                    row = texts.of(start)
                    yield ((anchor >> np.uint64(32)).astype(np.uint32), texts.span_hashes(start, start + length + min_bytes - 1),
                           np.asarray(piece["doc_id"])[row], start - texts.at[row], length)

        return (dealt(*part, buckets) for part in gathered(found(), RUNS_AT_ONCE))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                for piece in pieces(batch):
                    texts = Texts(piece["text"])
                    held = [np.frombuffer(b"".join(x), np.int32).reshape(-1, 3) for x in piece["open"].to_pylist()]
                    row, spans = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate(held)
                    data = texts.bytes[every_start(np.stack([spans[:, 0] + texts.at[row], spans[:, 1] + min_bytes - 1], axis=1))]
                    yield np.ascontiguousarray(spans[:, 2]).view(np.uint32), data, np.asarray(piece["doc_id"])[row], spans[:, 0], spans[:, 1]

        return (dealt(*part, buckets, min_bytes) for part in gathered(found(), RUNS_AT_ONCE))

    def compared_runs(group: pa.Table) -> pa.Table:
        return held_before(group)

    def compared_strings(group: pa.Table) -> pa.Table:
        return held_before(group, min_bytes)

    whole = materialize(by_document(own.mapInArrow(runs, RUNS).groupBy("bucket").applyInArrow(compared_runs, FOUND)), "repeat-runs")
    unsure = whole.select("_doc", F.filter("open", lambda x: F.octet_length(x) > 0).alias("open")).where(F.size("open") > 0)
    likely = docs.join(unsure, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "open")
    single = materialize(by_document(likely.mapInArrow(strings, RUNS).groupBy("bucket").applyInArrow(compared_strings, FOUND)), "repeat-strings")
    lost = whole.select("_doc", "gone").unionAll(single.select("_doc", "gone")).groupBy("_doc").agg(F.flatten(F.collect_list("gone")).alias("gone"))
    lost = lost.select("_doc", "gone", F.lit(False).alias("copy")).unionAll(
        copies.select("_copy", F.lit(None).cast("array<binary>"), F.lit(True)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                texts = Texts(piece["text"])
                rows = []
                for i, (found, copy) in enumerate(zip(piece["gone"].to_pylist(), piece["copy"].to_pylist(), strict=True)):
                    text = texts.bytes[texts.at[i] : texts.at[i + 1]]
                    change = np.zeros(len(text) + 1, np.int64)
                    spans = np.frombuffer(b"".join(found or []), np.int32).reshape(-1, 2)
                    np.add.at(change, spans[:, 0], 1)
                    np.add.at(change, spans.sum(axis=1) + min_bytes - 1, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    gone |= bool(copy)
                    n_spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                    rows.append((len(text), int(gone.sum()), n_spans, text[~gone].tobytes()))
                columns = zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)
                yield pa.RecordBatch.from_arrays([piece["doc_id"], *[pa.array(c, k) for c, k in columns]],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(lost, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "gone", "copy").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and passages that each document loses to earlier ones, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
