"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolith.llm.text_arrays import Texts, pieces
from aerolith.session import bounded_broadcast, materialize
from aerolith.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
VOCABULARY = "word_bpe_49k.json"
KNOWN_CHUNKS = 800_000
# A control character that is one token.
PARTING = "\x01"


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


STOP = np.isin(np.arange(256), np.frombuffer(b".,", np.uint8))
PLAIN = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789", np.uint8))


class ChunkTokens(dict):
    """Token ids of texts without white space, by the text's hash, as little-endian 32-bit numbers.

    The tokenizer ignores case and never joins characters across white
    space, so a text's ids are those of its chunks in turn.  Chunks recur,
    and each is tokenized once in a worker process; the memory is emptied
    when it has grown to KNOWN_CHUNKS.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parting, = self.tokenizer.encode(PARTING, add_special_tokens=False).ids

    def ids(self, column: pa.Array) -> list[np.ndarray]:
        """The token ids of each text."""
        texts = Texts(column, lower=True)
        keep_special(texts, Texts(column).bytes)
        start, end = chunks(texts)
        found, first, which = np.unique(texts.span_hashes(start, end), return_index=True, return_inverse=True)
        if len(self) > KNOWN_CHUNKS:
            self.clear()
        hashes = found.tolist()
        new = [i for i, h in enumerate(hashes) if h not in self]
        data = texts.bytes.tobytes()
        written = [data[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)]
        self.update(zip((hashes[i] for i in new), self.encoded(written), strict=True))
        known = [self[h] for h in hashes]
        tokens = np.frombuffer(b"".join(known), np.uint32)
        size = np.fromiter(map(len, known), np.int64, len(known)) // 4
        begin = np.cumsum(size) - size
        ends = np.cumsum(size[which])
        place = np.repeat(begin[which] - ends + size[which], size[which]) + np.arange(ends[-1] if len(ends) else 0)
        by_text = np.concatenate([[0], ends])[np.searchsorted(start, texts.at)]
        ids = tokens[place].astype("<u4")
        return [ids[a:b] for a, b in zip(by_text[:-1], by_text[1:], strict=True)]

    def encoded(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk, taken from long texts in which a sign that no chunk holds parts them."""
        odd = {i: c for i, c in enumerate(chunks) if PARTING in c}
        joined = [f" {PARTING} ".join(["", *("" if i + j in odd else c for j, c in enumerate(chunks[i : i + 1000]))])
                  for i in range(0, len(chunks), 1000)]
        out = []
        for found in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            at = np.flatnonzero(ids == self.parting)
            data = ids.tobytes()
            out += [data[4 * a + 4 : 4 * b] for a, b in zip(at.tolist(), [*at[1:].tolist(), len(ids)], strict=True)]
        for i, c in odd.items():
            out[i] = np.array(self.tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes()
        return out


def keep_special(texts: Texts, written: np.ndarray) -> None:
    """Undo lower case in chunks with "<|", since the tokenizer's special tokens start so and heed case."""
    marks = np.flatnonzero((written[:-1] == ord("<")) & (written[1:] == ord("|")))
    if len(marks):
        start, end = texts.words()
        for i in np.unique(np.searchsorted(start, marks, "right") - 1):
            texts.bytes[start[i] : end[i]] = written[start[i] : end[i]]


def chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of runs without white space, with a last full stop or comma on its own.

    Such a sign is a token by itself if it follows a letter or digit.  Cutting
    it off leaves far fewer different chunks.
    """
    start, end = texts.words()
    cut = np.flatnonzero((end - start > 1) & STOP[texts.bytes[end - 1]] & PLAIN[texts.bytes[end - 2]])
    signs = end[cut] - 1
    all_ends = end.copy()
    all_ends[cut] -= 1
    return np.sort(np.concatenate([start, signs])), np.sort(np.concatenate([all_ends, end[cut]]))


@lru_cache(maxsize=1)
def chunk_tokens(path: str) -> ChunkTokens:
    """One memory for all tasks that a worker process runs."""
    return ChunkTokens(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, task, rank): each document's tokens in pieces of ``size``.

    A document ends with END_OF_DOCUMENT.  ``rank`` numbers the pieces of one
    length within the task that made them.  Without ``keep_ids``, ids is NULL.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks, task = chunk_tokens(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for part in pieces(batch):
                rows = []
                ids = known.ids(part["text"])
                for doc, found in zip(part["doc_id"].to_pylist(), ids, strict=True):
                    found = found.tobytes() + end
                    for i, at in enumerate(range(0, len(found), 4 * size)):
                        piece = found[at : at + 4 * size]
                        n = len(piece) // 4
                        rows.append((doc, i, at // 4, n, zlib.crc32(piece), piece if keep_ids else None, task, ranks[n]))
                        ranks[n] += 1
                yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, rank long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "task", "rank"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


class OpenBins:
    """Bins by remaining capacity, with a segment tree that finds the tightest one that fits."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.width)
        self.bins: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _mark(self, left: int) -> None:
        i = left + self.width
        self.tree[i] = bool(self.bins[left])
        while i > 1:
            i //= 2
            self.tree[i] = self.tree[2 * i] or self.tree[2 * i + 1]

    def add(self, left: int, first: int, count: int) -> None:
        if left and count:
            self.bins[left].append((first, count))
            self._mark(left)

    def take(self, left: int) -> tuple[int, int]:
        found = self.bins[left].pop()
        self._mark(left)
        return found

    def tightest(self, size: int) -> int | None:
        """The smallest remaining capacity of at least ``size`` that some bin has."""
        i = size + self.width
        while not self.tree[i]:
            while i % 2:
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.width:
            i = 2 * i if self.tree[2 * i] else 2 * i + 1
        return i - self.width


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Bins for items of whole-number sizes, given how many there are of each size.

    Items go in by decreasing size, each to the open bin with the least room
    that suffices, else to a new one.  Equal items fill equal bins alike, so
    whole groups are placed at once and the work follows the number of
    sizes, not of items.  Returns (size, first item, items, first bin, items
    per bin, offset in the bin).
    """
    bins, placed, used = OpenBins(capacity), [], 0
    for size in sorted(counts, reverse=True):
        item, left = 0, counts[size]
        while left:
            room = bins.tightest(size)
            if room is None:
                room = capacity
                first, there = used, -(-left // (capacity // size))
                used += there
            else:
                first, there = bins.take(room)
            each = room // size
            full = min(there, left // each)
            rest = left - full * each if full < there and left - full * each < each else 0
            n = full * each + rest
            placed.append((size, item, n, first, each, capacity - room))
            bins.add(room - each * size, first, full)
            bins.add(room - rest * size, first + full, 1 if rest else 0)
            bins.add(room, first + full + (rest > 0), there - full - (rest > 0))
            item, left = item + n, left - n
    return placed


def pack(found: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``found``, pieces of documents, plus sequence_id and the offset there, in as few sequences as best-fit decreasing finds.

    Only the number of pieces of each length, at most ``size`` numbers, goes
    to the driver; the plan comes back as a table of runs of equal pieces.
    They must be stored, since its task and rank number them.
    """
    spark = found.sparkSession
    per_task = materialize(found.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n")), "pack-counts")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = spark.createDataFrame(best_fit_decreasing(counts, size),
                                 "length long, _item long, _items long, _bin long, _each long, _offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = found.join(bounded_broadcast(starts), ["length", "task"]).withColumn("_at", F.col("_start") + F.col("rank"))
    runs = runs.withColumnRenamed("length", "_length")
    inside = (F.col("length") == F.col("_length")) & (F.col("_at") >= F.col("_item")) & (
        F.col("_at") < F.col("_item") + F.col("_items"))
    place = F.col("_at") - F.col("_item")
    return (numbered.join(bounded_broadcast(runs), inside)
            .withColumn("sequence_id", F.col("_bin") + F.floor(place / F.col("_each")))
            .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length"))
            .drop("task", "rank", "_start", "_at", *runs.columns))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
                   keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset) of every piece of every document.

    Needs doc_id and text.  NULL and empty texts are one end-of-document
    token.  Only documents longer than a sequence are cut.
    """
    found = tokenized_pieces(docs, tokenizer or default_tokenizer(), size, keep_ids)
    return pack(materialize(found, "pack-pieces"), size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), keep_ids=False).drop("ids")
