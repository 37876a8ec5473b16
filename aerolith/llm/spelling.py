"""Grouping the spelling variants of words.

Words are points: how often each letter occurs in them.  One edit raises one
count, lowers one, or does both, so a word's variants lie in a small box
around it.  K-d trees over the points, one for each word length, find what lies
there, and the order of letters decides.  The upper part of a tree deals the
words out to Spark tasks; the lower part is built inside each task.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.text_arrays import pieces
from aerolith.session import materialize
from aerolith.sources.tables import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 7
MIN_COUNT = 2
# A word is a variant of one that occurs this many times as often.
RATIO = 10
# Letters are counted by the lowest bits of their code, so accented ones may share a count.
COUNTERS = 32
# Words that one task searches, and those per word that are drawn to place the upper cuts.
TASK_WORDS = 50_000
DRAWN_PER_TASK = 200
# Points of a tree's leaf, which are compared one by one.
LEAF = 128
# One pair in this many (document, word) loses a letter in the query's made-up misspellings.
MISSPELLED = 31


def count_words(docs: DataFrame, change: Callable[[int, str], str] | None = None, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n): runs of Latin letters of all texts, A to Z in lower case, and how often each occurs.

    ``change`` may rewrite a document's word, given its doc_id.  Texts are
    counted by the piece before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                total: Counter[str] = Counter()
                for doc_id, text in zip(piece["doc_id"].to_pylist(), piece["text"].to_pylist(), strict=True):
                    # Bytes only change the case of A to Z.
                    for word, n in Counter(RUN.findall((text or "").encode().lower().decode())).items():
                        if len(word) >= min_letters:
                            word = change(doc_id, word) if change else word
                            if len(word) >= min_letters:
                                total[word] += n
                yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    at = np.arange(len(rows))[:, None] * COUNTERS + (rows & COUNTERS - 1)
    return np.bincount(at.ravel(), minlength=len(rows) * COUNTERS).reshape(-1, COUNTERS).astype(float)


def best_cut(points: np.ndarray) -> tuple[int, int] | None:
    """The counter and value (points up to it go left) that split the points most evenly; None if all are equal."""
    middle = np.sort(points, axis=0)[(len(points) - 1) // 2]
    # The median itself or one less: the cut must leave points on both sides.
    options = [(abs(2 * int(np.count_nonzero(points[:, d] <= middle[d] - less)) - len(points)), d, int(middle[d]) - less)
               for d in np.flatnonzero(points.min(axis=0) < points.max(axis=0)) for less in (0, 1)]
    options = [o for o in options if o[0] < len(points)]
    return min(options)[1:] if options else None


class Searches:
    """Words looked for in a tree, with how far each lies below and above the current box.

    ``drop`` and ``rise`` are the letters that the found word may lack and have more.
    """

    def __init__(self, counts: np.ndarray, row: np.ndarray, drop: int, rise: int):
        self.counts, self.row, self.most = counts, row, (drop, rise)
        self.out = np.zeros((2, len(row)))
        self.low, self.high = np.zeros(COUNTERS, np.int64), np.full(COUNTERS, 1 << 30)

    def into(self, counter: int, value: int, left: bool) -> Searches:
        """Those that may find something on one side of a cut."""
        side = object.__new__(Searches)
        x, side.low, side.high = self.counts[self.row, counter], self.low.copy(), self.high.copy()
        out = self.out.copy()
        if left:
            side.high[counter] = value
            out[0] += np.maximum(x - value, 0) - np.maximum(x - self.high[counter], 0)
        else:
            side.low[counter] = value + 1
            out[1] += np.maximum(value + 1 - x, 0) - np.maximum(self.low[counter] - x, 0)
        near = (out[0] <= self.most[0]) & (out[1] <= self.most[1])
        side.counts, side.row, side.out, side.most = self.counts, self.row[near], out[:, near], self.most
        return side


def upper_cuts(points: np.ndarray, leaf: int) -> list | None:
    """Nested [counter, value, left, right] down to ``leaf`` points; None is an end."""
    cut = best_cut(points) if len(points) > leaf else None
    if cut is None:
        return None
    left = points[:, cut[0]] <= cut[1]
    return [*cut, upper_cuts(points[left], leaf), upper_cuts(points[~left], leaf)]


def dealt(tree: list | None, searches: Searches, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(end of the tree, rows) for all ends that the searches reach."""
    if not len(searches.row):
        return
    if tree is None:
        yield path, searches.row
        return
    yield from dealt(tree[2], searches.into(tree[0], tree[1], True), 2 * path)
    yield from dealt(tree[3], searches.into(tree[0], tree[1], False), 2 * path + 1)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes that of ``long`` by replacing, or inserting, one letter."""
    size = short.shape[1]
    if size == long.shape[1]:
        return np.count_nonzero(short != long, axis=1) == 1
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + after >= size


def near_pairs(points: np.ndarray, counts: np.ndarray, row: np.ndarray, searches: Searches, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(searched row, found row) for words one edit apart; ``row`` are the points below the current node."""
    if not len(searches.row) or not len(row):
        return
    cut = best_cut(counts[row]) if len(row) > LEAF else None
    if cut is not None:
        left = counts[row, cut[0]] <= cut[1]
        yield from near_pairs(points, counts, row[left], searches.into(*cut, True), words)
        yield from near_pairs(points, counts, row[~left], searches.into(*cut, False), words)
        return
    held = counts[row]
    # Blocks bound the memory where many words have the same letters.
    block = max(1, (1 << 21) // len(row))
    for at in range(0, len(searches.row), block):
        mine = searches.row[at : at + block]
        asked = searches.counts[mine]
        # Words of given lengths that are this close by squares change no count by more than one.
        apart = (asked**2).sum(axis=1)[:, None] + (held**2).sum(axis=1) - 2 * asked @ held.T
        a, b = np.nonzero(apart <= sum(searches.most))
        a, b = mine[a], row[b]
        right = one_edit(words[a], points[b])
        yield a[right], b[right]


def spelling_neighbours(words: DataFrame, task_words: int = TASK_WORDS) -> DataFrame:
    """(word, near, near_n): all pairs of different words one inserted, deleted or replaced letter apart, both ways round.

    Needs word (Latin-1 letters, no word twice) and n.  Each word lies in one end of its length's
    tree and is looked for in every end that a variant could lie in.
    """
    words = words.select("word", "n", F.char_length("word").alias("size"))
    sizes = {r["size"]: r["n"] for r in words.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    large = [size for size, n in sizes.items() if n > task_words]
    share = DRAWN_PER_TASK / task_words
    drawn: dict[int, list[str]] = {size: [] for size in large}
    if large:
        for r in words.where(F.col("size").isin(large) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30))).toLocalIterator():
            drawn[r["size"]].append(r["word"])
    trees = {size: upper_cuts(letter_counts(letters(found)), DRAWN_PER_TASK) for size, found in drawn.items() if found}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.asarray(batch["size"])
            for own in np.unique(size):
                at = np.flatnonzero(size == own)
                part = batch.take(pa.array(at))
                counts = letter_counts(letters(part["word"].to_pylist()))
                # A word is a point of its own length; it looks among words as long and one longer.
                for target, role, drop, rise in ((own, 0, 0, 0), (own, 1, 1, 1), (own + 1, 1, 0, 1)):
                    if target in sizes:
                        for end, row in dealt(trees.get(target), Searches(counts, np.arange(len(at)), drop, rise)):
                            rows = part.take(pa.array(row))
                            same = [pa.array(np.full(len(row), x, np.int64)) for x in (target, end, role)]
                            yield pa.RecordBatch.from_arrays([*same, rows["word"], rows["n"]], ["tree", "end", "role", "word", "n"])

    def search(group: pa.Table) -> pa.Table:
        role, text, n = np.asarray(group["role"]), np.array(group["word"].to_pylist(), object), np.asarray(group["n"])
        size = int(group["tree"][0].as_py())
        held, found = np.flatnonzero(role == 0), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        points = letters(text[held].tolist()) if len(held) else np.zeros((0, size), np.uint8)
        length = np.array([len(x) for x in text])
        for own, drop in ((size, 1), (size - 1, 0)):
            asked = np.flatnonzero((role == 1) & (length == own))
            if len(asked) and len(held):
                mine = letters(text[asked].tolist())
                searches = Searches(letter_counts(mine), np.arange(len(asked)), drop, 1)
                for a, b in near_pairs(points, letter_counts(points), np.arange(len(held)), searches, mine):
                    found.append((asked[a], held[b]))
                    if own < size:  # words of one length find each other
                        found.append((held[b], asked[a]))
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"word": pa.array(text[a], pa.string()), "near": pa.array(text[b], pa.string()), "near_n": pa.array(n[b], pa.int64())})

    return (words.mapInArrow(deal, "tree long, end long, role long, word string, n long").groupBy("tree", "end")
            .applyInArrow(search, "word string, near string, near_n long"))


def group_variants(words: DataFrame, ratio: int = RATIO, task_words: int = TASK_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n): each word with the common spelling it is a variant of.

    ``form`` is the most frequent word one edit away (ties: the first by code
    point), if it occurs at least ``ratio`` times as often, else NULL.  ``root`` is the
    last word that following the forms leads to, or the word itself.  Needs
    word and n; rows repeat no word.
    """
    words = materialize(words, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best")
    near = spelling_neighbours(words, task_words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    often = -F.col("_best.less") >= ratio * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("_best.near")).alias("form"),
        F.when(often, -F.col("_best.less")).alias("form_n")), "spelling-forms")
    # Each round doubles how far a root lies ahead; counts grow by the ratio with each form, so few rounds do.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def misspelled(doc_id: int, word: str) -> str:
    """``word``, in some documents without one of its letters."""
    h = zlib.crc32(f"{doc_id}:{word}".encode())
    at = h % len(word)
    return word if h % MISSPELLED else word[:at] + word[at + 1 :]


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which lose a letter first."""
    words = count_words(read_table(spark, tables_dir, "documents"), misspelled)
    return group_variants(words.where(F.col("n") >= MIN_COUNT))
