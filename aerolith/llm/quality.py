"""Quality rules: how far a document's characters and common words are from its language's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.text_arrays import WHITE, Texts, mixed, pieces, repeated, windows
from aerolith.llm.words import WORD, ascii_lower, text_or_empty
from aerolith.session import materialize
from aerolith.sources.tables import read_table

MIN_WORDS = 50
COMMON_WORDS = 40
# A language needs this many documents for a reference; the documents of others are compared with none.
REFERENCE_DOCUMENTS = 20
# Jensen-Shannon distances, 0 to 1, beyond which a document is rejected.
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4
# Word counts of short texts vary too much to be compared.
MIN_WORDS_FOR_COMMON = 100

# Character classes: lower case, upper case, digits, white space, ordinary
# punctuation, other ASCII signs, letters and signs beyond ASCII.  The bytes that
# continue a character count for none.
CLASSES = 7
CLASS_OF = np.full(256, 5, np.uint8)
CLASS_OF[97:123] = 0
CLASS_OF[65:91] = 1
CLASS_OF[48:58] = 2
CLASS_OF[WHITE] = 3
CLASS_OF[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 4
CLASS_OF[128:192] = 7
CLASS_OF[192:] = 6
SYMBOL = np.zeros(256, bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def common_words(docs: DataFrame, n: int = COMMON_WORDS) -> dict[str, list[str]]:
    """The ``n`` most frequent words of each language with a reference, and of the whole corpus under ''.

    Counted over all texts in mergeable sketches, so the shuffle holds one
    sketch per language and task.
    """
    sizes = docs.where("lang <> ''").groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    own = [r.lang for r in sizes.where(F.col("n") >= REFERENCE_DOCUMENTS).collect()]
    words = docs.select(F.when(F.col("lang").isin(own), F.col("lang")).otherwise("").alias("lang"),
                        F.explode(F.regexp_extract_all(ascii_lower(text_or_empty("text")), F.lit(WORD), F.lit(0))).alias("word"))
    found = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {4 * n}, 10000)").alias("top")).collect()
    counts = {r["lang"]: [(w["item"], w["count"]) for w in r["top"]] for r in found}
    total: dict[str, int] = {}
    for top in counts.values():
        for word, count in top:
            total[word] = total.get(word, 0) + count
    counts[""] = list(total.items())
    return {lang: [w for w, _ in sorted(top, key=lambda x: (-x[1], x[0]))[:n]] for lang, top in counts.items()}


def measured(docs: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    """(doc_id, reference, MEASURES, characters, words) of each document.

    ``characters`` counts the text's character classes and ``words`` the
    common words of its reference language, with all other words at the end.
    """
    schema = ("doc_id long, reference string, " + ", ".join(f"{m} long" for m in MEASURES)
              + ", characters array<long>, words array<long>")
    hashes = {}
    for lang, top in common.items():
        texts = Texts(pa.array(top, pa.string()))
        hashes[lang] = np.sort(texts.span_hashes(texts.at[:-1], texts.at[1:]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield _measures(piece, hashes)

    return docs.select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(measure, schema)


def _measures(piece: pa.RecordBatch, common: dict[str, np.ndarray]) -> pa.RecordBatch:
    texts = Texts(piece["text"])
    n = len(texts)
    start, end = texts.words()
    row, hashes = texts.of(start), texts.span_hashes(start, end)
    n_words = np.bincount(row, minlength=n)

    first, runs = windows(hashes, row, 3)
    twice = first[repeated(runs ^ mixed(row[first].astype(np.uint64)))[0]]
    repeats = np.zeros(len(hashes), bool)
    for i in range(3):
        repeats[twice + i] = True

    begin, stop = texts.lines()
    words_before = np.searchsorted(start, begin), np.searchsorted(start, stop)
    full = words_before[1] > words_before[0]
    begin, stop = begin[full], stop[full]
    line_row = texts.of(begin)
    again = repeated(texts.span_hashes(begin, stop) ^ mixed(line_row.astype(np.uint64)))[1]

    classes = np.bincount(np.repeat(np.arange(n) * 8, np.diff(texts.at)) + CLASS_OF[texts.bytes], minlength=8 * n)
    classes = classes.reshape(n, 8)[:, :CLASSES]
    lower = Texts(piece["text"], lower=True).span_hashes(start, end)
    references = [lang if lang in common else "" for lang in piece["lang"].to_pylist()]
    word_counts: list[np.ndarray] = [np.zeros(0, np.int64)] * n
    langs = np.array(references, object)
    for lang in set(references):
        rows = np.flatnonzero(langs == lang)
        place = np.full(n, -1)
        place[rows] = np.arange(len(rows))
        mine = place[row] >= 0
        known, size = common[lang], len(common[lang]) + 1
        at = np.searchsorted(known, lower[mine])
        at[(at == size - 1) | (known[np.minimum(at, size - 2)] != lower[mine])] = size - 1
        counts = np.bincount(place[row[mine]] * size + at, minlength=size * len(rows)).reshape(-1, size)
        for i, r in enumerate(rows):
            word_counts[r] = counts[i]
    in_words = ~WHITE[texts.bytes] & ((texts.bytes & 0xC0) != 0x80)
    columns = [n_words, texts.sums(in_words), texts.sums(SYMBOL[texts.bytes]),
               np.bincount(line_row[again], minlength=n), np.bincount(row[repeats], minlength=n)]
    return pa.RecordBatch.from_arrays(
        [piece["doc_id"], pa.array(references, pa.string()), *[pa.array(c.astype(np.int64)) for c in columns],
         pa.array(list(classes.astype(np.int64)), pa.list_(pa.int64())),
         pa.array([c.astype(np.int64) for c in word_counts], pa.list_(pa.int64()))],
        ["doc_id", "reference", *MEASURES, "characters", "words"])


def distance(counts: str, reference: str) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two histograms given as counts; 0 if either is empty."""
    def total(c: str) -> Column:
        return F.aggregate(c, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    shares = F.zip_with(counts, reference, lambda a, b: F.struct((a / total(counts)).alias("p"), b.alias("q")))
    divergence = F.aggregate(shares, F.lit(0.0), lambda s, x: s + part(x["p"], x["q"]) / 2 + part(x["q"], x["p"]) / 2)
    return F.when(total(counts) > 0, F.sqrt(F.greatest(divergence, F.lit(0.0)))).otherwise(0.0)


def judge_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, MEASURES, character_distance, word_distance, base_failed, kept) of each document.

    Needs doc_id, lang and text.  A document fails if it has fewer than
    MIN_WORDS words or if more than half of them stand in three-word runs
    that the text repeats, or if its characters or its common words are
    distributed too unlike its language's.  References are the histograms of
    all documents of the language; for documents without a language, or in one with
    fewer than REFERENCE_DOCUMENTS, both distances are 0 and the first two rules alone
    decide.  NULL and empty texts have no words and fail.  Repeated rows get one result each.
    """
    docs = docs.select("doc_id", "lang", "text")
    found = materialize(measured(docs, common_words(docs)), "quality")

    def mean(name: str, size: int) -> Column:
        return F.array(*[F.try_divide(F.sum(F.get(name, F.lit(i))), F.sum(F.aggregate(name, F.lit(0).cast("long"), lambda s, x: s + x)))
                         for i in range(size)]).alias(f"_{name}")

    references = found.groupBy("reference").agg(mean("characters", CLASSES), mean("words", COMMON_WORDS + 1))
    references = references.withColumn("_words", F.filter("_words", lambda x: x.isNotNull()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    compared = F.col("reference") != ""
    # One row per language.
    return (found.join(F.broadcast(references), "reference")
            .withColumn("character_distance", F.when(compared, distance("characters", "_characters")).otherwise(0.0))
            .withColumn("word_distance", F.when(compared & (F.col("n_words") >= MIN_WORDS_FOR_COMMON), distance("words", "_words")).otherwise(0.0))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("character_distance") <= MAX_CHARACTER_DISTANCE)
                        & (F.col("word_distance") <= MAX_WORD_DISTANCE))
            .select("doc_id", *MEASURES, "base_failed", "kept", "character_distance", "word_distance"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep; a doc_id with several rows stays if one of them passes."""
    kept = judge_quality(docs).where("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
