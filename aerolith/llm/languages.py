"""Telling the language of texts by their letters.

Runs of two to four letters, word edges included, are hashed to buckets.  Each
bucket has a small vector; a text is the mean of its runs' vectors, and a
linear softmax turns that into a probability for each language.  Vectors and
softmax are learned together by stochastic gradient descent on a bounded sample
of labelled texts.  Texts kept out of the descent calibrate the probabilities
and the score from which a prediction is accepted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.text_arrays import mixed, pieces
from aerolith.sources.tables import read_table

BUCKET_BITS = 15
DIMENSIONS = 16
RUNS = (2, 3, 4)
# Labelled texts to learn from, over all languages, and the languages at most: those with most texts.
SAMPLE = 2_000
LANGUAGES = 300
EPOCHS = 3
RATE = 0.5
# Share of the calibration texts above the accepted score whose language must be right.
PRECISION = 0.99
UNKNOWN = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class LanguageModel:
    """Vectors per bucket, softmax weights per language, and the calibration of scores."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    accepted: float = 0.0


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter (2), a mark within a word (1) or neither."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)], np.uint8)


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Whether each text has a letter, and for each length of run the (row, bucket) of all runs in order."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "replace"), np.uint32)
    rows = np.repeat(np.arange(len(texts) + 1), [1, *[len(t) + 1 for t in texts]]) - 1
    kind = letters()[codes]
    lettered = np.bincount(np.maximum(rows, 0)[kind == 2], minlength=len(texts)) > 0
    kept = kind > 0
    kept[1:] |= kept[:-1]  # the first of several characters between words stands for all
    kept[0] = True
    codes, rows, inside = np.where(kind > 0, codes, 32)[kept].astype(np.uint64), rows[kept], kind[kept] > 0
    found, value = [], codes
    for n in range(2, max(RUNS) + 1):
        value = value[:-1] * _FACTOR + codes[n - 1 :]
        if n in RUNS:
            whole = inside[1 : len(value) + 1].copy() if n > 2 else inside[:-1] | inside[1:]
            for i in range(2, n - 1):
                whole &= inside[i : len(value) + i]
            at = np.flatnonzero(whole)
            found.append((rows[at + 1], (mixed(value[at]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    return lettered, found


def examples(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, held, buckets, counts): hashed runs of each text, and once more of one of its lines."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                lettered, found = letter_runs(piece["text"].to_pylist())
                row, bucket = (np.concatenate(x) for x in zip(*found, strict=True))
                pair, count = np.unique(row << BUCKET_BITS | bucket, return_counts=True)
                cuts = np.searchsorted(pair, np.arange(len(piece) + 1) << BUCKET_BITS).tolist()
                held = [pa.array([x[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())
                        for x in (pair & (1 << BUCKET_BITS) - 1, count)]
                out = pa.RecordBatch.from_arrays([piece["lang"], piece["held"], *held], ["lang", "held", "buckets", "counts"])
                yield out.filter(pa.array(lettered))

    lines = F.split("text", "\n")
    one = F.element_at(lines, (F.pmod(F.xxhash64("text", F.lit(seed)), F.size(lines)) + 1).cast("int"))
    both = docs.select("lang", "held", F.explode(F.array("text", one)).alias("text"))
    return both.mapInArrow(hashed, "lang string, held boolean, buckets binary, counts binary")


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def descend(languages: list[str], texts: list[tuple[int, np.ndarray, np.ndarray]], seed: int) -> LanguageModel:
    """Learn from (language, buckets, shares), one text at a time with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), np.float32)
    steps = EPOCHS * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)]) if texts else []):
        language, buckets, shares = texts[i]
        mean = shares @ vectors[buckets]
        wrong = softmax(mean @ weights)
        wrong[language] -= 1
        wrong *= RATE * (1 - step / steps)
        # Shares of a text are tiny, so its vectors move by their share of the largest.
        vectors[buckets] -= np.outer(shares / shares.max(), weights @ wrong)
        weights -= np.outer(mean, wrong)
    return LanguageModel(languages, vectors, weights)


def calibrate(model: LanguageModel, texts: list[tuple[int, np.ndarray, np.ndarray]]) -> LanguageModel:
    """Fit the sharpness that makes scores probable, and the least score accepted, on texts not learned from."""
    if texts:
        logits = np.stack([(shares @ model.vectors[buckets]) @ model.weights for _, buckets, shares in texts]).astype(float)
        truth = np.array([t[0] for t in texts])

        def surprise(sharpness: float) -> float:
            return -np.log(np.maximum(softmax(logits * sharpness)[np.arange(len(truth)), truth], 1e-12)).sum()

        model.sharpness = float(min(np.geomspace(0.05, 50, 61), key=surprise))
        chance = softmax(logits * model.sharpness)
        order = np.argsort(-chance.max(axis=1))
        right = (chance.argmax(axis=1) == truth)[order]
        good = np.flatnonzero(np.cumsum(right) >= PRECISION * np.arange(1, len(right) + 1))
        model.accepted = float(chance.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def learn_languages(docs: DataFrame, sample: int = SAMPLE, seed: int = 1) -> LanguageModel:
    """A model of the labelled rows of ``docs`` (doc_id, text, lang).

    At most about ``sample`` texts, the same number for each language, are
    hashed by Spark and gathered; a fifth of them calibrates.  Rows without text or lang
    teach nothing, and without any other the model knows no language.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.desc("n"), "lang").limit(LANGUAGES).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / sizes[lang])])
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.where(place < share[F.col("lang")]).withColumn("held", F.pmod(F.xxhash64(F.lit("held"), "doc_id"), F.lit(5)) == 0)
    number = {lang: i for i, lang in enumerate(languages)}
    texts: dict[bool, list] = {True: [], False: []}
    for row in examples(drawn, seed).orderBy(F.xxhash64("lang", "buckets", "counts")).toLocalIterator():
        counts = np.frombuffer(row["counts"], np.int32).astype(np.float32)
        texts[row["held"]].append((number[row["lang"]], np.frombuffer(row["buckets"], np.int32), counts / counts.sum()))
    return calibrate(descend(languages, texts[False], seed), texts[True])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` with lang_pred, score and accepted for the whole text of each row of ``docs``.

    The score is the calibrated probability of lang_pred; ``accepted`` says whether it
    reaches the score from which predictions were right often enough.  A text
    that is NULL or has no letter is ``und`` with score 0 and not accepted.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                lettered, found = letter_runs(piece["text"].to_pylist())
                total, count = np.zeros((len(piece), DIMENSIONS)), np.zeros(len(piece))
                for row, bucket in found:
                    size = np.bincount(row, minlength=len(piece))
                    some = np.flatnonzero(size)
                    if len(some):
                        total[some] += np.add.reduceat(model.vectors[bucket], (np.cumsum(size) - size)[some], axis=0)
                    count += size
                chance = np.zeros((len(piece), len(names)))
                if model.languages:
                    chance[:, :-1] = softmax(total / np.maximum(count, 1)[:, None] @ model.weights * model.sharpness)
                chance[~lettered] = 0
                best = np.where(lettered, chance.argmax(axis=1), len(names) - 1) if model.languages else np.zeros(len(piece), int)
                score = chance[np.arange(len(piece)), best]
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array(names[best], pa.string()), pa.array(score), pa.array((score >= model.accepted) & (score > 0))],
                    ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that has not seen a fifth of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    return predict_languages(docs, learn_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
