"""The importance draw against a plain computation on made-up texts."""

import hashlib
import math
import random
import re
import zlib

import pytest

from aerolith.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [" ".join(rng.choice(("Alpha", "beta,", "γάμμα", "d4", f"w{rng.randrange(300)}")) for _ in range(rng.randrange(60)))
            for _ in range(300)]
    made += [None, "", " .,-", "x" * 500, "İstanbul " * 30, "\x7f~é\x80" * 25] + [made[5]] * 20
    return list(enumerate(made))


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_draw(docs, target, percent, min_words):
    def counts(texts):
        out = [0] * 10000
        for text in texts:
            for w in words(text):
                out[zlib.crc32(w.encode()) % 10000] += 1
        return out

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t, strict=True)]
    rows = []
    for doc, text in docs:
        found = words(text)
        weight = sum(gain[zlib.crc32(w.encode()) % 10000] for w in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r, rank.get(r[0])) for r in rows}


@pytest.mark.parametrize(("percent", "min_words"), [(10, 20), (90, 0), (100, 5), (0, 0)])
def test_draw_equals_a_plain_one(spark, texts, percent, min_words):
    target = [t for _, t in texts[:9]] + [None, "beta beta"]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    scored = importance.score_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in importance.draw(scored, percent, min_words).collect()} == plain_draw(texts, target, percent, min_words)


def test_nth_key_with_ties_and_repeated_rows(spark):
    rng = random.Random(3)
    keys = [(rng.randrange(4), rng.choice([None, *range(40)])) for _ in range(500)]
    frame = spark.createDataFrame(keys, "score long, doc_id long").cache()
    order = sorted(((s, -1 << 63 if d is None else d) for s, d in keys), key=lambda k: (-k[0], k[1]))
    for n in (1, 2, 77, 250, 499, 500):
        assert importance.nth_key(frame, n, pivots=3) == order[n - 1]


def test_repeated_rows_are_drawn_one_by_one(spark):
    scored = spark.createDataFrame([(1, 50, 0, 7)] * 10, "doc_id long, n_features long, weight long, score long")
    assert sorted(r["rank"] or 0 for r in importance.draw(scored, 30).collect()) == [0] * 7 + [1, 2, 3]


def test_resample_keeps_rows_whole(spark, texts):
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], "doc_id long, text string, score string, rank string")
    target = spark.createDataFrame([("Alpha alpha",)], "text string")
    found = importance.resample(docs, target, percent=20)
    assert found.columns == docs.columns and 0 < found.count() < 60
    assert importance.resample(docs.limit(0), target).isEmpty()
    assert importance.resample(docs, target.limit(0), percent=100, min_words=0).count() == len(texts)
