"""Spelling variants against all pairs of words."""

import random
import re
import zlib
from collections import Counter

import pytest

from aerolith.llm import spelling


def edits(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(words, ratio):
    out = {}
    for w, n in words.items():
        near = [(-m, x) for x, m in words.items() if edits(w, x)]
        form = min(near)[1] if near and -min(near)[0] >= ratio * n else None
        out[w] = [form, n, len(near), words.get(form)]
    for w, found in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        found.insert(1, root)
    return {(w, *x) for w, x in out.items()}


@pytest.fixture(scope="module")
def words():
    """Made-up words: chains of misspellings, anagrams, accents that share a counter with plain letters."""
    rng = random.Random(8)
    found = {"".join(rng.choice("abcé") for _ in range(rng.randrange(1, 9))) for _ in range(700)}
    found |= {"mistake", "mistakes", "mistke", "misteke", "mýstake", "mÿstake", "z" * 400, "z" * 401, "é" * 7, "i" * 7, "a"}
    found |= {"".join(rng.sample("lettering", 9)) for _ in range(200)}
    return {w: rng.choice([1, 2, 30, 900, 30000]) for w in sorted(found)}


@pytest.mark.parametrize(("task_words", "drawn"), [(50_000, 200), (60, 8)])
def test_variants_equal_those_of_all_pairs(spark, words, monkeypatch, task_words, drawn):
    monkeypatch.setattr(spelling, "DRAWN_PER_TASK", drawn)
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    found = {tuple(r) for r in spelling.group_variants(frame, task_words=task_words).collect()}
    assert found == plain_groups(words, 10)


def test_counted_words(spark):
    rng = random.Random(2)
    made = [(i, " ".join(rng.choice(("Committee", "ÉCOLE-primaire,", "aªb", "committees2", "x×y÷z", "oﬀice")) for _ in range(40))) for i in range(60)]
    made += [(70, None), (71, ""), (72, "word" * 5000)]
    want = Counter()
    for doc, text in made:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1:]
            if len(run) >= 7:
                want[run] += 1
    docs = spark.createDataFrame(made, "doc_id long, text string")
    assert {r.word: r.n for r in spelling.count_words(docs, spelling.misspelled).collect()} == want


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).isEmpty()
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([(1, None)], "doc_id long, text string"))).isEmpty()
