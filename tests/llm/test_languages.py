"""Language prediction on made-up languages and odd texts."""

import random

import pytest

from aerolith.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ne", "ra"], "bb": ["sch", "ung", "ver", "ein", "ten"], "cc": ["ло", "ви", "тра", "ме", "ся"]}


def text(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang, rng.randrange(1, 80)), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa"), (901, "text without a label", None), (902, "123", "bb"), (903, "", "cc")]
    return languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_unseen_texts(spark, model):
    rng = random.Random(6)
    rows = [(i, text(rng, lang, rng.randrange(2, 40)), lang) for i in range(300) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(400, text(rng, "bb", 300_000), "bb")]
    found = {r.doc_id: r for r in languages.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, accepted string"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows) >= 0.98 * len(rows)
    assert found[400].lang_pred == "bb" and found[400].accepted
    assert all(0 <= r.score <= 1 for r in found.values())


def test_texts_without_letters_and_of_no_known_language(spark, model):
    rows = [(1, None), (2, ""), (3, " 12 !? \U0001F600"), (4, "ⅷ ٣"), (5, "漢字 仮名 交じり 文章 です")]
    found = {r.doc_id: (r.lang_pred, r.score, r.accepted) for r in languages.predict_languages(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[i] for i in range(1, 5)] == [("und", 0.0, False)] * 4
    assert not found[5][2]


def test_equal_texts_have_equal_answers_wherever_they_stand(spark, model):
    rng = random.Random(7)
    rows = [(i, "mika tora" if i % 3 == 0 else text(rng, "cc", rng.randrange(90))) for i in range(90)]
    found = languages.predict_languages(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), model)
    assert found.where("doc_id % 3 = 0").select("lang_pred", "score").distinct().count() == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    found = languages.predict_languages(docs, languages.learn_languages(docs)).first()
    assert (found.lang_pred, found.score, found.accepted) == ("und", 0.0, False)
    assert languages.predict_languages(docs.limit(0), languages.learn_languages(docs.limit(0))).isEmpty()
