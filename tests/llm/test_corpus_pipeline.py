"""The corpus pipeline and its stages on small tables that the tests build."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolith.session import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, copies string"
STAGES = dict(corpus_pipeline.STAGES)
NOTICE = "Read the full terms of use before you copy this page"


def prose(rng):
    """Made-up text of ten lines."""
    return "\n".join(" ".join(rng.choice("the of and to in a is it".split()) if rng.random() < 0.4 else f"word{rng.randrange(5000)}"
                              for _ in range(12)) for _ in range(10))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: 40 clean ones (two share a line), near and exact copies, junk, and odd rows."""
    rng = random.Random(11)
    found = {i: prose(rng) for i in range(40)}
    found[3] += "\n" + NOTICE
    found[7] += "\n" + NOTICE
    found[50] = found[5].replace(found[5].split()[60], "changed", 1)
    found[51] = found[6]
    found |= {60: "too short", 61: "spam spam spam " * 60, 62: None, 63: "", 64: " \n\t\n"}
    return found


def table(spark, texts):
    rows = [(i, t, "en", "web", len(t or ""), "extra", "extra", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def run_stages(docs, names):
    for name in names:
        columns = docs.columns
        docs = materialize(STAGES[name](docs.sparkSession, docs, ""), "test-stage")
        if name != "packing":
            assert docs.columns == columns
    return docs


def test_stages_drop_junk_and_copies_and_keep_clean_documents(spark, texts):
    good = run_stages(table(spark, texts), ["quality rules"])
    assert {r[0] for r in good.select("doc_id").collect()} == {*range(40), 50, 51}
    lines = {r["doc_id"]: r for r in run_stages(good, ["line dedup"]).collect()}
    assert lines[3]["text"] == texts[3]
    assert lines[7]["text"] == texts[7].removesuffix("\n" + NOTICE)
    assert lines[7]["n_chars"] == len(lines[7]["text"])
    assert set(lines) == {*range(40), 50}


def test_one_near_copy_stays_and_a_single_source_is_taken_once(spark, texts):
    near = run_stages(table(spark, texts), ["quality rules", "near duplicates"])
    assert {r[0] for r in near.select("doc_id").collect()} == set(range(40))
    mixed = run_stages(near, ["source mixture"])
    assert sorted(map(str, mixed.collect())) == sorted(map(str, near.collect()))


@pytest.mark.parametrize("name", [n for n in STAGES if n != "packing"])
def test_stages_take_empty_tables_and_nulls(spark, name):
    assert run_stages(table(spark, {1: "x"}).where("false"), [name]).count() == 0
    nulls = spark.createDataFrame([(1, None, None, None, None, None, None, None)] * 2, SCHEMA)
    assert run_stages(nulls, [name]).count() <= 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_packs_what_its_stages_keep(spark, texts, tmp_path):
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    # Of the near copy 50, only its changed line is left when near duplicates are sought.
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {*range(40), 50}
    places = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert places.where("filled > 2048 OR filled <> end").count() == 0
