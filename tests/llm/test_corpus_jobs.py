"""Corpus jobs against brute force on small tables that the tests build."""

import hashlib
import html
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolith.llm import (
    fingerprints, html_text, line_dedup, mixing, near_duplicates, packing, personal_data, quality, repeats, sharding,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def word_list(rng, n):
    return [rng.choice("the of and to in a is it".split()) if rng.random() < 0.4 else f"w{rng.randrange(900)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: ordinary ones, copies, near copies, shared lines, and odd rows."""
    rng = random.Random(7)
    texts = []
    for _ in range(60):
        words = word_list(rng, rng.randrange(5, 250))
        lines = [" ".join(words[i:i + 12]) for i in range(0, len(words), 12)]
        if rng.random() < 0.4:
            lines.insert(rng.randrange(len(lines) + 1), "  Sign up for our NEWS letter today " if rng.random() < 0.5 else "short")
        texts.append("\n".join(lines))
    for i in range(12):
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i + 1]]
    texts += [None, "", " \n\t", "a", "a b", "A B", "é" * 40, "x" * 200, "ab " * 3000, "\n\n", "naïve Ünïcode 漢字 \U0001F600 end."]
    return [(i * 3, t, [None, "en", "de"][i % 3], [None, "s1", "s2", "s3"][i % 4], 0, "extra", "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def word_sets(text, size):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(rows, size, percent):
    sets = {d: word_sets(t, size) for d, t in rows}
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if label[b] < label[a] and 100 * len(x & y) >= percent * len(x | y) and x:
                    label[a], changed = label[b], True
    return {d: (len(sets[d]), label[d]) for d in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, size, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size, percent).collect()}
    assert found == groups([r[:2] for r in rows], size, percent)


def test_near_duplicates_in_a_large_group(spark):
    rng = random.Random(3)
    base = [f"{rng.choice('abcdefgh')}{rng.randrange(400)}" for _ in range(120)]
    made = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        made.append((i, " ".join(words[: rng.randrange(90, 120)] if rng.random() < 0.2 else words)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(made, 3, 85)


def test_near_duplicates_that_only_share_what_a_large_group_has(spark):
    words = [f"w{i}" for i in range(1002)]
    made = [(100, " ".join(words))] + [(i, " ".join([*words[:i * 10], f"x{i}", *words[i * 10 + 1:]])) for i in range(60)]
    made += [(101, " ".join(words[:-80])), (102, " ".join(words[:-90] + [f"y{i}" for i in range(90)]))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(made, 3, 85)
    assert {r.component_id for r in found} == {0}


def test_near_duplicates_among_many_long_texts(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(2300)]
    made = []
    for i in range(60):
        text = list(words[: rng.randrange(1900, 2300)])
        for _ in range(rng.choice([5, 40, 60, 80])):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        made.append((i, " ".join(text)))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(made, 3, 85)


@pytest.mark.parametrize("sets", [1000, 25])
def test_near_duplicates_in_blocks_of_a_large_group(spark, monkeypatch, sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", sets)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    made = []
    for i in range(60):
        gone = set(rng.sample(words, 30))
        rest = [w for w in words if w not in gone]
        made += [(2 * i, " ".join(rest)), (2 * i + 1, " ".join(rest + [f"x{i}-{k}" for k in range(30)]))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), 1, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(made, 1, 85)


def test_quality_measures(docs, rows):
    found = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    for doc, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        r = found[doc]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(1)
    made = [(i, " ".join(word_list(rng, 200)), "en") for i in range(80)]
    made += [(100 + i, " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in word_list(rng, 200)), "en") for i in range(4)]
    kept = {r.doc_id for r in quality.judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string")).where("kept").collect()}
    assert kept == set(range(80))


def test_quality_of_rare_and_unknown_languages(spark):
    rng = random.Random(2)
    greek = str.maketrans("abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ")
    made = [(i, "short", "en") for i in range(31000)]
    made += [(40000 + i, " ".join(word_list(rng, 200)), None) for i in range(200)]
    clean = [(50000 + i, " ".join(word_list(rng, 200)).translate(greek), "el" if i < 30 else None if i < 33 else "xx") for i in range(35)]
    found = quality.judge_quality(spark.createDataFrame(made + clean, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in found.where("kept AND doc_id >= 50000").collect()} == {d for d, *_ in clean}


def test_line_dedup(docs, rows):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc]
        assert (found[doc].text, found[doc].n_lines, found[doc].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_shared_passages(docs, rows):
    passages_equal_plain_ones(docs, [r[:2] for r in rows])


def test_shared_passages_of_few_letters(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice("ab") for _ in range(400)) for _ in range(6)] + ["ab" * 200, "a" * 700, "b" + "a" * 420]
    for _ in range(80):
        a, b = rng.choice(texts), rng.choice(texts)
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        texts.append(a[i:i + rng.randrange(45, 160)] + rng.choice(["", "c", "é"]) + b[j:j + rng.randrange(45, 160)])
    made = list(enumerate(rng.sample(texts, len(texts))))
    passages_equal_plain_ones(spark.createDataFrame(made, "doc_id long, text string").repartition(5), made)


def passages_equal_plain_ones(docs, rows):
    first = {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i:i + 50], doc)
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        r = found[doc]
        assert bytes(r.kept) == bytes(c for c, g in zip(data, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]))


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 400), (None, 90), ("d", 0)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights a 5, b 2, c 1, d 5, none 2; a and d stop at 30 and 0, then none at 270 of 970 * 2 / 5.
    assert found == pytest.approx({"a": 30, "b": 1400 / 3, "c": 700 / 3, "d": 0, None: 270})


def test_mixing_repeats_documents(docs):
    plan = {r.doc_id: r.copies for r in mixing.with_copies(docs).collect()}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in plan.items() if n}
    assert max(plan.values()) <= 3
    assert plan == {r.doc_id: r.copies for r in mixing.with_copies(docs).collect()}


def test_shards(docs, rows):
    few = {r.doc_id: r for r in sharding.assign_shards(docs, "doc_id", [1.0] * 4, ["text"]).collect()}
    more = {r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", [1.0] * 5, ["text"]).collect()}
    assert all(more[d] in (r.shard, 4) for d, r in few.items()) and len(few) == len(rows)
    for shard in range(4):
        slots = sorted(r.slot for r in few.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_follow_weights(spark):
    share = spark.range(20000).groupBy(sharding.rendezvous_shard("id", [1.0, 3.0]).alias("s")).count().collect()
    assert {r.s: r["count"] for r in share}[1] == pytest.approx(15000, rel=0.03)


def test_fingerprints(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    texts = [r[1] or "" for r in rows]
    by_text = {}
    for i, (doc, *_) in enumerate(rows):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[(i + 1) % len(rows)][:half]
        r = found[doc]
        assert (r.n_chars, r.edited_sha256) == (len(texts[i]), sha(edited))
        assert by_text.setdefault(texts[i], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
    assert sum(r.near_edited for r in found.values()) > sum(r.near_next for r in found.values())


def test_best_fit_decreasing_equals_a_plain_one():
    rng = random.Random(5)
    for _ in range(200):
        capacity = rng.choice([7, 16, 33, 100])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randrange(1, 150))), reverse=True)
        rooms = []
        for size in items:
            fitting = [i for i, room in enumerate(rooms) if room >= size]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= size
            else:
                rooms.append(capacity - size)
        bins = {}
        for size, _, n, first, each, offset in packing.best_fit_decreasing({s: items.count(s) for s in items}, capacity):
            for i in range(n):
                bins.setdefault(first + i // each, []).append((offset + i % each * size, size))
        assert len(bins) == len(rooms) and sum(map(len, bins.values())) == len(items)
        for placed in bins.values():
            placed.sort()
            assert [a for a, _ in placed] == [sum(s for _, s in placed[:i]) for i in range(len(placed))]
            assert sum(s for _, s in placed) <= capacity


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_round_trip(docs, rows):
    tokenizer = packing.chunk_tokens(packing.default_tokenizer()).tokenizer
    found = packing.pack_documents(docs, size=256).collect()
    by_doc, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, b"")) // 4 and r.ids_crc32 == zlib.crc32(r.ids)
        by_doc[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(by_doc[doc], "<u4").tolist() == [*ids, packing.END_OF_DOCUMENT]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_tokens_of_random_texts_with_special_tokens():
    rng = random.Random(3)
    known = packing.chunk_tokens(packing.default_tokenizer())
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>", "<|startoftext|>", "<|", "|>", " ", "\n", "Ab.", "é,", "<", "Word", "X"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(3000)]
    want = [e.ids for e in known.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in known.ids(pa.array(texts))] == want


# Invented addresses and numbers.
@pytest.mark.parametrize(("text", "found"), [
    ("mail a.b@mail.example.com, or x@y", [("email", "a.b@mail.example.com", False)]),
    ("a@b.c%d@e.f", [("email", "a@b.c", False), ("email", "%d@e.f", False)]),
    ("at 10.0.0.255 not 10.0.0.256", [("ip", "10.0.0.255", False)]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", [("card", "4111 1111 1111 1111", False)]),
    ("card 4111-1111 11111111.", [("card", "4111-1111 11111111", False)]),
    ("call +44 (20) 7946-0958", [("phone", "+44 (20) 7946-0958", False)]),
    ("jane [at] example [dot] org", [("email", "jane [at] example [dot] org", True)]),
    ("jane at mail dot example dot org", [("email", "jane at mail dot example dot org", True)]),
    ("іnfo＠еxample.com", [("email", "іnfo＠еxample.com", True)]),
    ("plus four four two zero seven nine four six zero", [("phone", "plus four four two zero seven nine four six zero", True)]),
    ("+44 20 seven nine four six zero nine five eight", [("phone", "+44 20 seven nine four six zero nine five eight", True)]),
    ("jane [at] example dot org", [("email", "jane [at] example dot org", True)]),
    ("jane@example dot org", [("email", "jane@example dot org", True)]),
    ("we met at noon. the dot is at one two three", []),
    ("", []),
])
def test_personal_data(text, found):
    assert [(kind, text[a:b], disguised) for kind, a, b, disguised in personal_data.personal_spans(text)] == found


def test_personal_data_equals_plain_patterns():
    rng = random.Random(2)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    passes = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
              "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    for _ in range(5000):
        text = "".join(rng.choice("a1.@%+- 25é") for _ in range(40))
        want = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if passes[k](m[0])}
        assert {s[:3] for s in personal_data.personal_spans(text) if not s[3] and s[0] != "card"} == want


@pytest.mark.parametrize("text", ["a." * 500_000 + " one two", " " * 1_000_000 + " one two [at]", "x at " * 200_000 + " one two dot",
                                  "+1 1-" * 200_000, "a@" * 500_000, "<a " * 350_000, "<a b='" * 170_001, "<script " * 125_000,
                                  "<div class=share>" + "<p>" * 300_000 + "</i>" * 1000, "[" * 1_000_000 + " one two [at]"])
def test_a_megabyte_of_hostile_text_takes_seconds(text):
    began = time.process_time()
    personal_data.personal_spans(text)
    html_text.page_lines(text)
    assert time.process_time() - began < 20


@pytest.mark.parametrize(("html_page", "lines"), [
    ('<article><p class="share">Share this<p>Story of today</article>', ["Story of today"]),
    ('<article><header class="entry-header"><h1>Headline</h1></header><p>Story', ["Headline", "Story"]),
    ('<div class="content no-sidebar"><p>Story</p></div><div class="site-header">Top</div>', ["Story"]),
    ("<p>See <a title=don't>link</a> and <a href='x>y'>more</a></p>", ["See link and more"]),
    ("<article>Teaser</article><div><p>The story beside it</p></div>", ["Teaser", "The story beside it"]),
    ('<ul><li class="ad">Buy<li>Own point</ul><div id=comments><p>a<p>b<div>c</div></div>End', ["Own point", "End"]),
])
def test_page_lines(html_page, lines):
    assert [line for line, _ in html_text.page_lines(html_page)] == lines


def test_neighbours_lose_a_shared_notice_inside_the_article(spark):
    made = [(i, f"http://a.example/{i}", f"<main><p>This site was moved</p><p>Story {i} of many</p></main>") for i in range(4)]
    made += [(10 + i, f"http://b.example/{i}", f"<div>Frame of B</div><article><p>One text</p><p>twice {i // 2}</p></article>") for i in range(2)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} of many" for i in range(4)} | {10: "One text\ntwice 0", 11: "One text\ntwice 0"}


def test_page_text(spark):
    def page(i, body):
        return i, f"http://a.example/x/{i}?q=1", f"<html><head><title>t</title></head><body>{body}</body></html>"

    framed = ('<div>Home of A</div><div class="top menu">m</div><p>Story {0} has its &lt;own&gt;\n <b>wo</b>rds.</p>'
              '<p>And {0}<br>a second</p><script>"</p>"</script><form>find</form><div>Imprint of A</div><div id="comments"><p>no</p></div>')
    made = [page(i, framed.format(i)) for i in range(6)]
    made += [page(60, "<nav>n</nav><article><h1>Head</h1><p>Imprint of A</p><aside>x</aside></article><footer>f"),
             (30, None, None), (31, "http://b.example", "plain"), (32, "http://c.example/1", "<p>same</p>"), (33, "http://c.example/2", "<p>same</p>")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i} has its <own> words.\nAnd {i} a second" for i in range(6)} | {
        60: "Head", 30: "", 31: "plain", 32: "same", 33: "same"}
    assert html.unescape("&lt;") == "<"


def test_empty_tables(nothing):
    assert near_duplicates.near_duplicate_groups(nothing).isEmpty()
    assert quality.judge_quality(nothing).isEmpty()
    assert line_dedup.drop_shared_lines(nothing).isEmpty()
    assert repeats.remove_repeats(nothing).isEmpty()
    assert mixing.mix_documents(nothing).isEmpty()
    assert packing.pack_documents(nothing).isEmpty()
    assert sharding.assign_shards(nothing, "doc_id", [1.0], []).isEmpty()
    assert personal_data.find_personal_data(nothing).isEmpty()
    assert html_text.extract_text(nothing.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.lit("").alias("html"))).isEmpty()
