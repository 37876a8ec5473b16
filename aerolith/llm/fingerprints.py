"""I-Match fingerprints: hashes of a document's terms within random parts of a lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolith.llm.words import text_or_empty
from aerolith.sources.tables import read_table

# Terms found in more than COMMON or less than RARE of all documents carry no
# fingerprint: the first say nothing, the second change with every typing error.
COMMON = 0.25
RARE = 0.001
# Eight random lexicon parts of each of these sizes.  A small part holds a few
# terms of a long document, a large part a few terms of a short one.
PARTS = 8
PART_SIZES = (1 / 16, 1 / 64, 1 / 256, 1 / 1024)


def terms(text: str | Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.filter(F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{N}]+"), lambda t: t != ""))


def lexicon(docs: DataFrame, common: float = COMMON, rare: float = RARE) -> DataFrame:
    """(term, part): hashes of the terms within the band, each dealt to at most one lexicon part.

    The band is a share of all documents, so there are at most 1 / ``rare``
    times as many terms as a document has on average, however many documents
    there are.  That bound makes the table safe to broadcast.
    """
    total = docs.count()
    spread = F.pmod(F.xxhash64(F.lit("part"), "term"), F.lit(1 << 30)) / float(1 << 30)
    part, start = F.lit(None).cast("int"), 0.0
    for i, size in enumerate(PART_SIZES):
        inside = (spread >= start) & (spread < start + PARTS * size)
        part = F.when(inside, F.lit(i * PARTS) + F.floor((spread - start) / size)).otherwise(part)
        start += PARTS * size
    return (docs.select(F.explode(terms("text")).alias("term")).groupBy(F.xxhash64("term").alias("term"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n").between(rare * total, common * total))
            .select("term", part.cast("int").alias("part")).where("part IS NOT NULL"))


def fingerprint_marks(texts: DataFrame, keys: list[str], words: DataFrame) -> DataFrame:
    """(keys, marks): one mark, part and hash, for each lexicon part that has terms of the text.

    ``texts`` has ``keys`` and an array column ``terms``.  The terms of each
    part are sorted and hashed.  A text without any such term has no row.
    """
    return (texts.select(*keys, F.explode("terms").alias("_term")).withColumn("_term", F.xxhash64("_term"))
            .join(F.broadcast(words), F.col("_term") == F.col("term"))
            .groupBy(*keys, "part").agg(F.xxhash64(F.array_sort(F.collect_list("term"))).alias("_hash"))
            .groupBy(*keys).agg(F.array_sort(F.collect_list(
                F.concat(F.lpad(F.hex("part"), 2, "0"), F.lpad(F.hex("_hash"), 16, "0")))).alias("marks")))


def likeness(a: str, b: str) -> Column:
    """Equal marks as a share of the lexicon parts that either text has terms in, 0 to 1."""
    def part(mark: Column) -> Column:
        return F.substring(mark, 1, 2)

    parts = F.size(F.array_union(F.transform(a, part), F.transform(b, part)))
    return F.when(parts == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)) / parts)


def with_next_text(docs: DataFrame, ranges: int) -> DataFrame:
    """(range, place, guest, doc_id, text, next_text): documents by doc_id, each with the text that follows.

    The last document is followed by the first.  Documents are dealt to
    ranges of ids, and the first one of each range also goes, as a guest, to
    the end of the range before, so that one shuffle brings all neighbours
    together.  Rows that repeat a doc_id follow each other; a row without one
    comes before all others.
    """
    at = [i / ranges for i in range(ranges)]
    bounds = sorted(set(docs.select(F.percentile_approx("doc_id", at, 10_000)).first()[0] or []))
    if not bounds:
        bounds = [0]
    last = len(bounds) - 1
    home = F.greatest(F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id"))) - 1, F.lit(0))
    before = F.when(home == 0, F.lit(last)).otherwise(home - 1)
    stays = F.struct(home.alias("range"), F.lit(False).alias("guest"))
    visits = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").isin(bounds), F.array(stays, visits)).otherwise(F.array(stays))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", F.xxhash64("text"))
    return (docs.select("doc_id", text_or_empty("text").alias("text"), F.explode(places).alias("_place"))
            .select("_place.range", "_place.guest", "doc_id", "text")
            .withColumn("place", F.row_number().over(order))
            .withColumn("next_text", F.coalesce(F.lead("text").over(order), F.col("text"))))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how far they survive an edit of half the text.

    The edited text has its last half replaced by the start of the next
    document.  A text without a term in the lexicon gets a hash of the whole
    text as its fingerprint and is like equal texts only.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = lexicon(docs)
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    texts = with_next_text(docs, int(spark.conf.get("spark.sql.shuffle.partitions"))).withColumn("edited", edited)
    keys = ["range", "place"]
    both = texts.select(*keys, F.explode(F.array(
        F.struct(F.lit(0).alias("version"), terms("text").alias("terms")),
        F.struct(F.lit(1).alias("version"), terms("edited").alias("terms")))).alias("_v")).select(*keys, "_v.*")
    marks = fingerprint_marks(both, [*keys, "version"], words).groupBy(*keys).agg(
        F.max(F.when(F.col("version") == 0, F.col("marks"))).alias("marks"),
        F.max(F.when(F.col("version") == 1, F.col("marks"))).alias("edited_marks"))

    def whole(text: str) -> Column:
        return F.array(F.concat(F.lit("--"), F.lpad(F.hex(F.xxhash64(text)), 16, "0")))

    facts = texts.select(*keys, "guest", "doc_id", n.cast("long").alias("n_chars"),
                         F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                         whole("text").alias("_text"), whole("edited").alias("_edited"))
    order = Window.partitionBy("range").orderBy("place")
    return (facts.join(marks, keys, "left")
            .withColumn("marks", F.coalesce("marks", "_text"))
            .withColumn("edited_marks", F.coalesce("edited_marks", "_edited"))
            .withColumn("next_marks", F.coalesce(F.lead("marks").over(order), F.col("marks")))
            .where("NOT guest")
            .select("doc_id", "n_chars", "edited_sha256",
                    F.array_join("marks", "").alias("fingerprint"),
                    F.array_join("edited_marks", "").alias("edited_fingerprint"),
                    likeness("marks", "edited_marks").alias("near_edited"),
                    likeness("marks", "next_marks").alias("near_next")))
