"""Finding e-mail, network, card and phone numbers in texts, disguised ones included."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Numbers start where a run of digits starts: if no match begins there, none begins later in the run.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other alphabets that look like Latin ones.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Χ": "X", "․": ".", "。": ".", "‐": "-", "‑": "-",
}
# Full-width forms stand in the order of ASCII.
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
SPELLED = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
NUMBER_WORD = "|".join(SPELLED)

Match = tuple[int, int, str]


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of the address pattern, found from their @ signs so that long words cost no retries."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each identifier written plainly; matches of one kind don't overlap."""
    if "@" in text:
        yield from (("email", *span) for span in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                yield "phone", *m.span()


def lookalikes(text: str) -> Iterator[Match]:
    for m in LOOKALIKE.finditer(text):
        yield m.start(), m.end(), LOOKALIKES[m[0]]


def spelled_digits(text: str) -> Iterator[Match]:
    for run in SPELLED_RUN.finditer(text):
        digits = "".join(SPELLED.get(w.lower(), w if w.isdigit() else "") for w in re.findall(r"[A-Za-z]+|[0-9]", run[0]))
        yield run.start(), run.end(), ("+" if run[0][:4].lower() == "plus" else "") + digits


def address_signs(text: str) -> Iterator[Match]:
    for m in BRACKETED.finditer(text):
        yield m.start(), m.end(), "@" if m["sign"].lower() in ("at", "@") else "."
    for m in SPOKEN.finditer(text):
        for sign in re.finditer(r"\s+(at|dot)\s+", m[0], re.IGNORECASE):
            yield m.start() + sign.start(), m.start() + sign.end(), "@" if sign[1].lower() == "at" else "."


def domain_dots(text: str) -> Iterator[Match]:
    for m in DOTTED.finditer(text):
        for sign in re.finditer(r"\s+dot\s+", m[0], re.IGNORECASE):
            yield m.start() + sign.start(), m.start() + sign.end(), "."


LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
# Of any length, since the other digits of a number may be written as such.
SPELLED_RUN = re.compile(rf"\b(?:plus[ -]+)?(?:{NUMBER_WORD})\b(?:[ ,-]+(?:{NUMBER_WORD}|[0-9])\b)*", re.IGNORECASE)
# Patterns that begin with white space look back, so that only its first character can begin a match.
BRACKETED = re.compile(r"(?<!\s)\s*[\[({<]\s*(?P<sign>at|dot|@|\.)\s*[\])}>]\s*", re.IGNORECASE)
SPOKEN = re.compile(r"(?<=[A-Za-z0-9._%+-])\s+at\s+[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*\s+dot\s+[A-Za-z]{2,}\b", re.IGNORECASE)
DOTTED = re.compile(r"@[A-Za-z0-9-]+(?:(?:\s+dot\s+|\.)[A-Za-z0-9-]+)*\s+dot\s+[A-Za-z]{2,}\b", re.IGNORECASE)
STEPS: tuple[Callable[[str], Iterator[Match]], ...] = (lookalikes, spelled_digits, address_signs, domain_dots)
# A spelled digit counts only next to another digit, as every number has several.
HINTS = re.compile(rf"{LOOKALIKE.pattern}|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\sdot\s|\b(?:{NUMBER_WORD})[ ,().-]+(?:[0-9]|(?:{NUMBER_WORD})\b)"
                   rf"|[0-9+][ ,().-]*\b(?:{NUMBER_WORD})\b",
                   re.IGNORECASE)


def undisguised(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The text in plain writing, and for each of its characters the span of ``text`` it stands for."""
    start, end = np.arange(len(text)), np.arange(1, len(text) + 1)
    for step in STEPS:
        out, starts, ends, at = [], [], [], 0
        for a, b, plain in sorted(step(text)):
            if a < at:
                continue
            out += [text[at:a], plain]
            starts += [start[at:a], np.full(len(plain), start[a])]
            ends += [end[at:a], np.full(len(plain), end[b - 1])]
            at = b
        if out:
            text = "".join([*out, text[at:]])
            start, end = np.concatenate([*starts, start[at:]]), np.concatenate([*ends, end[at:]])
    return text, start, end


def personal_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) in code points, by start and then kind.

    Plainly written identifiers always count.  A disguised one counts if its
    span overlaps no plain one.
    """
    found = [(*x, False) for x in identifiers(text)]
    if HINTS.search(text):
        plain, start, end = undisguised(text)
        if plain != text:
            taken = np.zeros(len(text) + 1, bool)
            for _, a, b, _ in found:
                taken[a:b] = True
            for kind, a, b in identifiers(plain):
                first, last = int(start[a]), int(end[b - 1])
                if not taken[first:last].any() and text[first:last] != plain[a:b]:
                    found.append((kind, first, last, True))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the personal data in each text, an array of (kind, start, end, disguised).

    Needs doc_id and text.  NULL and empty texts have no spans; every row of
    ``docs`` yields one row.
    """
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in personal_spans(str(t))]
                     if t.is_valid else [] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(kinds))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document.

    The counts and the digest cover what is written plainly, the list also
    what is disguised.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: ~s["disguised"])
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain)).cast("long").alias("n_disguised"))
