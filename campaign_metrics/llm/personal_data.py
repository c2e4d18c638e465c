"""Personal data in texts: by patterns, and by the words that usually stand before it.

Addresses and numbers that follow a strict form are found by patterns. They are
the seeds of a graph: words that are mostly followed by seeds make a context
credible, a credible context makes other identifiers after it credible, and
those in turn tell of further contexts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import slices, stored

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Other strings that may identify somebody: one word with at least four digits.
IDENTIFIER = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._/@+-]*[A-Za-z0-9])?")
LEAST_DIGITS = 4
# Hashes that tell which words can end a context of interest.
SLOTS = 1 << 20
SPANS = "array<struct<start:int,rank:int,finish:int,learned:boolean>>"

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@``, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        done = at + 1
        if start < at and domain:
            done = domain.end()
            yield start, done
        at = text.find("@", done)


def ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Groups of four numbers up to 255 in dotted numbers, taken from the left."""
    for match in DOTTED.finditer(text):
        parts, start = match[0].split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            finish = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, finish
            start = finish + 1


def patterned(text: str) -> list[Span]:
    """Where ``text`` holds data of the four kinds, as (start, rank in ``KINDS``, end), in order."""
    found = [(start, 0, finish) for start, finish in emails(text)] if "@" in text else []
    found += [(start, 1, finish) for start, finish in ip_addresses(text)]
    for match in CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() > 11 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _identifier(word: str) -> re.Match | None:
    match = None if word.isalpha() else IDENTIFIER.search(word)
    return match if match and len(_digits(match[0])) >= LEAST_DIGITS else None


def holds_identifier(text: str, spans: list[Span]) -> bool:
    """Whether ``text``, in which patterns found ``spans``, has an identifier of any sort."""
    return bool(spans) or (len(_digits(text)) >= LEAST_DIGITS and any(map(_identifier, WORD.findall(text))))


def units(text: str, spans: list[Span]) -> Iterator[tuple[int, int, int | None, bool]]:
    """The words of ``text``, as (start, end, rank, identifying); a span of ``spans`` is one unit with its rank."""
    done = i = 0
    for match in WORD.finditer(text):
        start, finish = match.span()
        if start < done:
            continue
        while i < len(spans) and spans[i][2] <= start:
            i += 1
        if i < len(spans) and spans[i][0] < finish:
            done = spans[i][2]
            yield spans[i][0], done, spans[i][1], True
        else:
            other = _identifier(match[0])
            yield (start + other.start(), start + other.end(), None, True) if other else (start, finish, None, False)


def _base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every text, and the text itself (``mixed``) if it holds an identifier of any sort."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans, mixed = [], []
            for text in batch.column("text").to_pylist():
                found = patterned(text) if text else []
                spans.append([{"start": s, "rank": r, "finish": f, "learned": False} for s, r, f in found])
                mixed.append(text if text and holds_identifier(text, found) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(spans, kinds), pa.array(mixed, pa.string())], ["doc_id", "spans", "mixed"]
            )

    kinds = docs.sparkSession.createDataFrame([], f"spans {SPANS}").toArrow().schema[0].type
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, spans {SPANS}, mixed string")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()))


def _uses(found: DataFrame) -> DataFrame:
    """What follows the one or two words of a ``context``: identifiers with their place, and how many other words.

    This covers the texts that hold an identifier; ``_uses_elsewhere`` covers the others.
    """
    names = ["context", "n", "row", "start", "finish", "rank", "value"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            others: Counter[str] = Counter()
            uses = []
            for row, spans, text in zip(*(batch.column(c).to_pylist() for c in ("row", "spans", "mixed"))):
                before = last = ""
                for start, finish, rank, identifying in units(text, [(s["start"], s["rank"], s["finish"]) for s in spans]):
                    word = text[start:finish]
                    contexts = [c for c in (last, before and f"{before} {last}") if c]
                    if identifying:
                        uses += [(c, 1, row, start, finish, rank, word) for c in contexts]
                    else:
                        others.update(contexts)
                    before, last = last, "#" if identifying else word.lower()
            uses += [(context, n, *[None] * 5) for context, n in others.items()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*uses) if uses else [()] * 7, types)], names)

    schema = "context string, n long, row long, start int, finish int, rank int, value string"
    return stored(found.where("mixed is not null").select("row", "spans", "mixed").mapInArrow(scan, schema))


def _uses_elsewhere(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How many words follow each of the ``contexts`` in texts without any identifier."""
    last = F.substring_index("context", " ", -1).cast("binary")
    slots = contexts.select((F.crc32(last) % SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(SLOTS, bool)
    wanted[slots] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_context = lru_cache(1 << 17)(lambda word: bool(wanted[crc32(word.encode()) % SLOTS]))
        for batch in slices(batches):
            others: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                if text and not holds_identifier(text, patterned(text)):
                    words = WORD.findall(text.lower())[:-1]
                    for i, word in enumerate(words):
                        if ends_context(word):
                            others.update([word, f"{words[i - 1]} {word}"] if i else [word])
            yield pa.record_batch({"context": pa.array(others.keys(), pa.string()), "n": pa.array(others.values(), pa.int64())})

    texts = docs.select("text") if len(slots) else docs.select("text").limit(0)
    return texts.mapInArrow(scan, "context string, n long").join(contexts, "context", "left_semi")


def credible_contexts(uses: DataFrame, least_credible: float, rounds: int = 3) -> DataFrame:
    """How credible it is that an identifier of kind ``rank`` follows a ``context``, from 0 to 1.

    That is the share of such identifiers among all that follows, each weighed by its own credibility, and lowered
    for contexts with few different ones. Seeds have a credibility of 1, others that of their best context. Contexts
    below ``least_credible`` are left out and make no identifier credible.
    """
    totals = uses.groupBy("context").agg(F.sum("n").alias("total"))
    named = uses.where("value is not null").groupBy("context", "value", "rank").agg(F.sum("n").alias("n"))
    links = stored(named.join(totals, "context"))
    seeds = links.where("rank is not null").withColumn("credible", F.lit(1.0))
    others = links.where("rank is null").drop("rank")

    def contexts(known: DataFrame) -> DataFrame:
        different, share = F.sum("credible"), F.sum(F.col("n") * F.col("credible")) / F.first("total")
        found = known.groupBy("context", "rank").agg((share * different / (different + 1)).alias("credible"))
        return found.where(F.col("credible") >= least_credible)

    found = contexts(seeds)
    for _ in range(rounds):
        values = others.join(found, "context").groupBy("value", "rank").agg(F.max("credible").alias("credible"))
        found = contexts(seeds.unionByName(others.join(stored(values), "value")))
    return found


def find_personal_data(docs: DataFrame, least_credible: float = 0.6) -> DataFrame:
    """Personal data in every text: ``doc_id`` and ``spans``, an array of (start, rank, finish, learned).

    ``rank`` is the position in ``KINDS``. Offsets count code points. Spans that are ``learned`` follow none of the
    patterns, but words after which at least ``least_credible`` of all that is said is data of that kind. There is
    one row per row of ``docs``; null and empty texts have no spans.
    """
    found = _base_spans(docs)
    uses = _uses(found)
    # Further texts can only make a context less credible, so they are searched for those that are credible so far.
    possible = stored(credible_contexts(uses, least_credible).select("context").distinct())
    elsewhere = _uses_elsewhere(docs, possible)
    uses = stored(uses.join(possible, "context", "left_semi").unionByName(elsewhere, allowMissingColumns=True))
    contexts = credible_contexts(uses, least_credible)
    learned = uses.where("value is not null and rank is null").drop("rank").join(contexts, "context")
    learned = learned.groupBy("row", "start", "finish").agg(F.max_by("rank", F.struct("credible", "rank")).alias("rank"))
    learned = learned.groupBy("row").agg(
        F.collect_list(F.struct("start", "rank", "finish", F.lit(True).alias("learned"))).alias("more")
    )
    spans = F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))
    return found.drop("mixed").join(learned, "row", "left").select("doc_id", F.array_sort(spans).alias("spans"))
