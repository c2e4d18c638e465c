"""Personal data by patterns and by context. All names, addresses and numbers are made up for the tests."""

import random
import re

import pytest

from campaign_metrics.llm import personal_data
from campaign_metrics.llm.personal_data import KINDS, find_personal_data, patterned

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def digits(text):
    return re.sub("[^0-9]", "", text)


def plain_spans(text):
    """The patterns as they are written, without care for their speed."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        number = digits(m[0])
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        if 12 <= len(number) <= 19 and sum(n // 10 + n % 10 for n in twice) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


@pytest.mark.parametrize("letters", ["a.@-1_ ", "+1234 ().-5", "1.2. 9", "19 -+", "a@b.c1.2.3.4+5 "])
def test_patterns_match_leftmost_without_overlap(letters):
    chance = random.Random(letters)
    for _ in range(3000):
        text = "".join(chance.choice(letters) for _ in range(chance.randint(0, 40)))
        assert patterned(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 3_000_000, "1" * 3_000_000, "1." * 1_000_000, "+1" + " " * 3_000_000, "a@" * 1_000_000):
        assert len(patterned(text)) in (0, len(text) // 8)


def texts():
    known = [f"please call phone: +1 (614) 555-{1000 + i} today" for i in range(12)]
    unseen = ["for orders phone: 614-5550 only", "reach us phone: 7001-4410.", "ünï phone: 8005-1234 or direct line 9005-7771"]
    further = [f"direct line +1 (614) 777-{1000 + i}" for i in range(4)]
    numbers = [f"built in {1900 + i} near the river" for i in range(20)] + ["it sold 123456 copies in 2001"]
    return [None, "", " \n", *known, *unseen, *further, *numbers, known[0]]


def test_contexts_of_known_numbers_reveal_others(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(texts())] + [(3, "another text with the same id", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, spans string")
    found = find_personal_data(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    by_id = {r.doc_id: r.spans for r in found if r.doc_id != 3}
    learned = set()
    for i, text in enumerate(texts()):
        if i != 3:
            assert [(s.start, s.rank, s.finish) for s in by_id[i] if not s.learned] == plain_spans(text or "")
            learned |= {(KINDS[s.rank], text[s.start : s.finish]) for s in by_id[i] if s.learned}
    assert learned == {("phone", n) for n in ("614-5550", "7001-4410", "8005-1234", "9005-7771")}


def test_texts_without_numbers_count_against_a_context(spark):
    numbers = [f"send a fax +1 (614) 555-{2000 + i} now" for i in range(6)] + ["or fax 614-7771 instead"]
    learned = []
    for others in ([], ["my fax is broken"] * 20):
        docs = spark.createDataFrame(list(enumerate(numbers + others)), "doc_id long, text string")
        found = find_personal_data(docs).collect()
        assert len(found) == len(numbers + others)
        learned.append([r.doc_id for r in found for s in r.spans if s.learned])
    assert learned == [[6], []]


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_kind_is_named():
    assert [KINDS[rank] for _, rank, _ in personal_data.patterned("a@b.org 1.2.3.4, 4111 1111 1111 1111, +1 614 555 0101")] == [*KINDS]
