"""Conversation repair against a search of all edits. All chat turns are made up for the tests."""

import functools
import random

import pytest

from campaign_metrics.llm import conversation_repair
from campaign_metrics.llm.conversation_repair import Powers, repair, repair_conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(lines):
    seen, found = set(), []
    for line in lines:
        text = line[1].strip()
        found.append("blank" if not text else "duplicate" if line in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(line)
    return found


def plain_repair(lines):
    """The cheapest edits by trying all, as (cost, audit, repaired lines)."""
    fault = faults(lines)

    @functools.cache
    def best(i, last, inserted):
        role = FOLLOWS[last][-1]
        options = [(0, "", ())] if i == len(lines) and last in ("", "a") else []

        def add(cost, letter, line, rest):
            options.append((cost + rest[0], letter + rest[1], line + rest[2]))

        if inserted < 3:
            add(3, "I", ((NAMES[role], ""),), best(i, role, inserted + 1))
        if i < len(lines):
            own, text = lines[i]
            more = 3 * (fault[i] == "truncated")
            add(4, "D", (), best(i + 1, last, 0))
            if fault[i] in ("", "truncated"):
                add(3 + more, "R", ((NAMES[role], text),), best(i + 1, role, 0))
                if own and own[0] in FOLLOWS[last]:
                    add(more, "K", (lines[i],), best(i + 1, own[0], 0))
        return min(options, default=(10**9, "~", ()))

    return best(0, "", 0)


def conversation(chance, length):
    says = ["Yes.", "No!", "Why?", "and then", " ", "", "Well. \n"] + [f"Line {i}." for i in range(20)]
    return [(chance.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), chance.choice(says)) for _ in range(length)]


@pytest.mark.parametrize("piece", [3, 4096])
def test_repairs_are_cheapest(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    chance = random.Random(piece)
    talks = {i: conversation(chance, chance.randint(1, 12)) for i in range(80)}
    rows = [(i, turn * 2 if turn else None, *line, "x", 0) for i, lines in talks.items() for turn, line in enumerate(lines)]
    chance.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string, at int")
    repaired = repair_conversations(df)
    lines = {}
    for r in sorted(repaired.lines.collect(), key=lambda r: r.position):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    audits = {r.conv_id: r for r in repaired.audits.collect()}
    assert set(audits) == set(talks)
    for i, said in talks.items():
        cost, audit, result = plain_repair(tuple(said))
        found = faults(said)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        gaps = max(len(said) - 2, 0)  # only even turn numbers are there, and the first has none
        want = (gaps, *map(found.count, ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs))
        assert tuple(audits[i])[1:] == (*want, cost, audit)
        assert tuple(lines.get(i, [])) == result


def test_copies_of_a_line_and_nulls(spark):
    rows = [(None, 1, "user", "Hi."), (1, 1, None, None), (2, 1, "user", "Hi.")] + [(2, 2, "assistant", "Yes.")] * 50
    repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    audits = {r.conv_id: (r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in repaired.audits.collect()}
    assert audits == {None: (0, 0, 0, 3, "KI"), 1: (1, 0, 0, 4, "D"), 2: (0, 49, 49, 196, "KK" + "D" * 49)}
    assert sorted((r.conv_id or 0, r.position, r.text) for r in repaired.lines.collect()) == [
        (0, 0, "Hi."), (0, 1, ""), (2, 0, "Hi."), (2, 1, "Yes."),
    ]


def test_long_runs_agree_with_single_steps():
    powers = Powers()
    for symbol in range(16):
        after = conversation_repair.END
        for _ in range(3000):
            after = powers.advance(symbol, 1, after)
        assert repair(((symbol, 3000),), powers)[0] == after[0]


def test_no_rows(spark):
    repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.audits.collect() == repaired.lines.collect() == []
