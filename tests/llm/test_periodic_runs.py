"""Periodic runs against a search of every period."""

import random

import numpy as np
import pytest

from campaign_metrics.llm import periodic_runs
from campaign_metrics.llm.periodic_runs import cut_tiles, periodic_runs as find_runs, solve_tile


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(chance, most):
    words = [f"w{chance.randrange(chance.choice([1, 2, 3, 1000]))}" for _ in range(chance.randint(0, most))]
    for _ in range(chance.randint(0, 3)):
        if len(words) > 10:
            start = chance.randrange(len(words))
            period = chance.randint(1, max(1, (len(words) - start) // 3))
            for i in range(start + period, min(len(words), start + chance.randint(2, 12) * period)):
                words[i] = words[i - period]
    return words


@pytest.mark.parametrize("tile", [16, 40, 4096])
def test_tiles_cover_every_run(monkeypatch, tile):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    chance = random.Random(tile)
    for _ in range(200):
        words = random_words(chance, 500)
        ids = periodic_runs.word_ids([w.encode() for w in words])
        equal = {}
        for octave, boundary, start, end in cut_tiles(ids):
            for period, a, b in solve_tile(octave, boundary - start, ids[start:end], start > 0, end < len(ids)):
                equal.setdefault(period, set()).update(range(start + a, start + b))
        for start, length, period in plain_runs(words):
            assert set(range(start, start + length - period)) <= equal[period]


def test_runs_and_shortened_texts(spark):
    chance = random.Random(5)
    texts = [" ".join(random_words(chance, 400)) for _ in range(60)]
    texts += [None, "", " \t\n", "a a a a a", "a\ta\na  a a a", "ö x ö x ö x ö x ö", "go " * 30_000, texts[0], texts[0]]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, texts[0], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, runs string")
    found = find_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, *_ in rows:
        words, result = (text or "").split(), by_id[doc_id]
        runs = [(0, len(words), 1)] if len(words) == 30_000 else plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert result.n_words == len(words)
        assert [tuple(r) for r in result.runs] == runs
        assert result.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_hash_collisions_only_cost_time(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_return_distance", lambda ids: np.ones(len(ids) - 3, np.int64))
    ids = np.arange(300)
    assert not [f for o, b, s, e in cut_tiles(ids) for f in solve_tile(o, b - s, ids[s:e], False, False)]


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
