"""Stretches of words that repeat with a fixed period, such as a phrase said ten times in a row.

Periods are searched by octave, from P to 2P - 1. A text is cut into overlapping
tiles for every octave; each tile is solved by itself, on any machine, and what
the tiles of a text find for one period is stitched together. Only the tiles in
which many short word sequences come again within 2P words are cut at all, so
ordinary prose costs one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import slices, stored

REPEATS, LEAST_WORDS = 4, 6
# Periods below this one share one kind of tile, which is compared with itself; it makes TILE words of progress.
SHORT = 16
TILE = 4096
GRAM = 4
RUNS = "array<struct<start:long,length:long,period:long>>"


def word_ids(words: list[bytes]) -> np.ndarray:
    """A number for every word, equal for equal words only."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def _return_distance(ids: np.ndarray) -> np.ndarray:
    """How many words after each position the next ``GRAM`` words come again; the text's length where they don't.

    Sequences are told apart by a hash. Two that share one only make a distance look shorter, so that a tile too many is cut.
    """
    count = len(ids) - GRAM + 1
    grams = sum(ids[i : i + count].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 ** (i + 1) % 2**64 | 1) for i in range(GRAM))
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    distance = np.full(count, len(ids))
    distance[order[again]] = order[again + 1] - order[again]
    return distance


def _stretches(true: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of true values start and end."""
    edges = np.flatnonzero(np.diff(np.r_[False, true, False]))
    return edges[::2], edges[1::2]


def cut_tiles(ids: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """The tiles that may hold part of a run, as (octave, boundary, start, end).

    A run of period q makes at least 3 q positions equal to the one q words on, and all but the last three of
    those have a return distance of q or less. Tiles of an octave P lie around a boundary every 2 P words, so every
    run meets one, and neighbours overlap by more than a period.
    """
    n = len(ids)
    if n < LEAST_WORDS:
        return
    distance = _return_distance(ids)
    if distance.min() >= n:
        return
    starts, ends = _stretches(distance < SHORT)
    long_enough = ends - starts > 1
    near = zip(starts[long_enough] // TILE, (ends[long_enough] + GRAM - 2) // TILE)
    for tile in sorted({t for first, last in near for t in range(first, last + 1)}):
        yield 1, tile * TILE, tile * TILE, min(n, (tile + 1) * TILE + SHORT)
    octave = SHORT
    while octave * REPEATS <= n:
        starts, ends = _stretches(distance < 2 * octave)
        for i in np.flatnonzero(ends - starts >= 3 * octave - GRAM + 1):
            first, step = -(-starts[i] // (2 * octave)), 2 * octave
            for boundary in range(first * step, min(n, ends[i] + GRAM - 1), step):
                yield octave, boundary, max(0, boundary - step), min(n, boundary + 2 * step)
        octave *= 2


def z_function(symbols: list[int]) -> list[int]:
    """For every position, how many symbols from there on equal those from the start on."""
    n, z, left, right = len(symbols), [0] * len(symbols), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        while i + k < n and symbols[k] == symbols[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    if n:
        z[0] = n
    return z


def _solve_short(piece: np.ndarray, open_left: bool, open_right: bool) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(piece))):
        starts, ends = _stretches(piece[:-period] == piece[period:])
        whole = ends - starts >= max(LEAST_WORDS - period, (REPEATS - 1) * period)
        cut = (starts == 0) & open_left | (ends == len(piece) - period) & open_right
        for i in np.flatnonzero(whole | cut):
            yield period, int(starts[i]), int(ends[i])


def solve_tile(
    octave: int, boundary: int, piece: np.ndarray, open_left: bool, open_right: bool
) -> Iterator[tuple[int, int, int]]:
    """What runs leave in a tile, as (period, start, end) of the positions that equal the one a period later.

    ``boundary`` is the place in ``piece`` where two Z-functions meet: one tells how far the words from there on
    equal those a period later, the other does so backwards. A stretch that is too short for a run is kept only
    where it reaches an edge of the tile beyond which the text goes on (``open_left``, ``open_right``). A period is
    left out if it is a multiple of a shorter one, which gives the same run.
    """
    if octave < SHORT:
        yield from _solve_short(piece, open_left, open_right)
        return
    words = piece.tolist()
    onward, before = words[boundary:], words[:boundary][::-1]
    periods = np.arange(octave, min(2 * octave, len(onward)))
    if not len(periods):
        return
    forward = np.array(z_function(onward), np.int64)
    reach = np.maximum.accumulate((np.arange(len(onward)) + forward)[1:])
    shortest = np.searchsorted(reach, periods) + 1
    farthest = words[: boundary + int(periods[-1])][::-1]
    backward = np.array(z_function([*before, -1, *farthest]), np.int64)[boundary + 1 :]
    back, on = backward[periods[-1] - periods], forward[periods]
    whole = back + on >= (REPEATS - 1) * periods
    cut = (back == boundary) & open_left | (on == len(onward) - periods) & open_right
    single = (shortest == periods) | (periods % shortest > 0)
    for i in np.flatnonzero((whole | cut) & single):
        yield int(periods[i]), boundary - int(back[i]), boundary + int(on[i])


def _split(docs: DataFrame, suspects: bool) -> DataFrame:
    """``doc_id``, ``n_words`` and ``words`` (joined by single spaces) of texts that may hold runs, or of all others."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            split = [(t.as_py() or b"").split() for t in batch.column("text")]
            wanted = [i for i, words in enumerate(split) if (next(cut_tiles(word_ids(words)), None) is not None) == suspects]
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(wanted, pa.int64())),
                    "n_words": pa.array([len(split[i]) for i in wanted], pa.int64()),
                    "words": pa.array([b" ".join(split[i]).decode() for i in wanted], pa.string()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(scan, "doc_id long, n_words long, words string")


def _fragments(texts: DataFrame) -> DataFrame:
    """(``row``, ``period``, ``start``, ``end``) of equal positions, from tiles dealt out to all tasks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, text in zip(batch.column("row"), batch.column("words")):
                ids = word_ids(text.as_py().split(" ")).astype(np.int32)
                tiles = list(cut_tiles(ids))
                # A few thousand words at a time, as tiles overlap and the octaves repeat them.
                for at in range(0, len(tiles), 256):
                    octave, boundary, start, end = zip(*tiles[at : at + 256])
                    yield pa.record_batch(
                        {
                            "row": pa.array([row.as_py()] * len(start), pa.int64()),
                            "octave": pa.array(octave, pa.int64()),
                            "boundary": pa.array(boundary, pa.int64()),
                            "start": pa.array(start, pa.int64()),
                            "more": pa.array([e < len(ids) for e in end]),
                            "ids": pa.array([ids[s:e].tobytes() for s, e in zip(start, end)], pa.binary()),
                        }
                    )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for tile in batch.to_pylist():
                start, piece = tile["start"], np.frombuffer(tile["ids"], np.int32)
                stretches = solve_tile(tile["octave"], tile["boundary"] - start, piece, start > 0, tile["more"])
                found += [(tile["row"], period, start + a, start + b) for period, a, b in stretches]
            columns = zip(*found) if found else [()] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["row", "period", "start", "end"])

    tiles = texts.select("row", "words").mapInArrow(
        cut, "row long, octave long, boundary long, start long, more boolean, ids binary"
    )
    return tiles.repartition("row", "octave", "boundary").mapInArrow(solve, "row long, period long, start long, end long")


def stitch(fragments: DataFrame) -> DataFrame:
    """The runs of every text (``row``, ``runs``) from the fragments that its tiles found for each period."""
    ordered = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    joined = fragments.withColumn("apart", apart).withColumn("run", F.sum("apart").over(ordered))
    runs = joined.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period")))
    # The same words with a multiple of the period are the same run.
    runs = runs.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse(words: list[str], runs: list[dict]) -> list[str]:
    """``words`` without those that a run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        change[run["start"] + run["period"]] += 1
        change[run["start"] + run["length"]] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``REPEATS`` times its smallest period, in which words
    a period apart are equal and which can't be extended. Returns one row per row of ``docs``: ``doc_id``,
    ``n_words``, ``runs`` (start, length, period; in order of start, then length) and ``collapsed``, the words that
    stay, joined by single spaces. Words are separated by ASCII white space. Null and empty texts have no words and
    no runs; repeated rows each keep their own row.
    """
    none = F.array().cast(RUNS)
    plain = _split(docs, suspects=False).select("doc_id", "n_words", none.alias("runs"), F.col("words").alias("collapsed"))
    texts = stored(_split(docs, suspects=True).withColumn("row", F.monotonically_increasing_id()))
    found = texts.join(stitch(_fragments(texts)), "row", "left").select(
        "doc_id", "n_words", F.coalesce("runs", none).alias("runs"), "words"
    )

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs = zip(batch.column("words"), batch.column("runs"))
            kept = [" ".join(collapse(w.as_py().split(" "), r.as_py())) for w, r in pairs]
            yield pa.record_batch([*batch.columns[:3], pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return plain.unionByName(found.mapInArrow(shorten, f"doc_id long, n_words long, runs {RUNS}, collapsed string"))
