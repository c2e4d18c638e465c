"""Passages that repeat across documents, by relative Lempel-Ziv parsing of whole texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Of every window's 64-bit hash 7 bytes are sent; the block it belongs to tells the rest.
HASH_BYTES = 7
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Even small collections are dealt into this many parts, so that they spread over machines.
LEAST_PARTS = 64
# Stands for a null id and comes before all others.
NO_ID = -(1 << 63)


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """A 64-bit hash of every ``window`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - window + 1)
    total = np.zeros(count, np.uint64)
    for i in range(window):
        total = total * MULTIPLIER + hashes[i : i + count]
    total = (total ^ (total >> np.uint64(32))) * MULTIPLIER
    return total ^ (total >> np.uint64(29))


@dataclass
class Part:
    """Some documents in order of their ids, and the different windows in them.

    Windows are ordered by the reference block that indexes them (``bounds``
    has where each block's begin) and by ``owner``, the first document here that
    has them, and ``start``, the word where they first begin there. ``places``
    tells for each document which ones its text consists of.
    """

    ids: np.ndarray
    words: list[list[bytes]]
    places: list[np.ndarray]
    owner: np.ndarray
    start: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, window: int, blocks: int) -> Part:
        ids = docs.column("doc_id").fill_null(NO_ID).to_numpy()
        order = np.lexsort((docs.column("key").to_numpy(), ids))
        words = [(t.as_py() or b"").split() for t in docs.column("text").take(pa.array(order))]
        found = [window_hashes(w, window) for w in words]
        counts = [len(f) for f in found]
        row = np.repeat(np.arange(len(ids)), counts)
        hashes, first, place = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *found]), return_index=True, return_inverse=True
        )
        block = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        by_block = np.lexsort((first, block))
        rank = np.empty(len(hashes), np.int64)
        rank[by_block] = np.arange(len(hashes))
        return cls(
            ids[order],
            words,
            np.split(rank[place], np.cumsum(counts)[:-1]),
            row[first][by_block],
            (first - np.cumsum([0, *counts])[row[first]])[by_block],
            hashes[by_block],
            np.searchsorted(block[by_block], np.arange(blocks + 1)),
        )

    def requests(self) -> list[dict]:
        """For each reference block, the windows that it indexes: first documents, windows of each, starts, hashes."""
        packed = self.hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        rows = []
        for block in np.flatnonzero(np.diff(self.bounds)):
            chosen = slice(self.bounds[block], self.bounds[block + 1])
            owners, counts = np.unique(self.owner[chosen], return_counts=True)
            starts = self.start[chosen]
            starts = starts.astype(np.min_scalar_type(starts.max()))
            rows.append(
                {
                    "block": block,
                    "doc_ids": self.ids[owners],
                    "counts": counts,
                    "starts": starts.tobytes(),
                    "hashes": packed[chosen].tobytes(),
                }
            )
        return rows


def _sources(requests: pa.Table) -> pa.Table:
    """What a reference block answers: which windows a document of another part has first, its id and where they start."""
    flat = lambda name: np.concatenate([x.values.to_numpy() for x in requests.column(name)])
    ids = np.repeat(flat("doc_ids"), flat("counts"))
    packed = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, HASH_BYTES) for x in requests.column("hashes")]
    begin = np.cumsum([0, *map(len, packed)])
    starts = [x.as_py() for x in requests.column("starts")]
    starts = np.concatenate([np.frombuffer(x, f"u{len(x) // len(p)}").astype(np.int32) for x, p in zip(starts, packed)])
    hashes = np.zeros((len(ids), 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.concatenate(packed)
    hashes = hashes.view(np.uint64).ravel()
    order = np.lexsort((ids, hashes))
    fresh = np.r_[True, hashes[order][1:] != hashes[order][:-1]]
    earliest = np.empty(len(ids), np.int64)
    earliest[order] = order[fresh][np.cumsum(fresh) - 1]
    source, starts = ids[earliest], starts[earliest]
    known = [np.flatnonzero(source[a:b] < ids[a:b]) for a, b in zip(begin, begin[1:])]
    return pa.table(
        {
            "part": requests.column("part"),
            "block": requests.column("block"),
            "places": pa.array(known, pa.list_(pa.int32())),
            "sources": pa.array([source[a + k] for a, k in zip(begin, known)], pa.list_(pa.int64())),
            "starts": pa.array([starts[a + k] for a, k in zip(begin, known)], pa.list_(pa.int32())),
        }
    )


def factors(doc_id: int, sources: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Stretches copied from documents with smaller ids: (first word, length, source id, first word there) each.

    ``sources`` has for every window of the text the smallest id of a document
    with the same one, and ``starts`` where it begins there. Parsing is greedy: a
    factor goes on for as long as its source goes on with the same words.
    Windows across its end are checked by themselves and, if found elsewhere,
    open the next factor right behind it.
    """
    copied = sources < doc_id
    breaks = (sources[1:] != sources[:-1]) | (starts[1:] != starts[:-1] + 1)
    first, last = np.flatnonzero(copied & np.r_[True, breaks]), np.flatnonzero(copied & np.r_[breaks, True])
    stop = last + window
    start = np.maximum(first, np.r_[0, stop[:-1]])
    return np.column_stack((start, stop - start, sources[first], starts[first] + start - first))


def remove_repeats(docs: DataFrame, window: int = 13, part_bytes: int = 1 << 23) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (removed stretches as structs of first word, length, the id of the
    document they come from and the first word there) and ``kept``, the words that stay, joined by
    one space. A word goes if any ``window`` consecutive words around it also
    start in a document with a smaller id; all windows are judged on the texts
    as given. Words are split at ASCII white space and compared as they are.
    Null texts have no words. Rows that share an id never remove each other's
    words; a row without an id comes before all others.

    Documents are dealt at random into parts of about ``part_bytes`` of text,
    and the index of all windows into as many reference blocks. A part asks each
    block once about its different windows, so a passage that a third of all
    documents hold costs no more than any other, and then parses its documents
    by the answers. A task holds one part or block at a time; more bytes make
    fewer and longer messages between them, which suits collections of many
    terabytes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, int(size // part_bytes) + 1)
    key = F.xxhash64("doc_id", "text")
    texts = docs.select(
        F.pmod(key, F.lit(parts)).cast("int").alias("part"),
        key.alias("key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
    )

    def ask(part: pa.Table) -> pa.Table:
        lists = {"doc_ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int32())}
        schema = pa.schema({"block": pa.int32(), **lists, "starts": pa.binary(), "hashes": pa.binary()})
        rows = pa.Table.from_pylist(Part.of(part, window, parts).requests(), schema)
        return rows.add_column(0, "part", pa.array(np.full(len(rows), part.column("part")[0].as_py(), np.int32)))

    requests = texts.groupBy("part").applyInArrow(
        ask, "part int, block int, doc_ids array<long>, counts array<int>, starts binary, hashes binary"
    )
    answers = requests.groupBy("block").applyInArrow(
        _sources, "part int, block int, places array<int>, sources array<long>, starts array<int>"
    )

    def clean(docs: pa.Table, answers: pa.Table) -> pa.Table:
        part = Part.of(docs, window, parts)
        sources, starts = part.ids[part.owner], part.start
        for block, places, *found in zip(*(answers.column(c) for c in ("block", "places", "sources", "starts"))):
            at = part.bounds[block.as_py()] + places.values.to_numpy()
            sources[at], starts[at] = (x.values.to_numpy() for x in found)
        rows = []
        for doc_id, words, places in zip(part.ids.tolist(), part.words, part.places):
            spans = factors(doc_id, sources[places], starts[places], window).tolist() if len(places) else []
            kept, at = [], 0
            for start, length, *_ in spans:
                kept += words[at:start]
                at = start + length
            rows.append(
                {
                    "doc_id": None if doc_id == NO_ID else doc_id,
                    "n_words": len(words),
                    "n_removed": sum(length for _, length, *_ in spans),
                    "spans": [
                        {"start": s, "length": n, "source_id": None if source == NO_ID else source, "source_start": at}
                        for s, n, source, at in spans
                    ],
                    "kept": b" ".join(kept + words[at:]),
                }
            )
        span = pa.struct({"start": pa.int32(), "length": pa.int32(), "source_id": pa.int64(), "source_start": pa.int32()})
        types = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "spans": pa.list_(span)}
        return pa.Table.from_pylist(rows, pa.schema({**types, "kept": pa.binary()}))

    span = "struct<start:int,length:int,source_id:long,source_start:int>"
    found = texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        clean, f"doc_id long, n_words long, n_removed long, spans array<{span}>, kept binary"
    )
    return found.withColumn("kept", F.col("kept").cast("string"))
