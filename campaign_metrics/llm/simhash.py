"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.components import connected_components
from campaign_metrics.llm.storage import stored

BITS = 64
HASH_SEED = 42
# Shingles whose hashes are unpacked at once, which bounds memory for very long texts.
SHINGLE_BLOCK = 1 << 15
# Up to this many fingerprints in a bucket are compared directly; beyond it, neighbours are looked up.
DIRECT_COMPARISONS = 8192


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if it is set in over half of its shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles].tolist(), ends[-shingles:].tolist()
    counts = np.zeros(BITS, np.int64)
    for at in range(0, shingles, SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK], ends[at : at + SHINGLE_BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(line[s:e], HASH_SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > shingles, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``): the 64-bit SimHash of each whole text as a signed long.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is hashed whole; a null text or one
    without words gets fingerprint zero.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py() or b"", shingle_words) for t in batch.column("text")]
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))}
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two fingerprints at most ``radius`` bits apart agree on all bits of some mask.

    Bit i carries a non-zero vector of radius + 1 binary digits. For each
    non-zero vector v, the bits whose vector has an odd product with v are
    compared. Any ``radius`` vectors are all orthogonal to some v, which then
    compares none of the differing bits. The bits it leaves free are dealt
    into radius + 1 parts, of which one holds no difference either, and that
    part is compared too. For 64 bits and radius 3 this makes 60 masks that
    leave at most 24 bits free, so a bucket never holds over 2^24 fingerprints.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = []
    for v in range(1, 2 ** (radius + 1)):
        compared = [i for i in range(BITS) if (vectors[i] & v).bit_count() % 2 == 1]
        free = [i for i in range(BITS) if i not in compared]
        for part in range(radius + 1):
            masks.append(sum(1 << i for i in [*compared, *free[part :: radius + 1]]))
    return masks


def _bucket_links(values: np.ndarray, radius: int, flips: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the members of one bucket exactly as all links of at most ``radius`` bits would.

    ``values`` are distinct and sorted; ``flips`` are the differences that two
    members can have. Each group found is returned as links to its first member.
    """
    links, left = [], values
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            if len(left) <= DIRECT_COMPARISONS:
                near = np.bitwise_count(left ^ reached.pop()) <= radius
            else:
                wanted = reached.pop() ^ flips
                at = np.searchsorted(left, wanted).clip(max=len(left) - 1)
                near = np.zeros(len(left), bool)
                near[at[left[at] == wanted]] = True
            if near.any():
                found = left[near]
                left = left[~near]
                reached.extend(found)
                links.extend((int(x), int(root)) for x in found)
    return links


def _flips(mask: int, radius: int) -> np.ndarray:
    """All differences of 1 to ``radius`` bits among the bits that ``mask`` leaves free."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return np.array([sum(c) for n in range(1, radius + 1) for c in combinations(free, n)], np.uint64)


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints as all pairs within ``radius`` bits do.

    Every fingerprint goes into one bucket per covering mask. Members of a
    bucket are compared there, and only links to one member of each connected
    group leave it, never all pairs.
    """
    masks = covering_masks(radius)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])
    rows = distinct.select("fingerprint", F.posexplode(keys).alias("mask", "key"))
    buckets = rows.repartition("mask", "key").sortWithinPartitions("mask", "key", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}

        def search(mask: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
            found = []
            for start, end in bounds:
                flips = np.zeros(0, np.uint64)
                if end - start > DIRECT_COMPARISONS:
                    flips = known.setdefault(int(mask[start]), _flips(masks[mask[start]], radius))
                found.extend(_bucket_links(np.sort(values[start:end].view(np.uint64)), radius, flips))
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

        # Parts of the bucket that the next batch may continue, as (mask, key, fingerprint) arrays.
        open_parts: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            part = tuple(batch.column(c).to_numpy() for c in ("mask", "key", "fingerprint"))
            if not len(part[0]):
                continue
            if open_parts and (part[0][-1], part[1][-1]) == (open_parts[0][0][0], open_parts[0][1][0]):
                open_parts.append(part)
                continue
            mask, key, value = (np.concatenate(x) for x in zip(*open_parts, part))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])])
            bounds = np.column_stack((starts[:-1], starts[1:]))
            yield search(mask, value, bounds[bounds[:, 1] - bounds[:, 0] > 1])
            open_parts = [tuple(x[starts[-1] :] for x in (mask, key, value))]
        if open_parts:
            mask, _, value = (np.concatenate(x) for x in zip(*open_parts))
            yield search(mask, value, np.array([[0, len(value)]]))

    return buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that a document reaches
    over such links, itself included. Rows that repeat a ``doc_id`` each get a
    row; a null ``doc_id`` links others but never names a group.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(distinct, radius))
    member = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(member.join(named, "component").select("fingerprint", "component_id"))
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` that name their group: one document of each group of near-duplicates.

    Rows that repeat the id of a document that stays all stay, and so do rows
    without an id. All columns are kept as they are.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    gone = stored(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("gone")).distinct())
    # Joined in the same way at every size, so that small runs show what large ones need.
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["gone"], "left_anti")
