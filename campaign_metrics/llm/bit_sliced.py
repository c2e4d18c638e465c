"""Exact top-k search by inner product over a bit-sliced index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored

ROWS_PER_BLOCK = 1 << 14
QUERIES_PER_BLOCK = 1 << 9


def quantised(vectors: DataFrame, levels: int) -> DataFrame:
    """(``vec_id``, ``q``): every component x as floor(``levels`` * x), computed in double precision.

    Vectors that are null or hold a null or non-finite component are left out,
    and so are rows without an id. Of rows that share an id the one with the
    largest vector stays.
    """
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(number(x)) & (F.abs(number(x)) < float("inf")))
    rows = vectors.where(usable & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    values = F.transform("embedding", lambda x: F.floor(number(x) * levels).cast("long"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(values).alias("q"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of up to about ``size``: ``block``, ``ids`` and ``vectors`` as lists, ordered by id."""
    count = rows.count()
    block: Column = F.pmod(F.xxhash64("vec_id"), F.lit(count // size + 1)).cast("int")
    rows = rows.groupBy(F.size("q").alias("width"), block.alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("vec_id", "q"))).alias("rows")
    )
    return rows.select("width", "block", F.col("rows.vec_id").alias("ids"), F.flatten("rows.q").alias("vectors"))


def bit_slices(values: np.ndarray) -> np.ndarray:
    """The bits of non-negative integers as bitmaps over the rows: (bit, attribute, packed rows)."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    rows = -len(values) % 64
    slices = [np.packbits((values >> b & 1).astype(bool), axis=0, bitorder="little") for b in range(bits)]
    packed = np.zeros((bits, values.shape[1], (len(values) + rows) // 8), np.uint8)
    packed[:, :, : slices[0].shape[0]] = np.stack(slices).transpose(0, 2, 1)
    return packed.view(np.uint64)


def added(levels: dict[int, list[np.ndarray]]) -> np.ndarray:
    """The slices of a sum, least significant first, from bitmaps grouped by the power of two they count.

    Three bitmaps of a power make one of it and one of the next, until one of each is left.
    """
    sums, power = [], 0
    while power <= max(levels):
        maps = np.concatenate(levels.get(power) or [np.zeros((1, levels[max(levels)][0].shape[1]), np.uint64)])
        carried = []
        while len(maps) > 1:
            third = len(maps) // 3
            if third:
                a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
                either = a ^ b
                carried.append((a & b) | (c & either))
                maps = np.concatenate([either ^ c, maps[3 * third :]])
            else:
                carried.append(maps[:1] & maps[1:])
                maps = maps[:1] ^ maps[1:]
        if carried:
            levels.setdefault(power + 1, []).extend(carried)
        sums.append(maps[0])
        power += 1
    return np.stack(sums)


def largest(sums: np.ndarray, rows: int, k: int) -> np.ndarray:
    """The rows of the ``k`` largest sums, ties to the first rows, from the most significant slice downward."""
    sure = np.zeros(sums.shape[1], np.uint64)
    tied = np.packbits(np.arange(sums.shape[1] * 64) < rows, bitorder="little").view(np.uint64)
    found = 0
    for piece in sums[::-1]:
        ones = tied & piece
        count = int(np.bitwise_count(ones).sum())
        if found + count > k:
            tied = ones
        else:
            sure, found, tied = sure | ones, found + count, tied & ~piece
    places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([places(sure), places(tied)[: k - found]])


def search_block(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list:
    """(query id, row id, score) of every query's ``k`` best rows of a block, its own row left out.

    Values are shifted to start at zero. A negative weight counts the distance
    from the top instead, which is the complement of all bits, so only sums of
    non-negative numbers are needed; the constant that this adds changes no order.
    """
    slices = bit_slices(values - values.min(axis=0))
    found = []
    for query_id, query in zip(query_ids, queries):
        flip = np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))[:, None]
        weight = np.abs(query)
        levels: dict[int, list[np.ndarray]] = {}
        for w in range(int(weight.max(initial=0)).bit_length()):
            used = np.flatnonzero(weight >> w & 1)
            for b in range(len(slices)) if len(used) else ():
                levels.setdefault(w + b, []).append(slices[b, used] ^ flip[used])
        sums = added(levels) if levels else np.zeros((1, slices.shape[2]), np.uint64)
        best = largest(sums, len(ids), k + 1)
        best = best[ids[best] != query_id]
        scores = values[best] @ query
        order = np.lexsort((ids[best], -scores))[:k]
        found.extend(zip([query_id] * len(order), ids[best[order]], scores[order]))
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, levels: int = 64) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every query row, by exact search.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller ``vec_id``. ``vectors`` has ``vec_id`` and ``embedding``, and
    ``is_query`` picks the queries among them. A query's own row isn't a
    candidate, and only vectors of the same length are compared. Queries with
    fewer candidates get all of them.

    Rows and queries are packed into blocks of bounded size, and every block of
    queries visits every block of rows, which returns ``k`` rows a query. So no
    task needs more than two blocks.
    """
    rows = stored(quantised(vectors, levels))
    queries = rows.where(is_query)
    row_blocks = stored(_blocks(rows, ROWS_PER_BLOCK))
    query_blocks = _blocks(queries, QUERIES_PER_BLOCK).toDF("width", "query_block", "query_ids", "queries")
    visits = stored(row_blocks.select("width", "block").join(query_blocks, "width")).join(row_blocks, ["width", "block"])

    def search(visit: pa.Table) -> pa.Table:
        ids, values, query_ids, queries = (
            visit.column(c).combine_chunks()[0].values.to_numpy() for c in ("ids", "vectors", "query_ids", "queries")
        )
        shape = (-1, len(values) // len(ids))
        found = search_block(ids, values.reshape(shape), query_ids, queries.reshape(shape), k)
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.table([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = visits.groupBy("width", "block", "query_block").applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
