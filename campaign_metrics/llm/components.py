"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (``node``, ``component``).

    ``links`` has two long columns, ``a`` and ``b``; nulls and self-links are
    ignored, and a node without a link to another one has no row in the result.

    Links are rewired in two alternating steps until nothing changes: every
    node hands its larger neighbours to the smallest node it knows, then its
    smaller ones. The number of steps grows with the logarithm of the longest
    chain. Each step joins two stored tables on the node, so Spark can split
    the rows of a node that has very many links.
    """
    pairs = links.where(F.col("a") != F.col("b"))
    edges = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        around = edges.union(edges.select("b", "a"))
        nearest = stored(around.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("low")))
        larger = around.where("b > a").join(nearest, F.col("a") == F.col("node"))
        edges = stored(larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        nearest = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")))
        smaller = edges.join(nearest, F.col("a") == F.col("node")).where("b > low").select("b", "low")
        edges = stored(smaller.union(nearest).distinct().toDF("a", "b"))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.toDF("node", "component")
