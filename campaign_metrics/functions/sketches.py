"""Approximate distinct counts with mergeable HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's register count: about 0.4% relative standard error,
# 32 KiB per sketch; small groups are counted exactly.
SKETCH_LG_K = 16


def approx_distinct(column: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column`` in the group, as a double.

    Uses Spark's DataSketches HLL aggregate, whose compact binary state merges
    cheaply across tasks; 0 for an empty group.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")
