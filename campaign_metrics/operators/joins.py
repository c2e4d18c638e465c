"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_metrics.sources.schemas import BROADCAST_ROW_LIMIT


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` provably holds at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a large input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, witness: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is proven to be small.

    ``witness`` is a cheaper DataFrame with the same number of rows as ``df``
    (for example the raw table ``df`` was derived from). When the bound does not
    hold, ``df`` is returned unchanged and the planner picks a shuffle join.
    """
    probe = df if witness is None else witness
    return F.broadcast(df) if has_at_most(probe, max_rows) else df
