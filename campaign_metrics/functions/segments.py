"""Customer tenure segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_MAX_MONTHS = 6  # tenure up to this many months is a new customer
LOYAL_MIN_MONTHS = 24  # tenure from this many months on is a loyal customer


def tenure_segment(tenure: Column, new_max: int = NEW_MAX_MONTHS, loyal_min: int = LOYAL_MIN_MONTHS) -> Column:
    """``New`` up to ``new_max`` months, ``Established`` below ``loyal_min``, else ``Loyal``.

    A null tenure falls through to ``Loyal``.
    """
    return (
        F.when(tenure <= new_max, F.lit("New"))
        .when(tenure < loyal_min, F.lit("Established"))
        .otherwise(F.lit("Loyal"))
    )
