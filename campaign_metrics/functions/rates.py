"""Parsing of tax-rate text such as ``18%``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_rate(text: Column) -> Column:
    """The whole number that is left of ``text`` without its percent signs, or null where that is none."""
    digits = F.replace(text, F.lit("%"), F.lit(""))
    return F.when(digits.rlike(r"^[0-9]+\z"), digits.try_cast("int"))


def rate_is_valid(text: Column) -> Column:
    """True when the text is null or a whole percentage such as ``18%``, with any number of percent signs."""
    return text.isNull() | parse_rate(text).isNotNull()


def parse_rate_strict(text: Column) -> Column:
    """The whole-number rate of ``text`` with percent signs removed; other text fails the job."""
    failure = F.raise_error(F.concat(F.lit("malformed tax rate: '"), text, F.lit("'"))).cast("int")
    return F.coalesce(parse_rate(text), F.when(text.isNotNull(), failure))
