"""Parsing of the shop's month/day/year date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid date text: one- or two-digit month and day, four-digit year.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Spark datetime pattern for that text; single letters accept zero padding too.
MDY_PATTERN = "M/d/yyyy"


def parse_mdy(text: Column) -> Column:
    """The date of a ``M/d/yyyy`` text, or null when it is null or not a real date."""
    return F.when(text.rlike(MDY_TEXT), F.try_to_date(text, MDY_PATTERN))


def mdy_is_valid(text: Column) -> Column:
    """True when the text is null or a real calendar date in ``M/d/yyyy`` form."""
    return text.isNull() | parse_mdy(text).isNotNull()


def parse_mdy_strict(text: Column, what: str) -> Column:
    """Like :func:`parse_mdy`, but a non-null text that is not a date fails the job.

    The text is parsed once: the failure branch is only reached when the
    parse gave null, and it checks the text alone.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: '"), text, F.lit("'"))).cast("date")
    return F.coalesce(parse_mdy(text), F.when(text.isNotNull(), failure))


# English three-letter month names, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_name(date: Column) -> Column:
    """English three-letter month name, ``Jan`` to ``Dec`` (a lookup, cheaper than date formatting)."""
    number = F.month(date)
    return F.when(number.isNotNull(), F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), number))


def month_number_of_name(name: Column) -> Column:
    """1 for ``Jan`` to 12 for ``Dec``; null for any other text or a null."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), name).cast("int")
    return F.when(position > 0, position)
