"""Passages of three or more lines that appeared before, removed line by line."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campaign_metrics.llm.storage import stored, unused_name

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per three consecutive lines: ``doc_id``, ``key`` of the document, ``at`` and the ``window`` hash.

    Blank lines are passed over, and ``at`` counts the others from 0.
    """
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.split("text", "\n", -1).alias("lines"))
    hashes = F.transform(F.filter("lines", lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW_LINES)
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW_LINES)]))
    rows = lines.select("doc_id", "key", hashes.alias("hashes")).where(F.size("hashes") >= WINDOW_LINES)
    return rows.select("doc_id", "key", F.posexplode(windows).alias("at", "window"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(``key``, ``covered``): per document the lines inside a window that appeared earlier.

    Earlier means in a document with a smaller id, or further up in the same
    one. ``covered`` lists positions among the lines that aren't blank.
    """
    windows = stored(line_windows(docs))
    place = F.struct("doc_id", "key", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = stored(first.where("first < last").select("window", "first"))
    later = windows.join(first, "window").where(place > F.col("first")).select("key", "at").distinct()
    starts = later.groupBy("key").agg(F.collect_list("at").alias("starts"))
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + WINDOW_LINES - 1)))
    return starts.select("key", F.array_distinct(covered).alias("covered"))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, covered: pd.Series) -> pd.Series:
    """The texts without their covered lines and the blank lines that follow these."""

    def clean(text: str | None, places: np.ndarray | None) -> str | None:
        if text is None or places is None:
            return text
        lines = text.split("\n")
        # The number of lines up to here that aren't blank; a blank line shares that of the line before.
        at = np.cumsum([line.strip(" ") != "" for line in lines]) - 1
        return "\n".join(lines[i] for i in np.flatnonzero(~np.isin(at, places)))

    return pd.Series([clean(*row) for row in zip(texts, covered)], dtype=object)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of passages that appeared before; all other columns are kept.

    A passage is three or more consecutive lines, blank ones aside. Its first
    occurrence stays, by document id and then by place, so every line remains
    somewhere. A blank line goes with the line before it. A document that
    loses all its lines keeps its row with an empty text. Null texts and
    texts of fewer than three lines stay as they are. Rows that repeat both id
    and text are treated as one document and all stay.
    """
    key, covered = unused_name(docs, "key"), unused_name(docs, "covered")
    found = stored(repeated_lines(docs)).toDF(key, covered)
    # Joined in the same way at every size, so that small runs show what large ones need.
    joined = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(found.hint("merge"), key, "left")
    # Else Spark would clean each text again for a filter on the result, in a second set of Python processes.
    cleaned = _without_lines.asNondeterministic()("text", covered)
    text = F.when(F.col(covered).isNull(), F.col("text")).otherwise(cleaned)
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
