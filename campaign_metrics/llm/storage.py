"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 22


def work_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary folder."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if named:
        return named.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
    return tempfile.mkdtemp(prefix="run-")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return it read back.

    This cuts the lineage, so a lost executor costs at most the job at hand,
    and it lets later joins on the table be split where a key is frequent.
    """
    path = f"{work_folder(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``doc_id``, ``text`` as UTF-8 bytes (null: empty) and ``block``.

    ``block`` deals documents out at random over so many blocks that each
    holds about ``block_bytes`` of text, however large the collection is.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    return docs.select(
        "doc_id",
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
    )


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, as words and tokens take up many times a text's length."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
