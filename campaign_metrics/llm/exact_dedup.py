"""Exact duplicates by content-defined chunks, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_metrics.llm.storage import stored, unused_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A chunk ends at the first sentence or line end after 1,024 characters. Where none follows
# within 8,192 characters, the chunk is that long; the last chunk takes what is left.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def folded(text: Column) -> Column:
    """The text with the letters A-Z, and no others, in lower case; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return F.when(F.length(whole) == F.octet_length(whole), F.lower(whole)).otherwise(F.translate(whole, UPPER, LOWER))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_hashes(docs: DataFrame) -> DataFrame:
    """One row with the list of chunk hashes (``hashes``) that stand for more than one text.

    Every chunk of the collection is compared in full with those of equal
    hash. Hashes have 64 bits, so the list is all but always empty: for 10^11
    different chunks a few hundred entries are expected.
    """
    chunks = docs.select(F.explode(_chunks(folded(F.col("text")))).alias("chunk"))
    texts = chunks.select(F.xxhash64("chunk").alias("hash"), "chunk").distinct()
    shared = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return shared.agg(F.collect_list("hash").alias("hashes"))


def recipes(docs: DataFrame) -> DataFrame:
    """Each document's ordered list of chunk identifiers (``recipe``) and its text's SHA-256.

    A chunk is identified by its hash, or by hash and text where the hash
    stands for several texts. So two texts are equal exactly when their
    recipes are.
    """
    unsure = stored(ambiguous_hashes(docs)).scalar()
    text = docs.select("doc_id", folded(F.col("text")).alias("text"))
    listed = text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), _chunks(F.col("text")).alias("chunks"))
    known = listed.withColumn("unsure", unsure)
    identifier = F.transform(
        "chunks",
        lambda chunk: F.struct(
            F.xxhash64(chunk).alias("hash"),
            F.when(F.array_contains("unsure", F.xxhash64(chunk)), chunk).alias("text"),
        ),
    )
    return known.select("doc_id", "text_sha256", identifier.alias("recipe"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark all but one of the documents whose texts are equal apart from the case of A-Z.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    id among the equal texts), ``group_size``, ``kept`` and ``text_sha256`` of
    the lower-cased text. Null texts count as empty and equal each other. A
    null ``doc_id`` is kept only where no equal text has an id. Rows that
    repeat both id and text count separately and share their fate.

    Texts are moved once, as chunks, to tell equal hashes from equal chunks.
    From then on only the lists of identifiers are compared. Equal lists are
    counted before they are shuffled, and the join back reads stored tables,
    so Spark can split a group that holds much of the collection.
    """
    listed = stored(recipes(docs))
    groups = stored(
        listed.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return listed.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id repeats, with all their columns."""
    gone = unused_name(docs, "gone")
    dropped = stored(exact_duplicates(docs).where("not kept").select(F.col("doc_id").alias(gone)).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped[gone], "left_anti")
