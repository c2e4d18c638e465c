"""Runnable jobs over a folder of Parquet tables; each takes (spark, input folder) and returns a DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.llm import (
    bit_sliced,
    bpe,
    conversation_repair,
    exact_dedup,
    line_dedup,
    mixing,
    periodic_runs,
    personal_data,
    secret_scan,
    simhash,
    substring_dedup,
    toxicity,
)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Share of tokens that each quality grade is to have after mixing: 0 is poor text, 1 is good text.
QUALITY_WEIGHTS = {0: 0.1, 1: 0.9}


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """Deals documents into ``parts`` folds by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def quality_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """The known quality grades of documents, as (``doc_id``, ``domain``)."""
    return _table(spark, input_dir, "labels").select("doc_id", F.col("quality").alias("domain"))


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The token ranks in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_mixing_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """How often to take each document for nine tenths of all tokens to be good text.

    Some documents have a known quality grade; a classifier learned from them grades all.
    """
    docs, labels = _table(spark, input_dir, "documents"), quality_labels(spark, input_dir)
    return mixing.mixing_rates(docs, labels, QUALITY_WEIGHTS)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """A toxicity score for every document, by a model that never saw the held-out fifth of them."""
    docs, labels = _table(spark, input_dir, "documents"), _table(spark, input_dir, "labels")
    machine = toxicity.train(docs, labels.where(_remainder(5) != 0))
    scores = toxicity.toxicity_scores(docs.select("doc_id", "text"), machine)
    return scores.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's number of BPE tokens, and digests of its ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, input_dir, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, at most three differing bits."""
    groups = simhash.near_duplicate_groups(_table(spark, input_dir, "documents"), shingle_words=3, radius=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth one, over all vectors."""
    return bit_sliced.top_inner_products(_table(spark, input_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Which documents repeat the text of one with a larger id, apart from the case of A-Z."""
    return exact_dedup.exact_duplicates(_table(spark, input_dir, "documents"))


def _span_report(found: DataFrame, kinds: Sequence[str], patterned: int, base: Column) -> DataFrame:
    """How many ``base`` spans of the first ``patterned`` kinds there are, a digest of them, and all spans as text."""

    def count(rank: int) -> Column:
        return F.size(F.filter(base, lambda span: span["rank"] == rank)).cast("long").alias(f"n_{kinds[rank]}")

    def listed(spans: str | Column) -> Column:
        kind = lambda span: F.get(F.array(*map(F.lit, kinds)), span["rank"])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s), s["start"], s["finish"])), ",")

    digest = F.sha2(listed(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, range(patterned)), digest, listed("spans").alias("spans"))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest for the pattern kinds, and all spans as text."""
    found = secret_scan.find_secrets(_table(spark, input_dir, "documents"))
    patterned = len(secret_scan.PATTERNS)
    return _span_report(found, secret_scan.KINDS, patterned, F.filter("spans", lambda s: s["rank"] < patterned))


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest for the patterns, and all spans as text."""
    found = personal_data.find_personal_data(_table(spark, input_dir, "documents"))
    return _span_report(found, personal_data.KINDS, len(personal_data.KINDS), F.filter("spans", lambda s: ~s["learned"]))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of every document repeats 13 or more words of an earlier one, and a digest of what stays."""
    found = substring_dedup.remove_repeats(_table(spark, input_dir, "documents"), window=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents without the lines of passages that appeared before."""
    return line_dedup.drop_repeated_lines(_table(spark, input_dir, "documents"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the one with most periods, and digests of all runs and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    # Of two runs, the one with more periods comes first; fractions are compared by their cross products.
    periods = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(periods(a, b) != 0, F.signum(periods(a, b))).otherwise(
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"]))
    )
    best = F.get(F.array_sort("runs", lambda a, b: order(a, b).cast("int")), F.lit(0))
    listed = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repair_report(conv_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """The faults and repair of every conversation in ``conv_ids`` with lines in ``rows``, and a digest of the repaired lines.

    A conversation without lines has no faults and an empty audit.
    """
    repaired = conversation_repair.repair_conversations(rows)
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired.lines.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(line))["line"], "\n").alias("text"))
    counts = [c for c in repaired.audits.columns if c not in ("conv_id", "audit")]
    return (
        conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        .join(repaired.audits, "conv_id", "left")
        .join(texts, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("repaired_sha256"),
        )
    )
