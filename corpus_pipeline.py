"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, input folder) and returns the rows for the next
one; all but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_metrics.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from campaign_metrics.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't find toxic."""
    machine = toxicity.train(docs, spark.read.parquet(f"{input_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, machine)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents without passages that appeared before; those that held nothing else go."""
    clean = line_dedup.drop_repeated_lines(docs.withColumn("n_chars", F.length("text")))
    emptied = (F.col("text") == "") & (F.col("n_chars") > 0)
    return clean.where(F.coalesce(~emptied, F.lit(True))).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Every document once or more, so that good text has its target share of all tokens."""
    return mixing.mix(docs, queries.quality_labels(spark, input_dir), queries.QUALITY_WEIGHTS, least_rate=1.0)


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """The documents' BPE token ids."""
    return bpe.encode_texts(docs, queries.vocabulary()).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_quality),
    ("tokens", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the documents in ``input_dir``, each stored before the next one starts."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, input_dir))
    return docs
