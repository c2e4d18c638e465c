"""Readers for the raw inputs.

Every input is read with its declared schema. Parquet is the storage format of
record. A folder may hold CSV exports instead (UTF-8, comma separated, with a
header row); a value or header that doesn't fit the schema fails the job.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from campaign_metrics.sources.schemas import INPUT_SCHEMAS

# An empty field is a null, a pair of quotes is empty text, and quotes inside text are doubled. The parser gives empty
# fields the value that stands for nulls, so that must not be the empty text.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "nullValue": "\0", "encoding": "UTF-8"}
# A whole field: quoted, plain (quotes inside it are text) or empty.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def _typed(field: StructField) -> Column:
    """A text column as the type of ``field``; a value that the type can't hold exactly fails the job."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        exact = text.try_cast("decimal(38,18)")
        value = F.when(value == exact, value)
    failure = F.raise_error(F.concat(F.lit(f"malformed {field.name}: '"), text, F.lit("'"))).cast(field.dataType)
    return F.coalesce(value, F.when(text.isNotNull(), failure)).alias(field.name)


def _spans_lines(spark: SparkSession, path: str, columns: int) -> bool:
    """Whether some line of the CSV files is not a whole row, as when a text holds a line break."""
    row = rf"\A(?:{CSV_FIELD}(?:,{CSV_FIELD}){{{columns - 1}}})?\z"
    return bool(spark.read.text(path).agg(F.bool_or(~F.col("value").rlike(row))).first()[0])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with exactly the columns of ``schema``, in their order.

    Large files are shared out among tasks, unless a row goes over several lines: then each file is read by one task.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields])
    reader = spark.read.schema(texts).options(
        **CSV_OPTIONS, multiLine=_spans_lines(spark, path, len(schema)), enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).select(*map(_typed, schema.fields))


def read_source(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Load one raw input with its declared schema."""
    schema = INPUT_SCHEMAS[table]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "table":
        return spark.table(path).select(*[f.name for f in schema.fields])
    raise ValueError(f"unsupported input format: {fmt}")


def input_path(input_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one input inside an input folder (``<table>.parquet`` or ``<table>.csv``, a file or a folder)."""
    return os.path.join(input_dir, f"{table}.{fmt}")


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """One raw input of an input folder: its Parquet table, or its CSV export where there is none."""
    try:
        return read_source(spark, table, input_path(input_dir, table))
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        try:
            return read_source(spark, table, input_path(input_dir, table, "csv"), "csv")
        except AnalysisException as error:
            raise (missing if "PATH_NOT_FOUND" in str(error) else error) from None


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs, as lazily read DataFrames."""

    order_lines: DataFrame
    shoppers: DataFrame
    coupon_offers: DataFrame
    ad_spend_daily: DataFrame
    gst_rates: DataFrame


def read_raw_inputs(spark: SparkSession, input_dir: str) -> RawInputs:
    """Read all five inputs from a folder that holds a Parquet table or a CSV export of each."""
    return RawInputs(**{t: read_input(spark, input_dir, t) for t in INPUT_SCHEMAS})
