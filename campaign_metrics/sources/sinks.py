"""Publishing derived tables.

A run writes each of its tables once, as Parquet in a folder of its own, and then
adds one line to a commit log. The log is a small table whose files appear whole
or not at all, and readers look up in it where the tables lie. They therefore see
every table of a run or none of them, whenever a run stops. Earlier contents stay
where they are until you remove their folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "commit long, version int, tables map<string, array<string>>"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs that publish tables or keep streaming progress write below it, so
    their output survives the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return root


def commit_log(spark: SparkSession, root: str) -> DataFrame:
    """All commits under ``root``: their number, their version if they have one, and the folders of each table."""
    try:
        return spark.read.schema(COMMIT_LOG).json(os.path.join(root, "commits"))
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], COMMIT_LOG)


def new_folder(root: str) -> str:
    """A folder under ``root`` that no run has used, for one run's tables."""
    return os.path.join(root, "tables", uuid.uuid4().hex)


def commit(spark: SparkSession, root: str, tables: dict[str, list[str]], version: int | None = None) -> None:
    """Switch readers to the given folders of all ``tables`` at once. One job at a time may publish under a root."""
    last = commit_log(spark, root).agg(F.coalesce(F.max("commit"), F.lit(0))).first()[0]
    line = spark.createDataFrame([(last + 1, version, tables)], COMMIT_LOG)
    line.coalesce(1).write.mode("append").json(os.path.join(root, "commits"))


def published_folders(spark: SparkSession, root: str, version: int | None = None) -> dict[str, list[str]]:
    """The folders of every table last published under ``root``, or of the tables of one version."""
    commits = commit_log(spark, root).where(F.col("version").eqNullSafe(F.lit(version)))
    latest = commits.select("commit", F.explode("tables").alias("name", "folders")).groupBy("name")
    return {r["name"]: r["folders"] for r in latest.agg(F.max_by("folders", "commit").alias("folders")).collect()}


def published_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """The table ``name`` as last published under ``root``, or as published in one version."""
    return spark.read.parquet(*published_folders(spark, root, version)[name])


def publish_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Publish several tables under ``root`` at once, none of them unless all could be written; return them read back."""
    if not tables:
        return {}
    spark, folder = next(iter(tables.values())).sparkSession, new_folder(root)
    paths = {name: os.path.join(folder, f"{name}.parquet") for name in tables}
    for name, df in tables.items():
        df.write.parquet(paths[name])
    commit(spark, root, {name: [path] for name, path in paths.items()})
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as the table ``name`` under ``root`` and return it read back."""
    return publish_tables({name: df}, root)[name]


def publish_session_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the session-scoped view ``name`` with ``df``, once every value of ``df`` could be computed."""
    df.write.format("noop").mode("overwrite").save()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
