"""Readers for the stored tables a deployment keeps as Parquet.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of files).
Columns are always selected explicitly by the operators, so the Parquet scan
reads only what a job needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SERVE_FRAMES = "serve_frames"
LAP_FRAMES = "lap_frames"
STAT_REVISIONS = "stat_revisions"
COMMENTARY_LOG = "commentary_log"
KNOWLEDGE_DOCS = "knowledge_docs"
KNOWLEDGE_ARTICLES = "knowledge_articles"
TOURNAMENTS = "tournaments"
HEARTBEATS = "heartbeats"
API_REQUESTS = "api_requests"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out evenly over tasks where the scan of a stored table has fewer splits than there are cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def is_lopsided(df: DataFrame) -> bool:
    """Whether one split of a stored table's scan holds more than twice a core's share of the rows.

    A Parquet row group cannot be split, so a table of few large ones keeps few
    tasks busy, however many splits its size in bytes gives.
    """
    rows = df.groupBy(F.spark_partition_id().alias("split")).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    return (rows["most"] or 0) * df.sparkSession.sparkContext.defaultParallelism > 2 * (rows["all"] or 0)
