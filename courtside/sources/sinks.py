"""Time-partitioned Parquet tables.

Tables are laid out by UTC day so that a time-range read prunes whole days:
Spark prunes partitions only on the partition column, so readers add a day
predicate next to the time predicate. Within a day, rows are sorted by the
lookup keys (player, match, driver, race), so Parquet's min/max statistics
let readers skip row groups.

Rows are range-partitioned on (day, sort keys) before writing: a busy day is
cut into several sorted files instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY = "day"


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add the UTC calendar date of ``time_col`` as ``day`` (session time zone UTC)."""
    return df.withColumn(DAY, F.to_date(F.col(time_col)))


def layout_by_day(df: DataFrame, time_col: str, sort_by: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows for a day-partitioned write."""
    dated = df if DAY in df.columns else with_day(df, time_col)
    order = [F.col(DAY), *[F.col(c) for c in sort_by]]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dated.repartitionByRange(n, *order).sortWithinPartitions(*order)


def write_time_partitioned(
    df: DataFrame,
    location: str,
    time_col: str,
    sort_by: list[str],
    partitions: int | None = None,
) -> None:
    """Write ``df`` partitioned by UTC day, sorted within days by ``sort_by``.

    Only the days present in ``df`` are replaced (dynamic partition overwrite),
    so rerunning a job for the same days leaves the table as it was.
    """
    laid_out = layout_by_day(df, time_col, sort_by, partitions)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(location)
    )


def read_written(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` of a table that a job keeps at ``location``; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(location).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _as_date(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value.date() if isinstance(value, dt.datetime) else value)
    return F.to_date(F.lit(value).cast("timestamp"))


def read_time_range(
    spark: SparkSession,
    location: str,
    time_col: str,
    start=None,
    end=None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a day-partitioned table for ``start <= time < end`` (either bound optional).

    The day predicate prunes partitions; the time predicate trims the edge days
    and is pushed to the Parquet reader. A ``schema`` with ``day`` also reads a
    table that nothing was written to yet.
    """
    df = spark.read.parquet(location) if schema is None else read_written(spark, location, schema)
    if start is not None:
        df = df.filter((F.col(DAY) >= _as_date(start)) & (F.col(time_col) >= F.lit(start).cast("timestamp")))
    if end is not None:
        df = df.filter((F.col(DAY) <= _as_date(end)) & (F.col(time_col) < F.lit(end).cast("timestamp")))
    return df
