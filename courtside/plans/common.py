"""Shared helpers for the jobs: table loading and parameters derived from the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.decode import decode_lap_frames, decode_serve_frames
from courtside.session import prepare
from courtside.sources.tables import LAP_FRAMES, SERVE_FRAMES, read_table, spread


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables, name)


def serve_events(spark: SparkSession, tables: str, **options) -> DataFrame:
    """The tennis topic's frames after serve decoding."""
    frames = load(spark, tables, SERVE_FRAMES)
    return decode_serve_frames(spread(frames), **options)


def lap_events(spark: SparkSession, tables: str, **options) -> DataFrame:
    """The telemetry topic's frames after lap decoding."""
    frames = load(spark, tables, LAP_FRAMES)
    return decode_lap_frames(spread(frames), **options)


def busiest(df: DataFrame, column: str):
    """The most frequent non-null value of ``column`` (ties to the lowest): a one-value aggregate."""
    row = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.col("count").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return row[0] if row else None


def newest(df: DataFrame, column: str):
    """The greatest value of ``column``: a one-value aggregate."""
    return df.agg(F.max(column)).first()[0]
