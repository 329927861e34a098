"""Retention rules: how long each stored table keeps its rows.

A row is kept when its time is at or after ``as_of`` minus the table's period.
``DayTable.expire`` applies that limit to a stored table, and
``retention_counts`` reports what it keeps and drops per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days each stored table keeps its rows; None keeps them forever.
RETENTION_DAYS = {
    "serve_frames": 90,
    "lap_frames": 90,
    "stat_revisions": 30,
    "heartbeats": 7,
    "commentary_log": None,
}

# Time column each table's rule applies to.
RETENTION_TIME_COLUMN = {
    "serve_frames": "timestamp",
    "lap_frames": "timestamp",
    "stat_revisions": "window_start",
    "heartbeats": "time",
    "commentary_log": "timestamp",
}


def cutoff(as_of, days: int) -> Column:
    return F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))


def is_kept(time_col: str, as_of, days: int | None) -> Column:
    if days is None:
        return F.lit(True)
    return F.coalesce(F.col(time_col) >= cutoff(as_of, days), F.lit(False))


def retained(df: DataFrame, time_col: str, as_of, days: int | None) -> DataFrame:
    """The rows a table keeps under its rule."""
    return df.filter(is_kept(time_col, as_of, days))


def retention_counts(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Per table: rows kept and dropped (duplicates counted), one global aggregate each."""
    parts = []
    for name, df in tables.items():
        keep = is_kept(RETENTION_TIME_COLUMN[name], as_of, RETENTION_DAYS[name])
        parts.append(
            df.agg(
                F.count_if(keep).alias("kept_rows"),
                F.count_if(~keep).alias("dropped_rows"),
            ).select(F.lit(name).alias("table_name"), "kept_rows", "dropped_rows")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
