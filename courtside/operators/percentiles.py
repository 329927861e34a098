"""Exact percentiles per group, however many values a group has.

Values are counted first, and the counts added up along the order of the values
by an ordered scan, which cuts a large group into many tasks. The percentile is
then the least value that the counts reach the wanted share at.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.sequence import Measures, ordered_scan


def join_groups(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join in which null keys equal each other; the result has each key once."""
    other = right.select(*(F.col(k).alias(f"other_{k}") for k in keys), *(c for c in right.columns if c not in keys))
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys))
    return left.join(other, same, "left").drop(*(f"other_{k}" for k in keys))


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int]) -> DataFrame:
    """For each group, the least of its non-null values that the given percent of them don't exceed.

    ``percents`` names the output columns. Groups without values have no row; a
    null key is a group of its own.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("times"))
    reached = ordered_scan(counts, keys, [value], Measures(running_sum=("reached", "times")))
    totals = reached.groupBy(*keys).agg(F.max("reached").alias("total"))
    return join_groups(reached, totals, keys).groupBy(*keys).agg(*(F.min(F.when(100 * F.col("reached") >= percent * F.col("total"), F.col(value))).alias(name) for name, percent in percents.items()))
