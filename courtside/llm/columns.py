"""Column and storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import new_location, prepare, ship_package


def ready(spark: SparkSession) -> SparkSession:
    """A session set up for text in Python tasks: small Arrow batches, so long texts fit in memory."""
    prepare(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(32 << 20))
    return spark


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def add_fields(df: DataFrame, struct: Column, names: list[str]) -> DataFrame:
    """``df`` with these fields of a struct as columns; input columns of the same names give way."""
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    held = unused_name(df, "fields")
    wide = df.select(*map(quoted, kept), struct.alias(held))
    return wide.select(*map(quoted, kept), *(F.col(held)[n].alias(n) for n in names))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation, and the planner knows the real size.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int = 200_000) -> Iterator[list[np.ndarray]]:
    """Sorted number columns in larger chunks, cut so that rows equal in the first ``keys`` columns stay together."""
    held: list[list[np.ndarray]] = []
    count, enough = 0, rows
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        count += batch.num_rows
        if count < enough:
            continue
        columns = [np.concatenate(parts) for parts in zip(*held)]
        other = np.flatnonzero(np.any([c != c[-1] for c in columns[:keys]], axis=0))
        cut = other[-1] + 1 if len(other) else 0
        if cut:
            yield [c[:cut] for c in columns]
        held, count = [[c[cut:] for c in columns]], count - cut
        enough = max(rows, 2 * count)
    if count:
        yield [np.concatenate(parts) for parts in zip(*held)]


def group_starts(columns: list[np.ndarray]) -> np.ndarray:
    """Where a new group of equal rows begins in sorted columns."""
    new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(new) + 1])
