"""A table by UTC day that rows are added to in batches and that old days leave again.

Rows lie in one folder per day and batch. A repeated batch replaces its own
folders, so that retries change nothing. Expiry removes the folders whose rows
are all too old and rewrites only those that the limit cuts through; files of
later days are not touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from courtside.session import new_location
from courtside.sources.sinks import DAY, layout_by_day, read_written

BATCH = "batch"


class DayTable:
    """A day-partitioned table in a new folder of its own, the only place that it removes files from."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType, time_col: str, sort_by: list[str] | None = None):
        self.spark, self.schema, self.time_col = spark, schema, time_col
        self.sort_by = sort_by or [time_col]
        self.location = new_location(spark, name)

    def _stored(self) -> DataFrame:
        return read_written(self.spark, self.location, StructType([*self.schema.fields, StructField(DAY, DateType()), StructField(BATCH, LongType())]))

    def rows(self) -> DataFrame:
        """All stored rows, in the table's columns."""
        return self._stored().select(*self.schema.names)

    def _write(self, dated: DataFrame) -> None:
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY, BATCH).parquet(self.location)

    def append(self, rows: DataFrame, batch: int = 0) -> None:
        """Store a batch; rows without a time belong to no day and are left out."""
        timed = rows.select(*self.schema.names).where(F.col(self.time_col).isNotNull())
        self._write(layout_by_day(timed, self.time_col, self.sort_by).withColumn(BATCH, F.lit(batch).cast("long")))

    def append_new(self, rows: DataFrame, batch: int = 0) -> None:
        """Store only those rows, each once, that equal no stored one in all columns.

        Nulls count as equal. Only the days that the batch has rows of are read.
        """
        timed = rows.select(*self.schema.names).where(F.col(self.time_col).isNotNull())
        days = [r[0] for r in timed.select(F.to_date(self.time_col)).distinct().collect()]
        self.append(timed.subtract(self._stored().where(F.col(DAY).isin(days)).select(*self.schema.names)), batch)

    def expire(self, limit: dt.datetime) -> None:
        """Remove all rows from before the limit."""
        time = F.col(self.time_col)
        old = self._stored().where(F.col(DAY) <= F.to_date(F.lit(limit)))
        # One row for each folder that has old rows.
        folders = old.groupBy(DAY, BATCH).agg(F.max(time >= limit).alias("cut")).join(old.where(time < limit).select(DAY, BATCH).distinct(), [DAY, BATCH]).collect()
        cut = [f[BATCH] for f in folders if f.cut]
        if cut:
            self._write(old.where((F.col(DAY) == F.to_date(F.lit(limit))) & F.col(BATCH).isin(cut) & (time >= limit)))
        for folder in folders:
            if not folder.cut:
                self._remove(f"{self.location}/{DAY}={folder[DAY]}/{BATCH}={folder[BATCH]}")

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
