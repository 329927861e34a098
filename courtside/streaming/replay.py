"""Archived matches as a stream, each in the order it was played.

The archive numbers the events of each match and is laid out by day, sorted by
time. The stream's position is a point in that time, so that a micro-batch holds
all events between two points, and a restart goes on from the last one. Events
can come at once or at the pace they were played at, or a multiple of it.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtside.operators.sequence import Measures, ordered_scan
from courtside.session import ship_package
from courtside.sources.sinks import DAY, write_time_partitioned

MICROS = "played_micros"
PLAY_ORDER = ["time", "event_id", "partition", "offset"]


def write_replay_archive(events: DataFrame, location: str, match: str | None = None) -> StructType:
    """Store archived serves, with frame coordinates, for replay; returns the columns that a replay has.

    ``position`` numbers the events of each match from 1 in play order. With
    ``match``, only that one is stored.
    """
    if match is not None:
        events = events.where(F.col("match_id") == F.lit(match))
    numbered = ordered_scan(events, ["match_id"], PLAY_ORDER, Measures(position="position")).drop("partition", "offset")
    columns = numbered.select("match_id", "position", *(c for c in numbered.columns if c not in ("match_id", "position")))
    write_time_partitioned(columns.withColumn(MICROS, F.unix_micros("time")), location, "time", [MICROS])
    return columns.schema


@dataclass
class Stretch(InputPartition):
    """A file, and the stretch of play that is read from it."""

    path: str
    start: int
    end: int


class ReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema: StructType):
        self.location, self.schema = options["path"], schema
        self.first, self.last = int(options["first"]), int(options["last"])
        self.speed, self.started = float(options.get("speed", 0)), float(options.get("started", 0))

    def initialOffset(self) -> dict:
        return {MICROS: self.first}

    def latestOffset(self) -> dict:
        if not self.speed:
            return {MICROS: self.last + 1}
        played = int((time.time() - self.started) * 1e6 * self.speed)
        return {MICROS: min(self.first + max(played, 0), self.last + 1)}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        files, path = FileSystem.from_uri(self.location)
        days = [dt.datetime.fromtimestamp(at[MICROS] / 1e6, dt.timezone.utc).date() for at in (start, end)]
        archive = ds.dataset(path, filesystem=files, partitioning=ds.partitioning(pa.schema([(DAY, pa.date32())]), flavor="hive"))
        parts = archive.get_fragments(filter=(ds.field(DAY) >= days[0]) & (ds.field(DAY) <= days[1]))
        return [Stretch(part.path, start[MICROS], end[MICROS]) for part in parts]

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(self.location)
        kinds = to_arrow_schema(self.schema)
        at = ds.field(MICROS)
        columns = {f.name: ds.field(f.name) for f in kinds} | {"time": at}
        rows = ds.dataset(partition.path, filesystem=files, format="parquet")
        for batch in rows.to_batches(columns=columns, filter=(at >= partition.start) & (at < partition.end)):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([column.cast(f.type) for column, f in zip(batch.columns, kinds)], schema=kinds)


class ReplaySource(DataSource):
    """The streaming format ``match_replay`` over an archive written by ``write_replay_archive``."""

    @classmethod
    def name(cls) -> str:
        return "match_replay"

    def streamReader(self, schema: StructType) -> ReplayReader:
        return ReplayReader(dict(self.options), schema)


def replay(spark: SparkSession, location: str, schema: StructType, speed: float | None = None, started: dt.datetime | None = None) -> DataFrame:
    """A stream of an archive's events.

    Without ``speed``, all events are there at once. With it, they come as many
    times as fast as they were played, from the moment ``started`` on (UTC). A
    restart with the same moment keeps the pace.
    """
    ship_package(spark)
    spark.dataSource.register(ReplaySource)
    first, last = spark.read.schema(f"{MICROS} long").parquet(location).agg(F.min(MICROS), F.max(MICROS)).first()
    reader = spark.readStream.format("match_replay").schema(schema).option("first", str(first or 0)).option("last", str(-1 if last is None else last))
    if speed:
        reader = reader.option("speed", str(speed)).option("started", str((started or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=dt.timezone.utc).timestamp()))
    return reader.load(location)
