"""Running per-key counts on a stream, kept in keyed state across micro-batches.

Within a micro-batch a key's rows are ordered by (time, event id, partition,
offset) before counting; across batches the count follows arrival order, since
earlier batches are already emitted. The batch equivalents in ``running`` give
the exact event-time answer over a stored table.

Keys are dealt into a fixed number of groups. A group's state holds the count of
each of its keys, so that pandas works on many keys at a time: a call for each
key costs far more than counting its rows. An always-on job passes
``timeout_ms`` so that a key's count is dropped after that long without events;
a drained run (``availableNow``) passes none, since pending timeouts would keep
scheduling empty batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtside.session import ship_package

STATE_SCHEMA = T.StructType(
    [
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("seen_ms", T.ArrayType(T.LongType())),
    ]
)
ORDER = ["timestamp", "event_id", "partition", "offset"]
KEY_GROUPS = 128


def _timeout_kind(timeout_ms: int | None) -> str:
    return GroupStateTimeout.ProcessingTimeTimeout if timeout_ms else GroupStateTimeout.NoTimeout


def _running(flag_col: str | None, out_col: str, columns: list[str], timeout_ms: int | None):
    def step(group, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        parts = [b for b in batches if not b.empty]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        rows = rows.sort_values(ORDER, kind="stable", na_position="first")
        now = state.getCurrentProcessingTimeMs() if timeout_ms else 0
        keys, counts, seen = state.get if state.exists else ([], [], [])
        known = pd.DataFrame({"count": list(counts), "seen": list(seen)}, index=list(keys), dtype="int64")
        if timeout_ms:
            known = known[known["seen"] > now - timeout_ms]
        added = 1 if flag_col is None else rows[flag_col].fillna(0).astype("int64")
        start = rows["_key"].map(known["count"]).fillna(0).astype("int64")
        rows[out_col] = start + rows.assign(_added=added).groupby("_key")["_added"].cumsum()
        # Counts never fall, so a key's greatest one is its last.
        latest = rows.groupby("_key")[out_col].max().to_frame("count").assign(seen=now)
        known = pd.concat([known.drop(latest.index, errors="ignore"), latest])
        state.update((known.index.tolist(), known["count"].tolist(), known["seen"].tolist()))
        if timeout_ms:
            state.setTimeoutDuration(timeout_ms)
        yield rows[columns]

    return step


def _count_by_key(events: DataFrame, key: list[str], flag_col: str | None, out_col: str, columns: list[str],
                  timeout_ms: int | None) -> DataFrame:
    """``columns`` of the events and the running count ``out_col`` of their key."""
    schema = T.StructType([events.schema[c] for c in columns] + [T.StructField(out_col, T.LongType())])
    keyed = events.withColumn("_key", F.to_json(F.array(*key)))
    grouped = keyed.withColumn("_group", F.pmod(F.xxhash64("_key"), F.lit(KEY_GROUPS))).groupBy("_group")
    return grouped.applyInPandasWithState(
        _running(flag_col, out_col, [*columns, out_col], timeout_ms), schema, STATE_SCHEMA, "append", _timeout_kind(timeout_ms)
    )


def stream_running_aces(events: DataFrame, timeout_ms: int | None = None) -> DataFrame:
    """Running ace counts per (match, player) on a stream of decoded serve events."""
    ship_package(events.sparkSession)
    keyed = events.filter(
        F.col("timestamp").isNotNull() & F.col("match_id").isNotNull() & F.col("player").isNotNull()
    ).select(
        "partition", "offset", "event_id", "timestamp", "match_id", "player", "outcome",
        (F.col("outcome") == F.lit("ace")).cast("int").alias("is_ace"),
    )
    columns = ["partition", "offset", "event_id", "timestamp", "match_id", "player", "outcome"]
    return _count_by_key(keyed, ["match_id", "player"], "is_ace", "running_aces", columns, timeout_ms)


def stream_lap_numbers(laps: DataFrame, timeout_ms: int | None = None) -> DataFrame:
    """Per-driver lap numbers within a race on a stream of decoded lap events."""
    ship_package(laps.sparkSession)
    keyed = laps.filter(
        F.col("timestamp").isNotNull() & F.col("race_id").isNotNull() & F.col("driver").isNotNull()
    ).select("partition", "offset", "event_id", "timestamp", "race_id", "driver", F.col("lap").alias("sender_lap"))
    return _count_by_key(keyed, ["race_id", "driver"], None, "lap_number", keyed.columns, timeout_ms)
