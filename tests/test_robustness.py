"""Odd values, late frames and tables of several files. All events are made up for the tests."""

import datetime as dt

import pytest

from courtside.operators.conform import conform_serves
from courtside.operators.decode import decode_serve_frames
from courtside.operators.stats import serve_stats
from courtside.plans import live
from courtside.session import new_location
from courtside.sources.topics import read_topic
from courtside.streaming.archive_stream import archived_rows, start_archive_stream
from courtside.streaming.stats_stream import _newer
from tests.frames import event_id, frames, serve

DRAIN = {"availableNow": True}


def test_extreme_speeds_do_not_stop_the_statistics(spark):
    rows = serve_stats(decode_serve_frames(frames(spark, [serve(0, 0, speed_kmh=1e30), serve(1, 1, speed_kmh="NaN"), serve(2, 200)]))).collect()
    speeds = {r["window_start"]: r["avg_serve_speed"] for r in rows}
    assert speeds[dt.datetime(2025, 3, 10, 12, 0)] == 1e30
    assert speeds[dt.datetime(2025, 3, 10, 12, 3)] == 180.0


@pytest.mark.parametrize("time", ["12:30", "2025-03-10", "2025-03-10T12:00:00", 1741608000, "soon", None])
def test_times_without_date_or_offset_are_null(spark, time):
    assert decode_serve_frames(frames(spark, [serve(0, 0, timestamp=time)])).first()["timestamp"] is None


def test_event_id_with_line_end_is_rejected(spark):
    values = [serve(0, 0), serve(1, 0, event_id=event_id(1) + "\n")]
    events = decode_serve_frames(frames(spark, values), keep_point_score=True, keep_value=True)
    assert [r["event_id"] for r in conform_serves(events).collect()] == [event_id(0)]


def test_snapshot_takes_new_figures_of_the_same_window():
    shown = {"window_start": 1, "player": "A", "match_id": "m", "ace_count": 0}
    assert _newer(shown, shown | {"ace_count": 1})["ace_count"] == 1
    assert _newer(shown, shown | {"player": "B"}) == shown


def test_archive_keeps_frames_that_come_hours_late(spark):
    where = new_location(spark, "late-frames")
    for batch, hours in enumerate([0, 5, 1]):
        table = frames(spark, [serve(batch, 0)]).selectExpr(
            "key", "value", "topic", "partition", f"offset + {batch} AS offset", f"timestamp + INTERVAL {hours} HOURS AS timestamp", "timestampType"
        )
        table.coalesce(1).write.mode("append").parquet(f"{where}/topic")
        start_archive_stream(read_topic(spark, path=f"{where}/topic"), f"{where}/archive", f"{where}/checkpoint", trigger=DRAIN).awaitTermination()
    assert {r["event_id"] for r in archived_rows(spark, f"{where}/archive").collect()} == {event_id(n) for n in range(3)}


def test_streams_read_tables_of_several_files(spark):
    where = new_location(spark, "folder-table")
    aces = [serve(n, n, outcome="ace", speed_kmh=235.0, ace_count=10) for n in range(4)]
    frames(spark, aces).repartition(2).write.parquet(f"{where}/serve_frames.parquet")
    found = live.significant_serves_stream(spark, where)
    assert found.count() == len(aces)
