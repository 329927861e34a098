"""Day tables, folder topics, replays and exact percentiles. All rows are made up for the tests."""

import datetime as dt
import glob
import math
import os
import random
import tempfile

import pytest

from courtside.operators.archive import archived_serves
from courtside.operators.decode import decode_serve_frames
from courtside.operators.percentiles import exact_percentiles
from courtside.sources.day_table import DayTable
from courtside.sources.topics import FRAME_SCHEMA, FolderTopic, read_topic
from courtside.streaming.replay import replay, write_replay_archive
from tests.frames import frames, serve

NOON = dt.datetime(2025, 3, 10, 12)


def files(table):
    return {p: os.path.getmtime(p) for p in glob.glob(table.location.removeprefix("file:") + "/day=*/batch=*/*.parquet")}


def test_expiry_touches_only_days_up_to_the_limit(spark):
    rows = [(NOON + dt.timedelta(hours=6 * i), i) for i in range(20)]
    random.Random(1).shuffle(rows)
    table = DayTable(spark, "beats", spark.createDataFrame([], "time timestamp, n int").schema, "time")
    for batch in range(4):
        table.append(spark.createDataFrame([*rows[batch::4], (None, 99)], "time timestamp, n int"), batch)
    limit = NOON + dt.timedelta(hours=42)
    before = files(table)
    table.expire(limit)
    assert sorted(r.n for r in table.rows().collect()) == list(range(7, 20))
    later = {p: t for p, t in before.items() if "day=2025-03-1" in p and p.split("day=")[1][:10] > "2025-03-12"}
    assert later.items() <= files(table).items() and not any("day=2025-03-10" in p for p in files(table))
    table.expire(limit)
    assert table.rows().count() == 13


def test_equal_rows_are_stored_once(spark):
    schema = "time timestamp, text string, n int"
    table = DayTable(spark, "log", spark.createDataFrame([], schema).schema, "time")
    rows = [(NOON, "a", None), (NOON, "a", None), (NOON, "A", None), (NOON, "a", 1), (NOON + dt.timedelta(days=1), "a", None)]
    log = spark.createDataFrame(rows, schema)
    for batch in (0, 1, 1):
        table.append_new(log, batch)
    assert sorted(map(str, table.rows().collect())) == sorted(map(str, log.distinct().collect()))


def test_interrupted_batch_is_published_once(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="topic-")
    for i in range(3):
        frames(spark, [serve(10 * i + j, j) for j in range(5)]).coalesce(1).write.parquet(f"{folder}/in/{i}")
    source = read_topic(spark, path=f"{folder}/in/*", max_files_per_trigger=1).select("key", "value")
    write, calls = FolderTopic.__call__, []

    def failing(self, messages, batch_id):
        calls.append(batch_id)
        write(self, messages, batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing, before the batch was committed")

    monkeypatch.setattr(FolderTopic, "__call__", failing)
    from courtside.sources.topics import publish

    with pytest.raises(Exception):
        publish(source, "notable", f"{folder}/out", f"{folder}/check", {"availableNow": True}).awaitTermination()
    publish(source, "notable", f"{folder}/out", f"{folder}/check", {"availableNow": True}).awaitTermination()
    assert calls == [0, 1, 1, 2]
    out = spark.read.schema(FRAME_SCHEMA).parquet(f"{folder}/out").collect()
    assert sorted(bytes(r.key) for r in out) == sorted(serve(10 * i + j, 0)["event_id"].encode() for i in range(3) for j in range(5))
    assert len({(r.partition, r.offset) for r in out}) == 15 and {r.topic for r in out} == {"notable"}


def test_replay_goes_on_in_play_order_after_a_restart(spark):
    events = [serve(i, pick, match_id=f"match-{i % 2}") for i, pick in enumerate(random.Random(3).sample(range(1000), 60))]
    archived = archived_serves(decode_serve_frames(frames(spark, events), keep_point_score=True, keep_value=True), keep_frame=True)
    folder = tempfile.mkdtemp(prefix="replay-")
    columns = write_replay_archive(archived, f"{folder}/archive")
    batches = []

    def play(minutes):
        started = dt.datetime.now(dt.timezone.utc) - dt.timedelta(minutes=minutes)
        stream = replay(spark, f"{folder}/archive", columns, speed=1, started=started)
        query = stream.writeStream.foreachBatch(lambda batch, _: batches.append(batch.collect())).option("checkpointLocation", f"{folder}/check")
        query.trigger(availableNow=True).start().awaitTermination()

    for minutes in (5, 5, 60):
        play(minutes)
    seen = {}
    for batch in filter(None, batches):
        for row in sorted(batch, key=lambda r: r.position):
            assert row.position == seen.get(row.match_id, 0) + 1
            seen[row.match_id] = row.position
    assert seen == {"match-0": 30, "match-1": 30} and len(list(filter(None, batches))) >= 2
    times = {(r.match_id, r.position): r.time for batch in batches for r in batch}
    want = sorted((e["match_id"], dt.datetime.fromisoformat(e["timestamp"]).replace(tzinfo=None), e["event_id"]) for e in events)
    assert [times[k] for k in sorted(times)] == [t for _, t, _ in want]


def test_percentiles_equal_brute_force(spark):
    pick = random.Random(5)
    rows = [(pick.choice(["a", "b", None]), pick.choice([None, *range(30)]), i) for i in range(500)] + [("alone", 7, 0), ("none", None, 0)]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, v int, n int"), ["k"], "v", {"p50": 50, "p95": 95})
    want = {}
    for key in {k for k, v, _ in rows if v is not None}:
        values = sorted(v for k, v, _ in rows if k == key and v is not None)
        want[key] = tuple(values[math.ceil(p * len(values) / 100) - 1] for p in (50, 95))
    assert {r.k: (r.p50, r.p95) for r in found.collect()} == want
