"""Streaming jobs over scripted micro-batches: lateness, restarts and agreement with batch."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators.decode import decode_serve_frames
from courtside.operators.significance import is_significant, significant_serves
from courtside.operators.stats import serve_stats
from courtside.plans import live
from courtside.sources.topics import read_topic
from courtside.streaming.archive_stream import start_archive_stream
from courtside.streaming.commentary_stream import CommentaryHandler, SelectedEvents, start_significant_stream
from courtside.streaming.running_state import KEY_GROUPS, stream_running_aces
from courtside.streaming.state_store import LEAST_PARTS, start_with_state
from courtside.streaming.stats_stream import emitted_windows, start_stats_stream
from tests.frames import BASE, frames, serve

EPOCH = dt.datetime(1970, 1, 1)


def _batch_file(spark, folder, name, events, first_offset):
    """One Parquet file of frames, modified one second after the previous file."""
    rows = frames(spark, events).withColumn("offset", F.col("offset") + F.lit(first_offset)).collect()
    table = pa.Table.from_pylist(
        [r.asDict() for r in rows],
        schema=pa.schema(
            [
                ("key", pa.binary()),
                ("value", pa.binary()),
                ("topic", pa.string()),
                ("partition", pa.int32()),
                ("offset", pa.int64()),
                ("timestamp", pa.timestamp("us", tz="UTC")),
                ("timestampType", pa.int32()),
            ]
        ),
    )
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + first_offset
    os.utime(path, (stamp, stamp))


def _epoch_event(n, seconds):
    # Times counted from the epoch, so window starts are easy to read.
    return serve(n, (EPOCH - BASE).total_seconds() + seconds)


def _drain(spark, source, out, checkpoint):
    frames_stream = read_topic(spark, path=source, max_files_per_trigger=1)
    query = start_stats_stream(frames_stream, out, checkpoint, {"availableNow": True})
    query.awaitTermination()


def test_late_rows_update_only_open_windows(spark):
    run = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(run, "topic")
    # One file per micro-batch: event times in seconds since the epoch.
    script = [[10], [300], [301], [20, 200], [600]]
    n = 0
    for i, times in enumerate(script):
        _batch_file(spark, source, f"b{i}", [_epoch_event(n + j, t) for j, t in enumerate(times)], n)
        n += len(times)
    out, checkpoint = os.path.join(run, "out"), os.path.join(run, "checkpoint")
    _drain(spark, source, out, checkpoint)
    got = {
        int((r["window_start"] - EPOCH).total_seconds()): r["total_serves"]
        for r in emitted_windows(spark, out).collect()
    }
    assert got == {-90: 1, -60: 1, -30: 1, 0: 1, 180: 1, 210: 2, 240: 2, 270: 2, 300: 2, 510: 1, 540: 1, 570: 1, 600: 1}

    from courtside.streaming.stats_stream import read_snapshot

    snap = read_snapshot(spark, out).first()
    assert snap["updated_at"] == "1970-01-01 00:12:00" and snap["ace_count"] == 0

    # A restart on the same checkpoint with one more file adds only the new windows.
    before = spark.read.parquet(os.path.join(out, "stats")).count()
    _batch_file(spark, source, "b9", [_epoch_event(100, 900)], 100)
    _drain(spark, source, out, checkpoint)
    after = spark.read.parquet(os.path.join(out, "stats")).count()
    assert after == before + 4


def test_single_batch_stream_equals_batch(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="run-")
    stream = read_topic(spark, path=tables, file_glob="serve_frames.parquet")
    query = start_stats_stream(stream, os.path.join(run, "out"), os.path.join(run, "checkpoint"), {"availableNow": True})
    query.awaitTermination()
    streamed = emitted_windows(spark, os.path.join(run, "out"))
    batch = serve_stats(decode_serve_frames(spark.read.parquet(os.path.join(tables, "serve_frames.parquet"))))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_significant_stream_equals_batch_and_restarts_cleanly(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    run = tempfile.mkdtemp(prefix="run-")
    checkpoint = os.path.join(run, "checkpoint")
    for _ in range(2):
        stream = read_topic(spark, path=tables, file_glob="serve_frames.parquet")
        query = start_significant_stream(stream, SelectedEvents(os.path.join(run, "selected")), checkpoint, {"availableNow": True})
        query.awaitTermination()
    selected = spark.read.parquet(os.path.join(run, "selected")).drop("batch_id")
    batch = significant_serves(decode_serve_frames(spark.read.parquet(os.path.join(tables, "serve_frames.parquet"))))
    assert selected.exceptAll(batch).count() == 0 and batch.exceptAll(selected).count() == 0


def test_archive_stream_stores_each_frame_once_across_restarts(spark, data_dir):
    from courtside.operators.archive import archived_serves
    from courtside.streaming.archive_stream import archived_rows, start_archive_stream

    tables = os.path.join(data_dir, "odd")
    run = tempfile.mkdtemp(prefix="run-")
    checkpoint = os.path.join(run, "checkpoint")
    for _ in range(2):
        stream = read_topic(spark, path=tables, file_glob="serve_frames.parquet")
        start_archive_stream(stream, os.path.join(run, "archive"), checkpoint, "serve", {"availableNow": True}).awaitTermination()
    stored = archived_rows(spark, os.path.join(run, "archive"))
    batch = archived_serves(
        decode_serve_frames(spark.read.parquet(os.path.join(tables, "serve_frames.parquet")), keep_point_score=True, keep_value=True)
    )
    columns = batch.columns
    assert sorted(map(tuple, stored.select(*columns).collect()), key=repr) == sorted(
        map(tuple, batch.collect()), key=repr
    )
    quarantined = spark.read.parquet(os.path.join(run, "archive", "quarantine"))
    frames_total = spark.read.parquet(os.path.join(tables, "serve_frames.parquet")).dropDuplicates(["partition", "offset"]).count()
    assert stored.count() + quarantined.count() == frames_total


def test_commentary_is_stored_and_announced_by_the_table_rules(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Aces win matches."), (2, "Clay is slow."), (3, "Rain stops play.")], "doc_id long, text string")
    fast = [serve(0, 1, outcome="ace", speed_kmh=240.0, ace_count=10), serve(1, 2, outcome="ace", speed_kmh=240.0, ace_count=10, event_id="no uuid")]
    batch = decode_serve_frames(frames(spark, fast)).filter(is_significant())
    assert batch.count() == 2
    handler = CommentaryHandler(docs, lambda: lambda prompts: ["  What a serve!\n"] * len(prompts), "made-up-model", f"{tmp_path}/lines", f"{tmp_path}/notices")
    handler(batch, 0)
    stored = spark.read.parquet(f"{tmp_path}/lines").collect()
    assert [(r.event_id, r.commentary_text, r.rag_docs_used) for r in stored] == [(fast[0]["event_id"], "What a serve!", 3)]
    assert spark.read.parquet(f"{tmp_path}/notices").count() == 1


def test_small_files_are_drained_together_into_few_files(spark, tmp_path):
    for i in range(3):
        days = [serve(4 * i + j, 86400 * j) for j in range(4)]
        _batch_file(spark, f"{tmp_path}/serve_frames.parquet", f"f{i}", days, 4 * i)
    out = live._drained_stats(spark, str(tmp_path), "few_batches")
    stored = spark.read.parquet(f"{out}/stats")
    assert [r.batch_id for r in stored.select("batch_id").distinct().collect()] == [0]
    # One file for each day and one for each cut between tasks, at the most.
    assert len(stored.inputFiles()) <= 4 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_archive_remembers_frames_off_the_heap(spark, tmp_path):
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    _batch_file(spark, f"{tmp_path}/in", "f", [serve(0, 1)], 0)
    start_archive_stream(read_topic(spark, path=f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    with open(f"{tmp_path}/checkpoint/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(setting) == before


def _drained(writer, spark, tmp_path):
    query = start_with_state(writer.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True), spark)
    query.awaitTermination()
    return [p.stateOperators[0] for p in query.recentProgress if p.numInputRows]


def test_running_counts_go_on_across_batches_with_many_keys_in_one_state(spark, tmp_path):
    events = [serve(i, i, match_id=f"match-{i % 1500}", outcome="ace") for i in range(3000)]
    _batch_file(spark, f"{tmp_path}/in", "a", events, 0)
    _batch_file(spark, f"{tmp_path}/in", "b", events[:1500], 3000)
    frames_stream = read_topic(spark, path=f"{tmp_path}/in", max_files_per_trigger=1)
    counted = stream_running_aces(decode_serve_frames(frames_stream))
    states = _drained(counted.writeStream.format("parquet").option("path", f"{tmp_path}/out"), spark, tmp_path)
    assert len(states) == 2 and all(0 < s.numRowsUpdated <= KEY_GROUPS for s in states)
    found = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out").select("offset", "match_id", "running_aces").collect()}
    assert found == {(i, f"match-{i % 1500}", 1 + i // 1500) for i in range(4500)}


@pytest.mark.parametrize("start", [start_stats_stream, start_archive_stream])
def test_state_is_kept_off_the_heap_in_one_part_for_each_core(spark, tmp_path, start):
    _batch_file(spark, f"{tmp_path}/in", "a", [serve(0, 0)], 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        query = start(read_topic(spark, path=f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger={"availableNow": True})
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = query.recentProgress[0].stateOperators[0]
    assert state.numShufflePartitions == max(LEAST_PARTS, spark.sparkContext.defaultParallelism)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_stats_stream_runs_no_micro_batch_without_input(spark, tmp_path):
    _batch_file(spark, f"{tmp_path}/in", "a", [serve(0, 0), serve(1, 3600)], 0)
    start_stats_stream(read_topic(spark, path=f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert [name for name in os.listdir(f"{tmp_path}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_stored_topic_is_decoded_in_more_tasks_than_there_are_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    aces = [serve(n, n, outcome="ace", ace_count=5) for n in range(10 * cores)]
    frames(spark, aces).repartitionByRange(10 * cores, "offset").write.parquet(f"{tmp_path}/serve_frames.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = live.significant_serves_stream(spark, str(tmp_path))
    assert found.count() == len(aces)
    # Each task with notable aces stores a file of them.
    assert len(found.inputFiles()) >= 2 * cores
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_stored_topic_of_one_row_group_is_decoded_in_many_tasks(spark, tmp_path):
    aces = [serve(n, n, outcome="ace", ace_count=5) for n in range(200)]
    _batch_file(spark, f"{tmp_path}/serve_frames.parquet", "all", aces, 0)
    found = live.significant_serves_stream(spark, str(tmp_path))
    assert found.count() == len(aces)
    assert len(found.inputFiles()) == spark.sparkContext.defaultParallelism
