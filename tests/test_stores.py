"""Stats-table reads, health, feed payloads, retention and the SQL-table sink."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from courtside.operators.commentary import live_update
from courtside.operators.health import health_rollup, health_severity, latest_health
from courtside.operators.retention import retained
from courtside.sources.tables import STAT_REVISIONS, read_table

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)
HEARTBEAT = "time timestamp, component string, status string, message_count long, notes string"


def _beats(spark, statuses):
    rows = [(T0, f"c{i}", s, 1, None) for i, s in enumerate(statuses)]
    return spark.createDataFrame(rows, HEARTBEAT)


def test_health_rollup_rules(spark):
    def overall(statuses):
        return health_rollup(latest_health(_beats(spark, statuses))).first()["overall"]

    assert overall(["unknown", "unknown"]) == "healthy"
    assert overall(["healthy", "unknown"]) == "healthy"
    assert overall(["healthy", "down"]) == "degraded"
    assert overall(["Healthy"]) == "degraded"
    empty = health_rollup(latest_health(spark.createDataFrame([], HEARTBEAT))).first()
    assert empty["overall"] == "healthy" and empty["components"] == {}


def test_latest_heartbeat_ties_and_colours(spark):
    rows = [
        (T0, "api", "down", 5, "b"),
        (T0, "api", "healthy", 5, None),
        (T0, "api", "degraded", None, None),
        (T0 - dt.timedelta(seconds=1), "cache", "degraded", None, None),
        (T0, "cache", " healthy ", None, None),
    ]
    latest = latest_health(spark.createDataFrame(rows, HEARTBEAT))
    picked = {r["component"]: r["status"] for r in latest.collect()}
    assert picked == {"api": "down", "cache": " healthy "}
    colours = {r["component"]: r["severity"] for r in health_severity(latest).collect()}
    assert colours == {"api": "red", "cache": "red"}


STATS = (
    "window_start timestamp, window_end timestamp, player string, match_id string, avg_serve_speed double, "
    "ace_count int, total_serves int, first_serves int, first_serve_pct double, momentum_score double, batch_id long"
)


def test_empty_live_update_is_one_row(spark):
    revisions = spark.createDataFrame([], STATS)
    commentary = spark.createDataFrame([], "timestamp timestamp, event_id string, commentary_text string, latency_ms int")
    rows = live_update(revisions, commentary, T0).collect()
    assert len(rows) == 1
    assert rows[0]["stats"] is None and rows[0]["commentary"] == []
    assert rows[0]["server_time"] == "2025-03-10T12:00:00.000000+00:00"


def test_retention_keeps_the_cutoff_row(spark):
    rows = [(T0 - dt.timedelta(days=7),), (T0 - dt.timedelta(days=7, microseconds=1),), (T0,)]
    df = spark.createDataFrame(rows, "time timestamp")
    assert retained(df, "time", T0, 7).count() == 2
    assert retained(df, "time", T0, None).count() == 3


def test_time_range_reads_prune_days(spark, data_dir):
    from courtside.sources.sinks import read_time_range, write_time_partitioned

    revisions = read_table(spark, os.path.join(data_dir, "sf0.01"), STAT_REVISIONS)
    location = os.path.join(tempfile.mkdtemp(prefix="run-"), "stats")
    write_time_partitioned(revisions, location, "window_start", ["player", "window_start"])
    start, end = dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 6, 12)
    part = read_time_range(spark, location, "window_start", start, end)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan
    want = revisions.filter((F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))).count()
    assert part.count() == want
    days = {r["day"] for r in part.select("day").distinct().collect()}
    assert days <= {dt.date(2025, 3, 5), dt.date(2025, 3, 6)}


def test_sweep_leaves_only_kept_rows_by_day(spark):
    from courtside.operators.retention import RETENTION_DAYS
    from courtside.sources.day_table import DayTable

    rows = [
        (T0 - dt.timedelta(days=9), "api", "healthy", 1, None),
        (T0 - dt.timedelta(days=7), "api", "healthy", 2, None),
        (T0 - dt.timedelta(days=7, hours=1), "api", "healthy", 3, None),
        (T0, "api", "down", 4, None),
    ]
    beats = spark.createDataFrame(rows, HEARTBEAT)
    table = DayTable(spark, "heartbeats", beats.schema, "time")
    table.append(beats)
    table.expire(T0 - dt.timedelta(days=RETENTION_DAYS["heartbeats"]))
    kept = spark.read.parquet(table.location)
    assert sorted(r["message_count"] for r in kept.collect()) == [2, 4]
    assert {r["day"] for r in kept.select("day").distinct().collect()} == {dt.date(2025, 3, 3), dt.date(2025, 3, 10)}


def test_latency_report_deals_the_log_out_instead_of_broadcasting_it(spark, monkeypatch):
    from courtside.operators import commentary

    joined = []
    monkeypatch.setattr(commentary, "cut_lineage", lambda df: joined.append(df) or df)
    # The sentence is made up for this test.
    log = spark.createDataFrame([(dt.datetime(2025, 3, 1, 0, 0, 2), "e", "An ace!", 5, "m")], "timestamp timestamp, event_id string, commentary_text string, latency_ms int, model_name string")
    events = spark.createDataFrame([("e", dt.datetime(2025, 3, 1), 0, 0)], "event_id string, timestamp timestamp, partition int, offset long")
    report = commentary.commentary_latency(log, events).first()
    assert (report.timed, report.median_delay_ms, report.median_latency_ms) == (1, 2000.0, 5)
    assert "Broadcast" not in joined[0]._jdf.queryExecution().executedPlan().toString()
