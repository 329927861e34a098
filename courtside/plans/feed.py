"""Jobs over the commentary log and the platform tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import commentary, conform, health
from courtside.operators.retention import RETENTION_DAYS
from courtside.plans.common import load, newest, serve_events
from courtside.session import new_location
from courtside.sources.day_table import DayTable
from courtside.sources.tables import API_REQUESTS, COMMENTARY_LOG, HEARTBEATS, STAT_REVISIONS


def latest_commentary(spark: SparkSession, tables: str) -> DataFrame:
    """The ten newest commentary lines."""
    return commentary.latest_commentary(load(spark, tables, COMMENTARY_LOG))


def live_update(spark: SparkSession, tables: str) -> DataFrame:
    """The live push payload as of the newest commentary line."""
    log = load(spark, tables, COMMENTARY_LOG)
    return commentary.live_update(load(spark, tables, STAT_REVISIONS), log, newest(log, "timestamp"))


def commentary_notifications(spark: SparkSession, tables: str) -> DataFrame:
    """A commentary-channel payload per stored line."""
    return commentary.commentary_notifications(load(spark, tables, COMMENTARY_LOG), serve_events(spark, tables))


def conform_commentary(spark: SparkSession, tables: str) -> DataFrame:
    """Stored commentary rows that satisfy the commentary table's rules, defaults filled."""
    return conform.conform_commentary(load(spark, tables, COMMENTARY_LOG))


def latest_health(spark: SparkSession, tables: str) -> DataFrame:
    """The newest heartbeat per component."""
    return health.latest_health(load(spark, tables, HEARTBEATS))


def health_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Overall platform health and the component map."""
    return health.health_rollup(health.latest_health(load(spark, tables, HEARTBEATS)))


def health_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Panel colour per component."""
    return health.health_severity(health.latest_health(load(spark, tables, HEARTBEATS)))


def health_history(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly share of each status per component."""
    return health.health_history(load(spark, tables, HEARTBEATS))


def health_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The health table: valid heartbeats of the seven days up to the newest one, the others set aside with reasons."""
    beats = load(spark, tables, HEARTBEATS)
    reasons = health.heartbeat_failures()
    table = DayTable(spark, "system_health", beats.schema, "time", ["component", "time"])
    table.append(beats.where(F.size(reasons) == 0))
    beats.withColumn("reasons", reasons).where(F.size("reasons") > 0).write.parquet(new_location(spark, "health_quarantine"))
    as_of = newest(beats, "time")
    if as_of:
        table.expire(as_of - dt.timedelta(days=RETENTION_DAYS[HEARTBEATS]))
    return table.rows()


def commentary_archive(spark: SparkSession, tables: str) -> DataFrame:
    """The commentary table: every valid sentence once, kept forever, the others set aside with reasons."""
    log = load(spark, tables, COMMENTARY_LOG)
    table = DayTable(spark, "ai_commentary", conform.COMMENTARY_SCHEMA, "timestamp")
    table.append_new(conform.conform_commentary(log))
    refused = log.withColumn("reasons", conform.commentary_failures()).where(F.size("reasons") > 0)
    refused.write.parquet(new_location(spark, "commentary_quarantine"))
    return table.rows()


def commentary_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and model, how long after its serve a sentence was stored and how long writing it took."""
    return commentary.commentary_latency(load(spark, tables, COMMENTARY_LOG), serve_events(spark, tables))


def request_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per method and route."""
    return health.request_counts(load(spark, tables, API_REQUESTS))
