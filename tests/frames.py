"""Builders for small frame tables. Every event here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from courtside.sources.topics import FRAME_SCHEMA

BASE = dt.datetime(2025, 3, 10, 12, 0, 0)


def event_id(n: int) -> str:
    return str(uuid.UUID(int=n + 1))


def serve(n: int, seconds: float, **fields) -> dict:
    event = {
        "event_id": event_id(n),
        "timestamp": (BASE + dt.timedelta(seconds=seconds)).isoformat() + "+00:00",
        "match_id": "match-a",
        "tournament": "Test Open",
        "player": "A",
        "opponent": "B",
        "event_type": "serve",
        "outcome": "in_play",
        "is_first_serve": True,
        "speed_kmh": 180.0,
        "court_position": "deuce",
        "set": 1,
        "game": 1,
        "ace_count": 0,
    }
    event.update(fields)
    return event


def frames(spark, values, topic: str = "tennis-events"):
    """A frame table from events (dicts) or raw texts, offsets in order on partition 0."""
    rows = []
    for offset, value in enumerate(values):
        text = value if isinstance(value, str) else json.dumps(value)
        key = None if isinstance(value, str) else value.get("event_id", "").encode()
        rows.append((key, text.encode("utf-8"), topic, 0, offset, BASE + dt.timedelta(seconds=offset), 0))
    return spark.createDataFrame(rows, FRAME_SCHEMA)
