"""Decoding, validation, encoding and window statistics on small built frames."""

import datetime as dt
import json

from pyspark.sql import functions as F

from courtside.functions.events import SERVE_FIELD_NAMES
from courtside.operators.conform import conform_serves, encode_serve_events, rejected_serves
from courtside.operators.decode import decode_lap_frames, decode_serve_frames
from courtside.operators.significance import retrieval_queries, significant_serves
from courtside.operators.stats import momentum_scores, serve_stats
from tests.frames import BASE, event_id, frames, serve


def test_bad_fields_are_nulled_alone(spark):
    values = [
        serve(0, 1, set="2", speed_kmh="n/a", is_first_serve="True"),
        '{"event_id": "truncated',
        serve(2, 3, timestamp="not a time"),
        serve(3, 4, is_first_serve=None, outcome=None),
    ]
    rows = decode_serve_frames(frames(spark, values)).orderBy("offset").collect()
    assert rows[0]["set"] is None and rows[0]["speed_kmh"] is None and rows[0]["game"] == 1
    assert rows[0]["is_first_serve"] == "True"
    assert all(rows[1][name] is None for name in SERVE_FIELD_NAMES)
    assert rows[2]["timestamp"] is None and rows[2]["player"] == "A"
    assert rows[3]["is_first_serve"] is None


def test_text_fields_take_strings_and_booleans_only(spark):
    whole = json.dumps(serve(0, 1))
    values = [
        serve(0, 1, player=5, opponent={"name": "B"}, tournament=["Open"], is_first_serve=True, outcome='said "player": 7'),
        whole + " and more",
        whole + whole,
        "[" + whole + "]",
        serve(4, 5, extra={"player": 5}),
    ]
    rows = decode_serve_frames(frames(spark, values)).orderBy("offset").collect()
    assert [rows[0][name] for name in ("player", "opponent", "tournament")] == [None, None, None]
    assert (rows[0].is_first_serve, rows[0].outcome, rows[0].match_id) == ("true", 'said "player": 7', "match-a")
    assert all(row[name] is None for row in rows[1:4] for name in SERVE_FIELD_NAMES)
    assert rows[4].player == "A"
    assert {r.offset for r in rejected_serves(decode_serve_frames(frames(spark, values), keep_point_score=True, keep_value=True)).collect()} >= {1, 2, 3}


def test_lap_drs_text_is_not_a_boolean(spark):
    laps = [
        {"event_id": event_id(1), "timestamp": "2025-03-10T12:00:00+00:00", "race_id": "r", "circuit": "c",
         "driver": "d", "lap": 1, "drs_active": "false"},
        {"event_id": event_id(2), "timestamp": "2025-03-10T12:01:00+00:00", "race_id": "r", "circuit": "c",
         "driver": "d", "lap": 2, "drs_active": False},
    ]
    rows = decode_lap_frames(frames(spark, laps, "f1-telemetry")).orderBy("offset").collect()
    assert rows[0]["drs_active"] is None and rows[1]["drs_active"] is False


def test_every_frame_is_valid_or_rejected(spark):
    values = [serve(0, 1), serve(1, 2, tournament=None), "[1, 2]", serve(3, 4, event_id="nope", player=None)]
    decoded = decode_serve_frames(frames(spark, values), keep_point_score=True, keep_value=True)
    assert conform_serves(decoded).count() == 1
    reasons = {r["offset"]: r["reasons"] for r in rejected_serves(decoded).collect()}
    assert reasons == {1: ["null_tournament"], 2: ["invalid_json"], 3: ["bad_event_id", "null_player"]}


def test_encoding_round_trips(spark):
    values = [serve(0, 1.5, player="Jörg "), serve(1, 2, tournament=None, is_first_serve="true", speed_kmh=None)]
    decoded = decode_serve_frames(frames(spark, values))
    encoded = encode_serve_events(decoded)
    text = [json.loads(r["value"].decode()) for r in encoded.collect()]
    assert list(text[0]) == SERVE_FIELD_NAMES
    assert text[0]["timestamp"].endswith("+00:00") and "." in text[0]["timestamp"]
    again = decode_serve_frames(
        encoded.select(
            "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
            F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
    )
    assert sorted(map(tuple, again.select(*SERVE_FIELD_NAMES).collect())) == sorted(
        map(tuple, decoded.select(*SERVE_FIELD_NAMES).collect())
    )


def test_window_membership_and_counts(spark):
    # 10 s past a 30 s boundary: four windows; exactly on 120 s: not in the window starting at 0.
    values = [serve(0, 10), serve(0, 10), serve(1, 120), serve(2, 5, timestamp=None)]
    stats = serve_stats(decode_serve_frames(frames(spark, values)))
    total = stats.agg(F.sum("total_serves")).first()[0]
    assert total == 4 * 3
    starts = {r["window_start"]: r["total_serves"] for r in stats.collect()}
    assert starts[BASE] == 2
    assert starts[BASE + dt.timedelta(seconds=30)] == 1
    assert starts[BASE - dt.timedelta(seconds=90)] == 2
    assert starts[BASE + dt.timedelta(seconds=120)] == 1


def test_first_serve_share_rounds_half_up(spark):
    values = [serve(i, 1, is_first_serve=(i < 23)) for i in range(80)]
    row = serve_stats(decode_serve_frames(frames(spark, values))).orderBy("window_start").first()
    assert row["first_serve_pct"] == 28.7
    values = [serve(i, 1, is_first_serve=(i < 1)) for i in range(16)]
    row = serve_stats(decode_serve_frames(frames(spark, values))).orderBy("window_start").first()
    assert row["first_serve_pct"] == 6.3


def test_all_null_speeds_give_null_mean(spark):
    values = [serve(0, 1, speed_kmh=None), serve(1, 2, speed_kmh=None)]
    rows = serve_stats(decode_serve_frames(frames(spark, values))).collect()
    assert all(r["avg_serve_speed"] is None for r in rows)


def test_momentum_is_bounded(spark):
    values = [serve(i, i * 7, outcome=o) for i, o in enumerate(["ace", "fault", "winner", "error", None, "ace"])]
    for row in momentum_scores(decode_serve_frames(frames(spark, values))).collect():
        assert -1.0 <= row["momentum_score"] <= 1.0


def test_significance_rules(spark):
    values = [
        serve(0, 1, outcome="ace", ace_count=5, speed_kmh=150.0),
        serve(1, 2, outcome="ace", ace_count=7, speed_kmh=210.0),
        serve(2, 3, outcome="ace", ace_count=10, speed_kmh=None),
        serve(3, 4, outcome="ace", ace_count=30, speed_kmh=209.9),
        serve(4, 5, outcome="fault", ace_count=5, speed_kmh=225.0),
        serve(5, 6, outcome="ace", ace_count=7, speed_kmh=None),
        serve(6, 7, outcome="ACE", ace_count=5),
    ]
    kept = {r["offset"] for r in significant_serves(decode_serve_frames(frames(spark, values))).collect()}
    assert kept == {0, 1, 2}


def test_retrieval_query_keeps_empty_slots(spark):
    values = [serve(0, 1, outcome="ace", ace_count=5, tournament=None)]
    notable = significant_serves(decode_serve_frames(frames(spark, values)))
    assert retrieval_queries(notable).first()["query_text"] == "A ace ace 5  serve record history"


def test_commentary_rules_strip_and_default(spark):
    from courtside.operators.conform import conform_commentary

    # Made-up commentary rows: padded text, blank text, a bad event id.
    rows = [
        (BASE, event_id(1), " \n Ace down the T.\t\n", None, None, None),
        (BASE, event_id(2), " \n\t ", 10, "m", 2),
        (BASE, "not-an-id", "Text", 10, "m", 2),
    ]
    schema = "timestamp timestamp, event_id string, commentary_text string, latency_ms int, model_name string, rag_docs_used smallint"
    kept = conform_commentary(spark.createDataFrame(rows, schema)).collect()
    assert len(kept) == 1
    assert (kept[0]["commentary_text"], kept[0]["model_name"], kept[0]["rag_docs_used"]) == ("Ace down the T.", "llama3.2", 3)


def test_speed_mean_is_the_plain_mean_of_known_speeds(spark):
    speeds = [170.3, 180.1, 199.9, 150.7, None, 210.0, 163.25]
    events = decode_serve_frames(frames(spark, [serve(n, n, speed_kmh=v) for n, v in enumerate(speeds)]))
    known = [v for v in speeds if v is not None]
    means = {r["avg_serve_speed"] for r in serve_stats(events).collect()}
    assert all(abs(mean - sum(known) / len(known)) < 1e-9 for mean in means) and means
