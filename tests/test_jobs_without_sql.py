"""Jobs whose output has no reference query: checked by round trips, brute force and batch equivalents."""

import json
import os

import numpy as np

from courtside.functions.embedding import HashingEmbedder
from courtside.functions.events import SERVE_FIELD_NAMES
from courtside.plans import knowledge, live, tennis
from courtside.sources.tables import KNOWLEDGE_DOCS, read_table


def _tables(data_dir, scale="sf0.01"):
    return os.path.join(data_dir, scale)


def test_prompts_carry_event_and_context(spark, data_dir):
    tables = _tables(data_dir)
    prompts = {(r["partition"], r["offset"]): r for r in knowledge.build_prompts(spark, tables).collect()}
    context = {(r["partition"], r["offset"]): r["context"] for r in knowledge.context_retrieval(spark, tables).collect()}
    events = {(r["partition"], r["offset"]): r for r in tennis.significant_serves(spark, tables).collect()}
    assert prompts and set(prompts) == set(context) == set(events)
    systems = {r["system_message"] for r in prompts.values()}
    assert len(systems) == 1
    for key, row in prompts.items():
        message = row["user_message"]
        assert message.startswith("Event data: ")
        assert message.endswith("\n\nWrite one commentary sentence:")
        body, rest = message[len("Event data: "):].split("\n\nRelevant context:\n", 1)
        assert rest[: len(context[key])] == context[key]
        event = json.loads(body)
        assert list(event) == SERVE_FIELD_NAMES
        assert event["event_id"] == events[key]["event_id"] and event["player"] == events[key]["player"]


def test_batch_commentary_has_one_stripped_sentence_per_notable_ace(spark, data_dir):
    tables = _tables(data_dir)
    rows = knowledge.commentary_batch(spark, tables).collect()
    notable = tennis.significant_serves(spark, tables).count()
    assert len(rows) == notable
    for row in rows:
        assert row["commentary_text"] == row["commentary_text"].strip() and row["commentary_text"]
        assert row["latency_ms"] is not None and row["latency_ms"] >= 0
        assert 0 <= row["rag_docs_used"] <= 3


def test_approximate_retrieval_recall_on_stored_tables(spark, data_dir):
    tables = _tables(data_dir)
    approx = knowledge.approx_context_retrieval(spark, tables).collect()
    queries = {(r["partition"], r["offset"]): r["query_text"] for r in tennis.retrieval_queries(spark, tables).collect()}
    docs = read_table(spark, tables, KNOWLEDGE_DOCS).select("doc_id", "text").orderBy("doc_id").collect()
    ids = np.array([d["doc_id"] for d in docs])
    embed = HashingEmbedder()
    vectors = embed([d["text"] for d in docs])
    hits = total = 0
    for row in approx:
        assert len(row["doc_ids"]) == min(3, len(ids)) == len(set(row["doc_ids"]))
        q = embed([queries[(row["partition"], row["offset"])]])[0]
        dist = ((q[None, :] - vectors) ** 2).sum(axis=1)
        third = np.sort(dist)[min(3, len(ids)) - 1]
        for doc in row["doc_ids"]:
            total += 1
            hits += dist[np.where(ids == doc)[0][0]] <= third + 1e-12
    assert total and hits / total >= 0.9


def test_chart_history_of_the_streamed_table(spark, data_dir):
    tables = _tables(data_dir, "sf0.001")
    got = {(r["bucket"], r["player"]): r for r in live.chart_history_stream(spark, tables).collect()}
    speeds, aces = {}, {}
    for r in tennis.serve_stats(spark, tables).where("player is not null and match_id is not null").collect():
        key = (r["window_start"], r["player"])
        speeds.setdefault(key, []).extend([] if r["avg_serve_speed"] is None else [r["avg_serve_speed"]])
        aces[key] = aces.get(key, 0) + r["ace_count"]
    assert got and set(got) == set(aces)
    for key, row in got.items():
        assert row["aces"] == aces[key]
        if speeds[key]:
            assert abs(row["avg_speed"] - np.mean(speeds[key])) < 1e-9
        else:
            assert row["avg_speed"] is None
