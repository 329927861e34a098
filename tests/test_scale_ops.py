"""Skew-safe ordered scans and nearest-neighbour joins against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.embedding import HashingEmbedder, hashing_embedding
from courtside.functions.models import template_generator
from courtside.operators import retrieval
from courtside.operators.neighbours import _candidates, approximate_nearest, nearest, squared_distances


def _skewed(spark, n=3000):
    # One key holds most rows, as a long-running match would; values include nulls.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        key = "hot" if i % 5 else f"k{i % 17}"
        value = None if i % 11 == 0 else float(rng.integers(0, 300)) / 10.0
        rows.append((key, int(rng.integers(0, 500)), i, value, int(rng.integers(0, 2))))
    schema = "k string, t long, id long, v double, flag int"
    return spark.createDataFrame(rows, schema)


def test_hashing_embedder_matches_in_spark_and_numpy(spark):
    # Made-up texts with odd spacing, case and accents.
    texts = ["Ace  number FIVE\tat\n210 km/h", "", "   ", "Jörg serves, Jörg wins", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", hashing_embedding(F.col("text")).alias("v")
    ).collect()
    ref = HashingEmbedder()
    for row in rows:
        if row["text"] is None:
            assert row["v"] is None
        else:
            assert np.array_equal(np.array(row["v"]), ref([row["text"]])[0])


def _vectors(spark, n, dims, seed, prefix=None):
    rng = np.random.default_rng(seed)
    data = rng.integers(0, 3, size=(n, dims)).astype(float)
    data[5] = data[4]  # an exact copy, so distances tie
    return data


def _brute(q, d, ids, k):
    out = []
    for row in q:
        dist = np.zeros(len(d))
        for j in range(d.shape[1]):
            dist += (row[j] - d[:, j]) ** 2
        order = np.lexsort((ids, dist))[:k]
        out.append(list(ids[order]))
    return out


def test_exact_neighbours_match_brute_force(spark):
    dims = 8
    d = _vectors(spark, 300, dims, 1)
    q = _vectors(spark, 40, dims, 2)
    ids = np.arange(300, dtype=np.int64) * 7 + 3
    docs = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, d)], "doc_id long, dvec array<double>")
    queries = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(q)], "qid string, qvec array<double>")
    # Small blocks force a multi-cell grid.
    got = nearest(queries, docs, 3, query_block_rows=7, doc_chunk_rows=50).collect()
    by_query = {}
    for row in sorted(got, key=lambda r: (r["qid"], r["rank"])):
        by_query.setdefault(row["qid"], []).append(row["doc_id"])
    want = _brute(q, d, ids, 3)
    assert [by_query[f"q{i}"] for i in range(len(q))] == want


def test_neighbours_of_tiny_and_empty_corpora(spark):
    queries = spark.createDataFrame([("q", [1.0, 0.0])], "qid string, qvec array<double>")
    two = spark.createDataFrame([(2, [0.0, 1.0]), (1, [0.0, 1.0])], "doc_id long, dvec array<double>")
    assert [r["doc_id"] for r in nearest(queries, two, 3).orderBy("rank").collect()] == [1, 2]
    empty = spark.createDataFrame([], T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("dvec", T.ArrayType(T.DoubleType()))]))
    assert nearest(queries, empty, 3).count() == 0


def test_approximate_neighbours_recall(spark):
    dims = 32
    rng = np.random.default_rng(5)
    d = rng.random((800, dims))
    q = rng.random((60, dims))
    ids = np.arange(800, dtype=np.int64)
    docs = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, d)], "doc_id long, dvec array<double>")
    queries = spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(q)], "qid string, qvec array<double>")
    got = approximate_nearest(queries, docs, 3, dims=dims).collect()
    want = _brute(q, d, ids, 3)
    found = {}
    for row in got:
        found.setdefault(row["qid"], set()).add(row["doc_id"])
    assert all(len(found[f"q{i}"]) == 3 for i in range(len(q)))
    hits = sum(len(found[f"q{i}"] & set(want[i])) for i in range(len(q)))
    assert hits / (3 * len(q)) >= 0.9


@pytest.mark.parametrize("bits", [8, 10])
def test_small_buckets_keep_recall(spark, bits):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((200, 32))
    d = np.repeat(centres, 10, axis=0) + 0.9 * rng.standard_normal((2000, 32))
    q = centres[:50] + 0.9 * rng.standard_normal((50, 32))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(d)], "doc_id long, dvec array<double>")
    queries = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(q)], "qid string, qvec array<double>")
    got = {(int(r["qid"]), r["doc_id"]) for r in approximate_nearest(queries, docs, 3, bits=bits).collect()}
    nearest_three = np.argsort(squared_distances(q, d), axis=1)[:, :3]
    want = {(i, int(doc)) for i, row in enumerate(nearest_three) for doc in row}
    assert len(got & want) / len(want) >= 0.9


def test_no_cartesian_product_without_broadcast_threshold(spark):
    vectors = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "doc_id long, dvec array<double>")
    queries = vectors.selectExpr("string(doc_id) qid", "dvec qvec")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = nearest(queries, vectors, 1)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "CartesianProduct" not in plan


def test_distance_cells_are_not_put_together_into_few_tasks(spark):
    q, d, _ = _vectors(spark, 50, 4, 1, "q"), _vectors(spark, 50, 4, 2), None
    queries = spark.createDataFrame([("a", [0.0, 1.0])], "qid string, qvec array<double>")
    docs = spark.createDataFrame([(1, [1.0, 0.0])], "doc_id long, dvec array<double>")
    plan = nearest(queries, docs, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2


def test_search_texts_are_embedded_in_many_tasks(spark):
    queries = spark.range(100).selectExpr("concat('player ', id) query_text")
    vectors = retrieval._query_vectors(queries, hashing_embedding)
    assert vectors.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert vectors.count() == 100


def test_a_document_near_to_most_queries_is_sent_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "ROWS_PER_TEXT", 7)
    queries = spark.range(60).selectExpr("id", "if(id = 59, null, concat('q', id % 40)) query_text")
    found = spark.range(40).selectExpr("concat('q', id) qid", "explode(array(struct(1 rank, 5L doc_id), struct(2 rank, id % 3 doc_id))) hit").select("qid", "hit.*")
    docs = spark.range(6).selectExpr("id doc_id", "concat('text ', id) text")
    got = {r["id"]: (r["doc_ids"], r["context"]) for r in retrieval._with_context(queries, found, docs, "query_text").collect()}
    other = {i: i % 40 % 3 for i in range(59)}
    assert got == {i: ([5, d], f"text 5\n\ntext {d}") for i, d in other.items()} | {59: ([], "")}


def test_replies_without_their_prompts(spark):
    prompts = spark.createDataFrame([("e1", "s", "u")], "event_id string, system_message string, user_message string")
    got = retrieval.generate_text(prompts, template_generator, "m", keep=("event_id",))
    assert got.columns == ["event_id", "commentary_text", "latency_ms", "model_name"]
    assert got.first()["commentary_text"] == "The server serves an ace."


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e9])
def test_candidates_hold_the_nearest_of_vectors_of_any_length(scale):
    rng = np.random.default_rng(8)
    d, q = rng.standard_normal((900, 16)) * scale, rng.standard_normal((50, 16)) * scale
    d[700] = d[3] * (1 + 1e-12)
    row, column = _candidates(q, d, 3, None, np.arange(900))
    nearest_three = np.argsort(squared_distances(q, d), axis=1)[:, :3]
    assert {(i, j) for i, near in enumerate(nearest_three) for j in near} <= set(zip(row, column))
    assert len(row) < 50 * 30


def test_near_buckets_are_compared_once(spark):
    queries = spark.createDataFrame([("a", [0.0, 1.0])], "qid string, qvec array<double>")
    docs = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "doc_id long, dvec array<double>")
    plan = approximate_nearest(queries, docs, 1, dims=2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapCoGroupsInPandas") <= 2  # the exact search for queries that found too little, in both halves of a plan
