"""The stored vector index against a comparison with every document."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.functions.embedding import HashingEmbedder
from courtside.operators.vector_index import VectorIndex
from courtside.session import new_location

ARTICLES = "doc_id long, language string, text string, updated_at timestamp, version_id long"
WORDS = [f"word{i}" for i in range(60)]


def article(pick, doc_id, version=0, language=None, text=None):
    topic = pick.integers(12)
    text = text or " ".join(WORDS[(topic * 5 + int(i)) % 60] for i in pick.geometric(0.2, 30))
    return (doc_id, language or str(pick.choice(["en", "EN", "de"])), text, dt.datetime(2024, 1, 1 + version), version)


def stored_files(spark, index):
    return {r[0] for r in index.entries().select(F.input_file_name()).distinct().collect()}


@pytest.fixture(scope="module")
def corpus(spark):
    pick = np.random.default_rng(3)
    first = [article(pick, i) for i in range(1500)]
    later = [article(pick, i, 2) for i in range(0, 300, 3)] + [(7, "en", None, dt.datetime(2024, 1, 5), 9)] + [article(pick, 5000, 1)]
    index = VectorIndex.create(spark.createDataFrame(first, ARTICLES), new_location(spark, "index-test"))
    before = stored_files(spark, index)
    index.merge(spark.createDataFrame(later, ARTICLES))
    newest = {row[0]: row for row in first + later}
    return index, before, later, {i: row for i, row in newest.items() if row[2] is not None}


def test_changes_touch_only_their_own_documents(spark, corpus):
    index, before, later, newest = corpus
    assert before < stored_files(spark, index)
    assert {r["doc_id"] for r in index.entries().where("generation = 1").collect()} == {row[0] for row in later}
    assert {(r["doc_id"], r["text"]) for r in index.documents().collect()} == {(i, row[2]) for i, row in newest.items()}


def test_merging_again_or_merging_old_versions_changes_nothing(spark, corpus):
    index, _, later, _ = corpus
    count = index.entries().count()
    old = [(7, "en", "back again", dt.datetime(2024, 1, 2), 1), (0, "en", "old", dt.datetime(2023, 1, 1), 99)]
    index.merge(spark.createDataFrame(later + old, ARTICLES))
    assert index.entries().count() == count


def test_search_finds_nine_of_ten_nearest_documents_of_the_language(spark, corpus):
    index, _, _, newest = corpus
    pick = np.random.default_rng(4)
    embed = HashingEmbedder()
    queries = [(str(i), embed([article(pick, 0)[2]])[0].tolist(), [None, "en", "De"][i % 3]) for i in range(150)]
    asked = spark.createDataFrame(queries, "qid string, qvec array<double>, language string")
    probes = index.probes_for(asked, 3)
    found = index.search(asked, 3, probes).collect()
    ids = np.array(list(newest))
    vectors = embed([newest[i][2] for i in ids])
    languages = np.array([newest[i][1].lower() for i in ids])
    hits = 0
    for qid, vector, language in queries:
        distance = ((vectors - np.array(vector)) ** 2).sum(axis=1)
        distance[(languages != language.lower()) if language else np.zeros(len(ids), bool)] = np.inf
        limit = np.sort(distance)[2] + 1e-9
        mine = {r["doc_id"] for r in found if r["qid"] == qid}
        assert len(mine) == 3
        hits += sum(distance[list(ids).index(i)] <= limit for i in mine)
        assert all(np.isfinite(distance[list(ids).index(i)]) for i in mine)
    assert probes < len(index.centroids) / 2 and hits >= 0.9 * 3 * len(queries)


def test_only_the_cells_asked_for_are_read(corpus):
    index = corpus[0]
    plan = index.documents().where(F.col("cell").isin([1, 2]))._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "cell" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rare_languages_and_small_or_empty_corpora_give_all_there_is(spark):
    pick = np.random.default_rng(5)
    vector = HashingEmbedder()(["word1 word2"])[0].tolist()
    queries = spark.createDataFrame([("a", vector, "fr"), ("b", vector, "xx"), ("c", vector, None)], "qid string, qvec array<double>, language string")
    rows = [article(pick, i) for i in range(400)] + [article(pick, 900, language="FR"), article(pick, 901, language="fr")]
    index = VectorIndex.create(spark.createDataFrame(rows, ARTICLES), new_location(spark, "index-test"))
    found = [(r["qid"], r["doc_id"]) for r in index.search(queries, 3).collect()]
    assert {i for q, i in found if q == "a"} == {900, 901}
    assert sorted(q for q, _ in found) == ["a", "a", "c", "c", "c"]
    empty = VectorIndex.create(spark.createDataFrame([], ARTICLES), new_location(spark, "index-test"))
    assert empty.search(queries, 3).count() == 0
    empty.merge(spark.createDataFrame(rows[:2], ARTICLES))
    assert {r["doc_id"] for r in empty.search(queries, 3).collect()} == {0, 1}
