"""Exact and approximate k-nearest-neighbour joins by squared Euclidean distance.

No pairs are materialised as rows. Queries are cut into blocks and documents
into chunks of bounded size; each (block, chunk) cell is one group of a
cogroup, where NumPy computes the block's distance matrix and keeps each
query's k best documents. A query therefore yields k candidate rows per chunk,
and a final per-query top-k (Spark's window group limit, applied partially
before the shuffle) picks the answer. Memory per task is bounded by the block
and chunk sizes, whatever the table sizes; documents are replicated once per
query block and queries once per document chunk, so the exchanged volume is
``docs x blocks + queries x chunks``, never ``docs x queries``.

Distances are summed over positions in order, in double precision, so the
result matches a plain SQL sum of squared differences. Ties go to the lower
document id. The exact join compares every query with every document, so its
work is queries x documents however it is spread; for large corpora the
approximate join is the one to use.

The approximate join first hashes every vector with random hyperplanes (one
sign bit per plane, several independent tables) and only compares a query
with the documents sharing one of its buckets. A busy bucket is cut into
chunks like the exact join, so one bucket holding a third of the corpus still
spreads over many tasks. Queries that find fewer than k candidates fall back
to the exact join, so every query gets its full k neighbours.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from courtside.session import cut_lineage, ship_package

QUERY_BLOCK_ROWS = 8192
DOC_CHUNK_ROWS = 8192
#: Queries of a cell whose distances are held at a time.
TILE_ROWS = 512
#: How often a random plane leaves a vector and its nearest neighbours on one side, at the least.
SAME_SIDE = 0.67

_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("qid", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def squared_distances(queries: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, summed position by position in order."""
    total = np.zeros((queries.shape[0], docs.shape[0]))
    for j in range(queries.shape[1]):
        diff = queries[:, j, None] - docs[None, :, j]
        total += diff * diff
    return total


def _cell_top_k(k: int, exclude_self: bool):
    def run(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if q.empty or d.empty:
            return pd.DataFrame({"qid": [], "doc_id": [], "distance": []})
        d = d.sort_values("doc_id", kind="stable")
        qids, qv = _finite(q["qid"].to_numpy(dtype=object), q["qvec"])
        doc_ids, dv = _finite(d["doc_id"].to_numpy(dtype=np.int64), d["dvec"])
        tiles = range(0, max(len(qids), 1), TILE_ROWS)
        return pd.concat([best(qids[i : i + TILE_ROWS], qv[i : i + TILE_ROWS], doc_ids, dv) for i in tiles])

    def best(qids: np.ndarray, qv: np.ndarray, doc_ids: np.ndarray, dv: np.ndarray) -> pd.DataFrame:
        own = np.array([int(x) for x in qids], dtype=np.int64) if exclude_self else None
        row, column = _candidates(qv, dv, k, own, doc_ids)
        distance = np.zeros(len(row))
        for j in range(qv.shape[1] if len(row) else 0):
            diff = qv[row, j] - dv[column, j]
            distance += diff * diff
        # Columns are in doc_id order, which breaks ties to the lower id.
        order = np.lexsort((column, distance, row))
        row, column, distance = row[order], column[order], distance[order]
        first = np.searchsorted(row, row)
        taken = (np.arange(len(row)) - first < k) & np.isfinite(distance)
        return pd.DataFrame({"qid": qids[row[taken]], "doc_id": doc_ids[column[taken]], "distance": distance[taken]})

    return run


def _finite(ids: np.ndarray, vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of the vectors without missing components, which have no distance to anything."""
    matrix = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    known = np.isfinite(matrix).all(axis=1)
    return ids[known], matrix[known]


def _candidates(qv: np.ndarray, dv: np.ndarray, k: int, own: np.ndarray | None, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of all pairs that may be among a query's k nearest, ties included.

    One matrix product gives all distances up to rounding. The documents are cut
    into strips, and the k-th least of the strips' minima bounds the k-th least
    distance, so that no row is sorted.
    """
    if not len(qv) or not len(dv):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    q_norm, d_norm = (qv * qv).sum(axis=1), (dv * dv).sum(axis=1)
    kind = _precision(q_norm, d_norm)
    # The last column adds each document's own norm.
    near = np.c_[qv, np.ones(len(qv))].astype(kind) @ np.c_[-2.0 * dv, d_norm].astype(kind).T
    if own is not None:
        start, end = np.searchsorted(doc_ids, own), np.searchsorted(doc_ids, own, side="right")
        for i in np.flatnonzero(end > start):
            near[i, start[i] : end[i]] = np.inf
    strips = np.minimum.reduceat(near, np.arange(0, len(dv), max(1, min(64, len(dv) // (4 * k)))), axis=1)
    if strips.shape[1] <= k:
        return np.nonzero(near <= np.finfo(kind).max)
    slack = 4 * (qv.shape[1] + 8) * np.finfo(kind).eps * (q_norm + d_norm.max())
    bound = np.partition(strips, k - 1, axis=1)[:, k - 1] + slack
    return np.nonzero(near <= np.minimum(bound, np.finfo(kind).max).astype(kind)[:, None])


def _precision(q_norm: np.ndarray, d_norm: np.ndarray) -> type:
    """Single precision, which is faster, for vectors of usual and similar lengths: others would have too many candidates."""
    longest = d_norm.max()
    usual = 1e-12 < longest < 1e12 and longest <= 100 * np.median(d_norm) and q_norm.max() <= 100 * longest
    return np.float32 if usual else np.float64


def _grid_candidates(
    queries: DataFrame,
    docs: DataFrame,
    k: int,
    exclude_self: bool,
    query_block_rows: int,
    doc_chunk_rows: int,
) -> DataFrame:
    """k candidates per (query, bucket, chunk): queries ``bucket, qid, qvec``; docs ``bucket, doc_id, dvec``."""
    q_sizes = queries.groupBy("bucket").agg(F.count(F.lit(1)).alias("nq"))
    d_sizes = docs.groupBy("bucket").agg(F.count(F.lit(1)).alias("nd"))
    # One row per bucket, so its size is bounded by the number of buckets and it can be broadcast.
    shape = q_sizes.join(F.broadcast(d_sizes), "bucket").select(
        "bucket",
        F.greatest(F.lit(1), F.ceil(F.col("nq") / F.lit(query_block_rows))).cast("int").alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.col("nd") / F.lit(doc_chunk_rows))).cast("int").alias("chunks"),
    )
    q_cells = (
        queries.join(F.broadcast(shape), "bucket")
        .withColumn("block", F.pmod(F.xxhash64("qid"), F.col("blocks")).cast("int"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("bucket", "block", "chunk", "qid", "qvec")
    )
    d_cells = (
        docs.join(F.broadcast(shape), "bucket")
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "block", "chunk", "doc_id", "dvec")
    )
    keys = ["bucket", "block", "chunk"]
    # A fixed number of tasks: a cell is much work on little data, and small partitions would be put together.
    tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        q_cells.repartition(tasks, *keys)
        .groupBy(*keys)
        .cogroup(d_cells.repartition(tasks, *keys).groupBy(*keys))
        .applyInPandas(_cell_top_k(k, exclude_self), _CANDIDATE_SCHEMA)
    )


def _best_k(candidates: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("distance").asc(), F.col("doc_id").asc())
    return candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def nearest(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 3,
    exclude_self: bool = False,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    doc_chunk_rows: int = DOC_CHUNK_ROWS,
) -> DataFrame:
    """Exact k nearest documents per query.

    ``queries``: ``qid STRING, qvec ARRAY<DOUBLE>`` (qid unique, e.g. the query
    text itself); ``docs``: ``doc_id BIGINT, dvec ARRAY`` (doc_id unique).
    ``exclude_self`` skips the document whose id is the query id (a self-join
    where ``qid`` is the document id as text). Returns ``qid, rank, doc_id, distance``.
    """
    ship_package(queries.sparkSession)
    q = queries.select(F.lit(0).alias("bucket"), "qid", "qvec")
    d = docs.select(F.lit(0).alias("bucket"), "doc_id", "dvec")
    candidates = _grid_candidates(q, d, k, exclude_self, query_block_rows, doc_chunk_rows)
    return _best_k(candidates, k).select("qid", "rank", "doc_id", "distance")


def nearest_in_buckets(queries: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """The k nearest documents per query among those that share a bucket with it.

    ``queries``: ``bucket, qid, qvec``; ``docs``: ``bucket, doc_id, dvec``. Both
    may be in several buckets. Returns ``qid, rank, doc_id, distance``.
    """
    ship_package(queries.sparkSession)
    candidates = _grid_candidates(queries, docs, k, False, QUERY_BLOCK_ROWS, DOC_CHUNK_ROWS)
    unique = candidates.groupBy("qid", "doc_id").agg(F.min("distance").alias("distance"))
    return _best_k(unique, k).select("qid", "rank", "doc_id", "distance")


def tables_needed(bits: int, recall: float = 0.95) -> int:
    """Hash tables with which near vectors share a bucket in at least one, as often as ``recall`` asks.

    More planes make buckets smaller and a shared one rarer, which more tables make up for.
    """
    return max(12, math.ceil(math.log(1 - recall) / math.log(1 - SAME_SIDE**bits)))


def _hyperplanes(dims: int, tables: int, bits: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((tables, bits, dims))


def _sign_codes(vec_col: str, planes: np.ndarray):
    """Per table, the bucket code of a vector: one bit per hyperplane sign.

    One matrix product per Arrow batch gives every table's code at once.
    """
    tables, bits, dims = planes.shape
    flat = planes.reshape(tables * bits, dims)
    weights = (1 << np.arange(bits)).astype(np.int64)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def codes(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=object)
        matrix = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
        signs = (matrix @ flat.T >= 0).reshape(len(vectors), tables, bits)
        return pd.Series(list((signs * weights).sum(axis=2).astype(np.int32)))

    return F.posexplode(codes(F.col(vec_col)))


def approximate_nearest(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 3,
    dims: int = 32,
    tables: int | None = None,
    bits: int | None = None,
    seed: int = 7,
    query_block_rows: int = QUERY_BLOCK_ROWS,
    doc_chunk_rows: int = DOC_CHUNK_ROWS,
    docs_per_bucket: int = 4096,
) -> DataFrame:
    """k near documents per query from random-hyperplane buckets; exact fallback when too few are found.

    ``bits`` (planes per table, at most 10 by default) follows the corpus size
    over ``docs_per_bucket``, and ``tables`` follows ``bits``, so that smaller
    buckets lose no accuracy. A query is compared with a falling share of the
    corpus: half of it at 6 planes, a sixth at 10.
    """
    ship_package(queries.sparkSession)
    # One number: the corpus size sizes the buckets and the fallback.
    corpus = docs.count()
    if bits is None:
        bits = int(min(10, max(3, math.ceil(math.log2(max(corpus, 1) / docs_per_bucket)))))
    tables = tables or tables_needed(bits)
    planes = _hyperplanes(dims, tables, bits, seed)
    q = queries.select("qid", "qvec", _sign_codes("qvec", planes).alias("table", "code")).select(
        (F.col("table") * F.lit(1 << bits) + F.col("code")).alias("bucket"), "qid", "qvec"
    )
    d = docs.select("doc_id", "dvec", _sign_codes("dvec", planes).alias("table", "code")).select(
        (F.col("table") * F.lit(1 << bits) + F.col("code")).alias("bucket"), "doc_id", "dvec"
    )
    candidates = _grid_candidates(q, d, k, False, query_block_rows, doc_chunk_rows)
    unique = candidates.groupBy("qid", "doc_id").agg(F.min("distance").alias("distance"))
    # Stored, as it is read twice below.
    found = cut_lineage(_best_k(unique, k).select("qid", "rank", "doc_id", "distance"))
    wanted = min(k, corpus)
    counts = found.groupBy("qid").agg(F.count(F.lit(1)).alias("found"))
    short = (
        queries.join(counts, "qid", "left")
        .filter(F.coalesce(F.col("found"), F.lit(0)) < F.lit(wanted))
        .select("qid", "qvec")
    )
    exact = nearest(short, docs, k, False, query_block_rows, doc_chunk_rows)
    complete = found.join(short.select("qid"), "qid", "left_anti")
    return complete.unionByName(exact)
