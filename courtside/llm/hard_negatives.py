"""Hard negatives: rows of other labels that score nearly as high with an anchor as its own positives.

Anchors in similar directions form a cluster. The angle between a candidate and
the cluster's centre, less the widest angle of any member, bounds the score that
the candidate can reach with every member. Each cluster sorts its candidates by
that bound once. All its members walk this one list and stop where the bound
shows that nothing further on can be among their best.

The candidates of a cluster are dealt out in chunks, and many members in blocks,
so that a task holds one chunk and one block. A chunk's best rows are merged with
those of the others at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.columns import quoted, stored

#: Clusters of anchors, and the most anchors that their centres are learned from.
CLUSTERS, LEARNED_FROM = 8, 20_000
#: Most members and, about, most candidates in a task.
MEMBERS, CANDIDATES = 4096, 20_000
#: Share of a candidate's length that covers rounding in its bound.
SLACK = 1e-7


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as rows of a matrix; shorter lists end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle between each row and each centre (of length 1); rows of zeros are at angle 0."""
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.arccos(np.clip(np.divide(rows @ centres.T, lengths, where=lengths > 0, out=np.ones((len(rows), len(centres)))), -1, 1))


def learn_centres(rows: np.ndarray) -> np.ndarray:
    """Directions that ``CLUSTERS`` groups of rows point in, by ten rounds of k-means on the sphere."""
    rows = rows[np.any(rows != 0, axis=1)]
    if not len(rows):
        return np.eye(1, rows.shape[1])
    rows = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    centres = rows[:: max(1, len(rows) // CLUSTERS)][:CLUSTERS]
    for _ in range(10):
        own = np.argmax(rows @ centres.T, axis=1)
        sums = np.stack([rows[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centres)
    return centres


def walk(members: pa.Table, candidates: pa.Table, width: int, same: bool, best: int) -> pa.Table:
    """The best candidates for each member and each of its score ranges, by one walk down the shared list."""
    if not len(members) or not len(candidates):
        return pa.table({"anchor": pa.array([], pa.int64()), "range": pa.array([], pa.int32()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    order = np.argsort(-candidates["bound"].to_numpy(), kind="stable")
    bound, ids, labels = (candidates[name].to_numpy()[order] for name in ("bound", "id", "label"))
    rows, own, anchor, own_label = matrix(candidates["vector"], width)[order], matrix(members["vector"], width), members["anchor"].to_numpy(), members["label"].to_numpy()
    ranges = len(members["lows"][0])
    lows, highs = matrix(members["lows"], ranges), matrix(members["highs"], ranges)
    lengths = np.linalg.norm(own, axis=1)
    found = [np.empty((0, 3)) for _ in range(ranges)]  # member, score, place in the list
    walking, start, size = np.arange(len(own)), 0, 64
    while start < len(rows):
        # A row of the same score can still win by its id, so that only lower bounds end a walk.
        walking = walking[bound[start] * lengths[walking] >= lows[walking].min(axis=1)]
        if not len(walking):
            break
        scores = own[walking] @ rows[start : start + size].T
        fits = ((own_label[walking, None] == labels[start : start + size]) == same) & (anchor[walking, None] != ids[start : start + size])
        for i in range(ranges):
            member, place = np.nonzero(fits & (scores >= lows[walking, i, None]) & (scores <= highs[walking, i, None]))
            if not len(member):
                continue
            hits = np.concatenate([found[i], np.column_stack([walking[member], scores[member, place], place + start])])
            hits = hits[np.lexsort([ids[hits[:, 2].astype(int)], -hits[:, 1], hits[:, 0]])]
            first = np.searchsorted(hits[:, 0], hits[:, 0])
            rank = np.arange(len(hits)) - first
            last = hits[rank == best - 1]
            lows[last[:, 0].astype(int), i] = last[:, 1]
            found[i] = hits[rank < best]
        start, size = start + size, min(2 * size, 2048)
    hits = np.concatenate(found)
    which = np.repeat(np.arange(ranges), [len(f) for f in found])
    return pa.table({
        "anchor": anchor[hits[:, 0].astype(int)], "range": pa.array(which, pa.int32()),
        "id": ids[hits[:, 2].astype(int)], "score": hits[:, 1],
    })


def best_rows(members: DataFrame, rows: DataFrame, centres: np.ndarray, width: int, same: bool, best: int) -> DataFrame:
    """For each member (``anchor``, ``label``, ``vector``) and each score range (``lows``, ``highs``) its best rows.

    Rows are of the member's label, or of any other if ``same`` is false, and
    never have the anchor's id. Returns ``anchor``, ``range``, ``rank``, ``id``
    and ``score``.
    """

    @F.arrow_udf("cluster int, angle double, needed double")
    def placed(vectors: pa.Array, lows: pa.Array) -> pa.Array:
        own = matrix(vectors, width)
        apart, length = angles(own, centres), np.linalg.norm(own, axis=1)
        least = np.array([min(low) for low in lows.to_pylist()] or [0.0])[: len(own)]
        needed = np.divide(least, length, where=length > 0, out=np.where(least > 0, np.inf, -np.inf))
        cluster = apart.argmin(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(apart.min(axis=1)), pa.array(needed)], ["cluster", "angle", "needed"])

    members = stored(members.withColumn("at", placed("vector", "lows")).select("*", "at.*").drop("at"), "anchors")
    # One row per cluster.
    known = members.groupBy("cluster").agg(F.count("*").alias("n"), F.max("angle").alias("widest"), F.min("needed").alias("needed")).collect()
    clusters = np.array([k.cluster for k in known], np.int32)
    widest, needed = np.array([k.widest for k in known]), np.array([k.needed for k in known])
    blocks = {k.cluster: -(-k.n // MEMBERS) for k in known}

    @F.arrow_udf("array<struct<cluster: int, bound: double>>")
    def reached(vectors: pa.Array) -> pa.Array:
        own = matrix(vectors, width)
        apart = np.maximum(angles(own, centres[clusters]) - widest, 0)
        bounds = np.linalg.norm(own, axis=1)[:, None] * (np.cos(apart) + SLACK)
        near = bounds >= needed
        ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
        lists = pa.StructArray.from_arrays([pa.array(np.broadcast_to(clusters, near.shape)[near]), pa.array(bounds[near])], ["cluster", "bound"])
        return pa.ListArray.from_arrays(pa.array(ends), lists)

    if not known:
        return members.select("anchor", F.lit(0).alias("range"), F.lit(0).alias("rank"), F.col("anchor").alias("id"), F.lit(0.0).alias("score"))
    chunks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // CANDIDATES))
    count = F.element_at(F.create_map(*(F.lit(x) for pair in blocks.items() for x in pair)), F.col("cluster"))
    keys = ["cluster", "block", "chunk"] + ["shared"] * same
    left = members.withColumn("block", F.pmod(F.xxhash64("anchor"), count)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    right = rows.withColumn("at", F.explode(reached("vector"))).select("*", "at.*").drop("at")
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), count - 1))).withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
    left, right = (side.withColumn("shared", F.col("label")) for side in (left, right))

    def search(members: pa.Table, candidates: pa.Table) -> pa.Table:
        return walk(members, candidates, width, same, best)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor long, range int, id long, score double")
    order = Window.partitionBy("anchor", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_hard_negatives(
    rows: DataFrame, anchors: str, positives: int, negatives: int, least: int, most: int, row_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    A score is an inner product of vectors of whole numbers. Rows for which the
    SQL condition ``anchors`` holds are anchors. An anchor's positives are its
    best ``positives`` other rows of its label. The negatives of each are the
    best ``negatives`` rows of other labels that score from ``least`` to
    ``most`` percent of the positive. Equal scores are ordered by id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id, label or vector,
    or with a component that is null or not finite, take no part. Missing last
    components count as 0. Rows that repeat an id are candidates each for
    itself, but one anchor. An empty table gives no rows.
    """
    whole = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select(
        quoted(row_id).cast("long").alias("id"), F.when(quoted(label).isNotNull(), F.xxhash64(quoted(label))).alias("label"),
        quoted(vector).cast("array<double>").alias("vector"), F.expr(anchors).alias("is_anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & whole)
    rows = stored(rows, "vectors")
    chosen = rows.where("is_anchor").groupBy(F.col("id").alias("anchor")).agg(F.min(F.struct("label", "vector")).alias("row")).select("anchor", "row.*")
    sample = chosen.orderBy(F.xxhash64("anchor")).limit(LEARNED_FROM).toArrow()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    centres = learn_centres(matrix(sample["vector"], width))
    # Of equal rows, only those with the smallest ids can be among the best.
    alike = Window.partitionBy("vector", "label").orderBy("id")
    rows = rows.drop("is_anchor").withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= max(positives + 1, negatives)).drop("copy")
    rows = stored(rows, "candidates")

    everything = chosen.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    near = best_rows(everything, rows, centres, width, True, positives)
    near = stored(near.select("anchor", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")

    def limits(share: Column, missing: float) -> Column:
        known = F.map_from_entries(F.collect_list(F.struct("range", share)))
        return F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(F.try_element_at(known, i), F.lit(missing)))

    wanted = near.groupBy("anchor").agg(
        limits(F.ceil(least * F.col("positive_score") / 100).cast("double"), float("inf")).alias("lows"),
        limits(F.floor(most * F.col("positive_score") / 100).cast("double"), float("-inf")).alias("highs"),
    )
    hard = best_rows(chosen.join(wanted, "anchor"), rows, centres, width, False, negatives)
    return hard.join(near, ["anchor", "range"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"),
    )
