"""Near-duplicates by an LSH forest over MinHash signatures.

Every document gets one signature, which is read in several orders. In each
order, documents whose signatures begin alike lie side by side, and how long the
common beginning must be depends on the region: one value is enough where few
documents share it, and more are asked for where many do. Neighbours with
similar signatures are candidates. Only candidates' full shingle sets are then
compared, so that signatures never decide about a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import group_starts, quoted, stored, whole_groups
from courtside.llm.components import smallest_reachable

#: Values in a signature, orders that it is read in, and the most values that a common beginning must have.
VALUES, ORDERS, DEEPEST = 64, 12, 4
#: Equal values from which two signatures make a candidate; of pairs that are 85 % alike, one in 100,000 has fewer.
LIKELY = 40
#: Documents with one beginning that a task compares at a time, before longer beginnings are asked for.
CROWDED = 20_000
#: Shingles of candidates that a task compares at a time.
SHINGLES = 2_000_000

FACTORS = np.random.default_rng(13).integers(0, 2**63, VALUES + 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Numbers whose bits each depend on all bits of the given ones."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles; fewer words than a shingle are one."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle, len(words))
    n = len(words) - size + 1
    return np.unique(mixed(sum(hashes[i : i + n] * FACTORS[VALUES + i] for i in range(size)) + np.uint64(size)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of ``VALUES`` hash functions."""
    parts = [shingles[i : i + 4096] for i in range(0, len(shingles), 4096)]
    return reduce(np.minimum, ((part * FACTORS[:VALUES, None]).min(axis=1) for part in parts))


def add_signature(docs: DataFrame, shingle: int) -> DataFrame:
    """Add ``n_shingles`` and, unless there are none, ``same`` (equal for equal sets), ``begins`` and ``tails`` (a key per order and a byte of each value after it) and ``sketch`` (a byte of every value)."""

    @F.arrow_udf("n_shingles long, same binary, begins array<long>, tails array<int>, sketch array<long>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first = np.arange(ORDERS) * (VALUES // ORDERS)
        after = first[:, None] + np.arange(1, 5)
        for batch in batches:
            rows: list[tuple] = []
            for text in batch.cast(pa.binary()):
                shingles = shingle_set(text.as_py() or b"", shingle)
                if not len(shingles):
                    rows.append((0, None, None, None, None))
                    continue
                values = mixed(signature(shingles))
                begins = mixed(values[first] + np.arange(ORDERS, dtype=np.uint64)).view(np.int64)
                sketch = (values >> np.uint64(56)).astype(np.uint8)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), begins, sketch[after].view(np.int32).ravel(), sketch.view(np.int64)))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(columns, ["n_shingles", "same", "begins", "tails", "sketch"])

    return docs.withColumn("signed", signed("text")).select("*", "signed.*").drop("signed")


def in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Deal each key's rows out to ``blocks`` blocks, and every two blocks to a key of their own."""
    own = F.pmod(F.xxhash64("node"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
    return rows.withColumn(key, F.explode(F.when(blocks > 1, cells).otherwise(F.array(key))))


def alike(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.count_nonzero(sketches == other, axis=-1) >= LIKELY


def candidate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows (``key``, ``node``, sketch) sorted by key; returns links that connect nodes of a key as all likely pairs would."""
    for keys, nodes, *parts in whole_groups(batches, 1):
        sketches = np.column_stack(parts).view(np.uint8)
        starts = group_starts([keys])
        sizes = np.diff(np.append(starts, len(keys)))
        group, small = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes <= 16, sizes)
        links = [np.empty((0, 2), np.int64)]
        for apart in range(1, 16):
            i = np.flatnonzero((group[apart:] == group[:-apart]) & small[apart:])
            i = i[alike(sketches[i], sketches[i + apart])]
            links.append(np.column_stack([nodes[i], nodes[i + apart]]))
        for g in np.flatnonzero(sizes > 16):
            here, waiting = slice(starts[g], starts[g] + sizes[g]), []
            left, own = nodes[here], sketches[here]
            while len(left):
                if not waiting:
                    waiting, left, own = [(left[0], own[0])], left[1:], own[1:]
                    continue
                centre, sketch = waiting.pop()
                near = alike(own, sketch)
                if near.any():
                    links.append(np.column_stack([np.full(near.sum(), centre), left[near]]))
                    waiting += zip(left[near], own[near])
                    left, own = left[~near], own[~near]
        ends = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])


def likely_groups(classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all nodes that candidate links connect with a smaller one."""
    sketch = [F.col("sketch")[i].alias(f"s{i}") for i in range(VALUES // 8)]
    rows = classes.select("node", *sketch, F.explode(F.arrays_zip("begins", "tails")).alias("start"))
    rows = rows.select("node", F.col("start.begins").alias("key"), F.col("start.tails").alias("tail"), *(f"s{i}" for i in range(VALUES // 8)))
    parts = []
    for depth in range(1, DEEPEST + 1):
        crowds = stored(rows.groupBy("key").count().where(F.col("count") > CROWDED), "crowds")
        if crowds.isEmpty():
            break
        parts.append(rows.join(crowds, "key", "left_anti"))
        rows = rows.join(crowds, "key")
        if depth == DEEPEST:
            rows = in_blocks(rows, "key", (F.col("count") / (CROWDED // 2) + 1).cast("long")).drop("count")
            break
        further = F.shiftright("tail", 8 * (depth - 1)).bitwiseAND(F.lit(255))
        rows = rows.withColumn("key", F.xxhash64("key", further)).drop("count")
    rows = reduce(DataFrame.union, [*parts, rows]).select("key", "node", *(f"s{i}" for i in range(VALUES // 8)))
    links = rows.repartition("key").sortWithinPartitions("key").mapInArrow(candidate_links, "a long, b long")
    return smallest_reachable(links)


def linked_sets(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of similar sets that connect them as all such links would.

    Each set reached is compared with those not yet reached only. Two sets are
    linked if their common part is at least ``percent`` of their union.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, bool)
    links, waiting, rest = [], [0], np.arange(1, len(sets))
    codes = codes[sizes[0] :]
    while len(rest):
        if not waiting:
            waiting, codes, rest = [rest[0]], codes[sizes[rest[0]] :], rest[1:]
            continue
        centre = waiting.pop()
        marked[own[centre]] = True
        common = np.add.reduceat(marked[codes], np.cumsum(sizes[rest]) - sizes[rest], dtype=np.int64)
        marked[own[centre]] = False
        near = 100 * common >= percent * (sizes[centre] + sizes[rest] - common)
        if near.any():
            links += [(nodes[centre], nodes[i]) for i in rest[near]]
            waiting += rest[near].tolist()
            codes = codes[np.repeat(~near, sizes[rest])]
            rest = rest[~near]
    return links


def confirmed_links(candidates: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes of one ``component`` whose shingle sets are similar enough."""

    @F.arrow_udf("binary")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([shingle_set(text.as_py() or b"", shingle).tobytes() for text in batch.cast(pa.binary())], pa.binary())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2]))
        for _, group in groupby(rows, key=lambda row: row[0]):
            members = {node: np.frombuffer(packed.as_py(), np.uint64) for _, node, packed in group}
            links = linked_sets(list(members), list(members.values()), percent) if len(members) > 1 else []
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    rows = candidates.select("component", "node", "blocks", shingles("text").alias("set"))
    rows = in_blocks(rows, "component", F.col("blocks")).select("component", "node", "set")
    return rows.repartition("component").sortWithinPartitions("component").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Two documents are linked if at least ``percent`` percent of the distinct word
    shingles of both are common to them. Words lie between ASCII white space,
    with A-Z lower-cased; fewer words than a shingle are one shingle. A null
    text or one without words has none and is linked with nothing. Repeated
    rows and ids are returned as often as they occur; a null id has a component
    like any other but names none, unless it has only such members. An empty
    table gives no rows.
    """
    docs = docs.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text"))
    marked = stored(add_signature(docs.withColumn("hash", F.xxhash64("text")), shingle).drop("text"), "signatures")
    # Documents with equal sets are one node, with the text of one of them.
    example = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "hash")).alias("example")
    classes = marked.where("same IS NOT NULL").groupBy("same").agg(example, F.first("n_shingles").alias("n"), F.first("begins").alias("begins"), F.first("tails").alias("tails"), F.first("sketch").alias("sketch"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    groups = stored(likely_groups(classes), "groups")
    members = groups.union(groups.select("component", "component").distinct())
    members = stored(classes.join(members, "node").select("node", "component", "example", "n"), "members")
    blocks = members.groupBy("component").agg((F.sum("n") / SHINGLES + 1).cast("long").alias("blocks"))
    wanted = members.join(blocks, "component").select("node", "component", "blocks", "example.doc_id", "example.hash")
    # Candidates grow with the documents, so that sending them to every task would not last.
    texts = docs.withColumn("hash", F.xxhash64("text")).alias("d").join(wanted.hint("merge").alias("w"), F.expr("d.hash = w.hash AND d.doc_id <=> w.doc_id"))
    found = smallest_reachable(confirmed_links(texts.select("component", "node", "blocks", "text"), shingle, percent))

    named = classes.select("same", "node", F.col("example.doc_id").alias("smallest")).join(found, "node", "left")
    named = stored(named.select("same", "smallest", F.coalesce("component", "node").alias("component")), "components")
    first = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = marked.join(named.join(first, "component").select("same", "component_id"), "same", "left")
    own = F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select(F.col("doc_id").alias(doc_id), "n_shingles", own.alias("component_id"))
