"""SimHash near-duplicates through deletion-variant signatures.

A fingerprint of 64 bits is cut into so few segments that two fingerprints
within the allowed distance have a segment in which they differ by at most one
bit. Each segment is indexed once per bit with that bit wiped out, so such a
pair shares at least one index key. Fingerprints that share a key are verified
by counting differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, group_starts, quoted, stored, unused_name, whole_groups
from courtside.llm.components import smallest_reachable

SEED = 42
#: Fingerprints with one index key that a task compares at a time.
BLOCK = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority vote, bit by bit, of the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, shingle: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the 64-bit SimHash of each text as a signed integer.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; a null text or one without words has
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t or b"", shingle) for t in batch.cast(pa.binary()).to_pylist()], pa.int64())

    return add_fields(docs, F.struct(prints(F.col(text)).alias(into)), [into])


def segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, bits) of the fewest segments of which one differs by at most one bit, two at least."""
    count = max(2, distance // 2 + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def segment(first: int, width: int) -> Column:
    return F.shiftrightunsigned("fingerprint", first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def wildcard_keys(part: Column, first: int, width: int) -> Column:
    """One key per bit of a segment: the segment without that bit, below the bit's place in the fingerprint."""
    keys = [part.bitwiseAND(F.lit(~(1 << bit)).cast("long")).bitwiseOR(F.lit((first + bit) << width).cast("long")) for bit in range(width)]
    return F.array(*keys)


def spanning_links(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links within the distance that hold together all that such links connect, at most one per member.

    Each member reached is compared with the members not yet reached only, so
    a dense group takes about as many comparisons as it has members.
    """
    links, rest = [], members
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            centre = waiting.pop()
            near = np.bitwise_count(rest ^ centre) <= distance
            if near.any():
                links += [(centre, other) for other in rest[near]]
                waiting += list(rest[near])
                rest = rest[~near]
    return links


def linked_in_groups(distance: int):
    """Reads rows (``key``, ``fingerprint``) sorted by key; returns links that connect each key's fingerprints."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, signed in whole_groups(batches, 1):
            prints, starts = signed.view(np.uint64), group_starts([keys])
            sizes = np.diff(np.append(starts, len(keys)))
            group = np.repeat(np.arange(len(starts)), sizes)
            linked = sizes > 64
            for apart in range(1, min(64, sizes.max())):
                i = np.flatnonzero(group[apart:] == group[:-apart])
                linked[group[i[np.bitwise_count(prints[i] ^ prints[i + apart]) <= distance]]] = True
            links = [pair for g in np.flatnonzero(linked) for pair in spanning_links(prints[starts[g] : starts[g] + sizes[g]], distance)]
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    return link


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints as all links within the distance would.

    The fingerprints of one key meet in one task. Keys of more than ``BLOCK``
    fingerprints are dealt out in blocks, every two blocks to a task of their
    own, so that no task holds more than two blocks of a key.
    """
    parts = [(segment(*place), *place) for place in segments(distance)]
    keys = F.concat(*(wildcard_keys(*part) for part in parts))
    # A key joins the fingerprints of two segment values, so that a busy key has a busy value.
    busy = [
        prints.groupBy(part.alias("part")).count().where(F.col("count") > BLOCK // 2)
        .select(F.explode(wildcard_keys(F.col("part"), first, width)).alias("key"), "count")
        for part, first, width in parts
    ]
    blocks = reduce(DataFrame.union, busy).groupBy("key").agg((F.sum("count") / (BLOCK // 2) + 1).cast("long").alias("blocks"))
    rows = prints.select(F.explode(keys).alias("key"), "fingerprint").join(stored(blocks, "busy-keys"), "key", "left")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    rows = rows.select(F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(cells)).alias("key"), "fingerprint")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(linked_in_groups(distance), "a long, b long")


def with_components(marked: DataFrame, distance: int) -> DataFrame:
    """Add ``component`` and ``component_id`` to rows with ``doc_id`` and ``fingerprint``.

    The first is some fingerprint of the component, the second its smallest id.
    """
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    found = smallest_reachable(near_links(classes.select("fingerprint"), distance))
    members = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return marked.join(members.select("fingerprint", "component").join(smallest, "component"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Fingerprints that differ in at most ``distance`` bits are linked, equal
    ones included. Repeated rows and ids are returned as often as they occur; a
    null id has a component like any other but names none, unless it has only
    such members, when ``component_id`` is null. An empty table gives no rows.
    """
    marked = add_fingerprint(docs.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text")), shingle)
    marked = stored(marked.select("doc_id", "fingerprint"), "fingerprints")
    return with_components(marked, distance).select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component, the one with the smallest id.

    Rows with one id and different texts are different documents: each counts
    in its own component, and of those in one component a single one stays, as
    does one of exactly repeated rows. A null id comes after all others.
    """
    hashed = F.xxhash64(quoted(text))
    marked = add_fingerprint(docs.select(quoted(doc_id).alias("doc_id"), quoted(text).alias("text"), hashed.alias("print")), shingle)
    marked = stored(marked.select("doc_id", "print", "fingerprint"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "print")
    first = with_components(marked, distance).groupBy("component").agg(F.min(order).alias("first"))
    key = unused_name(docs, "kept")
    keyed = docs.withColumn(key, F.struct(quoted(doc_id).isNull().alias("unnamed"), quoted(doc_id).alias("doc_id"), hashed.alias("print")))
    return keyed.join(first.select(F.col("first").alias(key)), key, "left_semi").dropDuplicates([key]).drop(key)
