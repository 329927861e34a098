"""Removal of long repeated strings by refining buckets of positions.

Two positions of the corpus belong together if the next ``length`` bytes are
equal. Each position's first bucket is the smallest hash among the q-grams of
its string, which equal strings share; neighbouring positions mostly have the
same bucket and are handled as one run. Within a bucket, runs are sorted by the
content that follows: equal runs are repeated as a whole, and a bucket of one
run is settled, too. Only buckets with different runs are refined further, with
the same steps over their single positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, group_starts, quoted, stored, unused_name, whole_groups

RANDOM = np.random.default_rng(200)
LETTERS = RANDOM.integers(0, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(RANDOM.integers(0, 2**62)) * 4 + 5
RUNS = "bucket long, content long, print long, size int, place long"


#: Lowest bits of a run's place: it may repeat itself; it is known to be repeated.
AGAIN, KNOWN = 1, 2


def packed(start: np.ndarray, positions: np.ndarray, again: np.ndarray | int = 0) -> np.ndarray:
    """A run's place in one number: start, positions and two marks."""
    return start.astype(np.int64) << 32 | positions.astype(np.int64) << 2 | again * AGAIN


def unpacked(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and positions."""
    return place >> 32, (place & 0xFFFFFFFF) >> 2


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class Hashes:
    """Hashes of a text's substrings in constant time each, from sums over its prefixes."""

    def __init__(self, text: bytes):
        count = len(text)
        letters = LETTERS[np.frombuffer(text, np.uint8)]
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(letters * powers(BASE, count), out=self.sums[1:])
        self.shifts = powers(pow(BASE, -1, 2**64), count)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shifts[start])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(text: bytes, length: int) -> list[np.ndarray]:
    """Bucket, content hash and place of each run of a text of at least ``length`` bytes."""
    gram = length // 2
    hashes = Hashes(text)
    width = length - gram + 1
    starts = np.arange(len(text) - gram + 1)
    grams = hashes.of(starts, starts + gram)
    buckets = window_minimum(grams, width)
    first = group_starts([buckets])
    positions = np.diff(np.append(first, len(buckets)))
    # Q-grams that are the smallest of some string. Only where two in a row are equal can a run repeat itself.
    largest = ~window_minimum(~np.pad(buckets, width - 1), width)
    smallest = grams[grams == largest]
    again = np.isin(buckets[first], smallest[1:][smallest[1:] == smallest[:-1]])
    content = mixed(hashes.of(first, first + positions - 1 + length) ^ positions.astype(np.uint64))
    return [buckets[first], content, packed(first, positions, again)]


def longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def ints(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int32))


def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads runs sorted by bucket and content; returns repeated runs, and those to refine.

    A run is repeated if another of its bucket has the same content. In a
    bucket with different runs, one of each kind is to be refined, and so is a
    run that may repeat itself.
    """
    for bucket, content, key, size, place in whole_groups(batches, 1):
        kinds, groups = group_starts([bucket, content]), group_starts([bucket])
        members = np.diff(np.append(kinds, len(bucket)))
        group_of_kind = np.searchsorted(groups, kinds, side="right") - 1
        different = np.bincount(group_of_kind, minlength=len(groups))[group_of_kind] > 1
        repeated = np.flatnonzero(np.repeat(members > 1, members) | (place & KNOWN > 0))
        refine = kinds[(different | (place[kinds] & AGAIN > 0)) & (place[kinds] & KNOWN == 0)]
        for rows, repeats in ((repeated, True), (refine, False)):
            columns = [longs(key[rows]), ints(size[rows]), longs(place[rows]), pa.array(np.full(len(rows), repeats))]
            yield pa.RecordBatch.from_arrays(columns, ["print", "size", "place", "repeated"])


def settle(runs: DataFrame) -> DataFrame:
    rows = runs.repartition("bucket").sortWithinPartitions("bucket", "content")
    return rows.mapInArrow(settled, "print long, size int, place long, repeated boolean")


def by_text(runs: DataFrame) -> DataFrame:
    """The places of each text's runs."""
    return runs.groupBy("print", "size").agg(F.collect_set("place").alias("places"))


def run_rows(texts: list[tuple[int, int, list[np.ndarray]]]) -> pa.RecordBatch:
    """The runs of several texts, each given with its hash and size.

    Of equal runs two are enough to find others. The rest are known to be
    repeated and go to buckets of their own, so that a very common string
    doesn't fill one task.
    """
    counts = [len(runs[0]) for _, _, runs in texts]
    bucket, content, place = (np.concatenate(parts) for parts in zip(*(runs for _, _, runs in texts)))
    order = np.lexsort((content, bucket))
    first = group_starts([bucket[order], content[order]])
    rank = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    spare = order[rank > 1]
    place[spare] |= KNOWN
    bucket[spare] = mixed(content[spare] + spare.astype(np.uint64))
    key, size = (np.repeat(np.array(values, np.int64), counts) for values in zip(*((k, n) for k, n, _ in texts)))
    return pa.RecordBatch.from_arrays([longs(bucket), longs(content), longs(key), ints(size), longs(place)], ["bucket", "content", "print", "size", "place"])


def first_runs(length: int):
    """Reads texts (``text``, ``print``, ``size``); returns their runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield run_rows([(key, size, runs_of(text, length)) for text, key, size in zip(*(c.to_pylist() for c in batch.columns))])

    return cut


def single_positions(length: int, text: str, key: str, size: str, places: str):
    """Reads texts with the runs to refine in them; returns a run for every position of these.

    Copies of a text come one after the other. One of them is enough, as all
    that is in a copied text has been found repeated before.
    """

    def positions_of(text: bytes, places: list[int]) -> list[np.ndarray]:
        start = np.concatenate([np.arange(first, first + count) for first, count in zip(*unpacked(np.array(places, np.int64)))])
        content = Hashes(text).of(start, start + length)
        return [content, content, packed(start, np.ones(len(start)))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            found = []
            for row in zip(batch.column(text).cast(pa.binary()), *(batch.column(c).to_pylist() for c in (key, size, places))):
                if row[3] and row[1:3] != last:
                    found.append((row[1], row[2], positions_of(row[0].as_py(), row[3])))
                    last = row[1:3]
            if found:
                yield run_rows(found)

    return cut


def without_runs(length: int):
    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), places.to_pylist()):
            text = text or b""
            edges = np.zeros(len(text) + 2, np.int32)
            start, positions = unpacked(np.array(found or [], np.int64))
            np.add.at(edges, start + 1, 1)
            np.add.at(edges, start + positions + length, -1)
            gone = np.cumsum(edges)[:-1] > 0  # starts one byte early, so that the first span has an edge
            kept = np.frombuffer(text, np.uint8)[~gone[1:]].tobytes()
            rows.append((len(text), len(text) - len(kept), int((gone[1:] & ~gone[:-1]).sum()), kept))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated(docs: DataFrame, length: int, text: str = "text") -> DataFrame:
    """Add what is left of each text without any ``length``-byte string that also starts anywhere else.

    ``kept`` has the remaining UTF-8 bytes, ``n_bytes``, ``n_removed`` and
    ``n_spans`` the text's size, the bytes removed and the stretches they form.
    Strings may overlap and are judged on the input; repeated rows are copies of
    each other. Null counts as empty, and texts under ``length`` bytes stay
    whole. Columns named like the new ones give way.

    Texts are told apart by a 64-bit hash and their size.
    """
    key, size = unused_name(docs, "print"), unused_name(docs, "size")
    keyed = docs.withColumns({key: F.xxhash64(quoted(text)), size: F.octet_length(quoted(text))})
    texts = keyed.where(F.col(size) >= length).select(quoted(text).cast("binary").alias("text"), F.col(key).alias("print"), F.col(size).alias("size"))
    runs = stored(settle(texts.mapInArrow(first_runs(length), RUNS)), "runs")

    def with_places(places: DataFrame, name: str) -> DataFrame:
        # Both joins read the same columns of all texts, so that Spark moves the texts only once.
        return keyed.join(places.select(F.col("print").alias(key), F.col("size").alias(size), F.col("places").alias(name)), [key, size], "left")

    held = unused_name(keyed, "places")
    refine = with_places(by_text(runs.where("not repeated")), held)
    single = settle(refine.mapInArrow(single_positions(length, text, key, size, held), RUNS))
    found = with_places(by_text(runs.where("repeated").union(single.where("repeated"))), held)
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    return add_fields(found, without_runs(length)(quoted(text), F.col(held)), names).drop(key, size, held)
