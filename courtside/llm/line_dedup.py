"""Removal of line blocks that an earlier document has too.

From each line, the shortest runs of lines that are long enough to count are
taken forwards and backwards. Together they cover every block that counts. Every
run that several documents share points from each of them to the first one that
has it, so no block is missed, with no more pairs than there are shared runs,
however common a run is. Each pair is aligned like a patience diff, on lines that
occur once, and the common blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted, stored, unused_name


def longest_rising(places: list[int]) -> list[int]:
    """Indexes of a longest strictly rising subsequence."""
    tops: list[int] = []  # smallest last value of a rising run, by its length
    ends: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        k = bisect_left(tops, place)
        before[i] = ends[k - 1] if k else -1
        tops[k : k + 1], ends[k : k + 1] = [place], [i]
    rising = []
    i = ends[-1] if ends else -1
    while i >= 0:
        rising.append(i)
        i = before[i]
    return rising[::-1]


def shortest_runs(words: list[int], least_words: int) -> set[tuple[int, int]]:
    """Start and end of the shortest runs of lines, from each line forwards and backwards, with at least so many words."""
    before = [0, *accumulate(words)]
    forwards = ((i, bisect_left(before, before[i] + least_words, i + 1)) for i in range(len(words)))
    backwards = ((bisect_right(before, before[i] - least_words, 0, i) - 1, i) for i in range(1, len(before)))
    return {(start, end) for start, end in chain(forwards, backwards) if start >= 0 and end < len(before)}


def common_places(earlier: list[int], earlier_words: list[int], later: list[int], words: list[int], least_words: int) -> list[int]:
    """Places of the later document's lines in common blocks of at least so many words.

    Lines that occur once in both anchor the alignment, which grows from them
    over equal neighbours. Lines not aligned then, because they were moved or
    repeated, are aligned again among themselves until no common line is left.
    Where repeated lines were aligned apart from their block, its runs are looked
    up in the earlier document.
    """
    first = {line: i for i, line in reversed(list(enumerate(earlier)))}
    once = {line for line, n in Counter(earlier).items() if n == 1}
    rest = [j for j, line in enumerate(later) if line in first]
    matched: dict[int, int] = {}
    while rest:
        counts = Counter(later[j] for j in rest)
        anchors = [j for j in rest if counts[later[j]] == 1 and later[j] in once]
        if not anchors:
            anchors = list({later[j]: j for j in reversed(rest)}.values())[::-1]
        for k in longest_rising([first[later[j]] for j in anchors]):
            for step in (1, -1):
                j, i = anchors[k], first[later[anchors[k]]]
                while 0 <= j < len(later) and 0 <= i < len(earlier) and later[j] == earlier[i] and (j not in matched or j == anchors[k]):
                    matched[j] = i
                    j, i = j + step, i + step
        rest = [j for j in rest if j not in matched]
    found: set[int] = set()
    block: list[int] = []
    for j in [*sorted(matched), None]:
        if block and (j is None or j != block[-1] + 1 or matched[j] != matched[block[-1]] + 1):
            found.update(block if sum(words[b] for b in block) >= least_words else [])
            block = []
        block.append(j)
    torn = [run for run in shortest_runs(words, least_words) if all(j in matched for j in range(*run)) and not found.issuperset(range(*run))]
    if torn:
        there = {tuple(earlier[slice(*run)]) for run in shortest_runs(earlier_words, least_words)}
        found.update(j for run in torn if tuple(later[slice(*run)]) in there for j in range(*run))
    return sorted(found)


def alignment(least_words: int):
    """The function that aligns the line hashes of an earlier and a later document."""

    @F.arrow_udf("array<int>")
    def aligned(earlier: pa.Array, earlier_words: pa.Array, later: pa.Array, words: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (earlier, earlier_words, later, words)))
        return pa.array([common_places(*row, least_words) for row in rows], pa.list_(pa.int32()))

    return aligned


def run_hashes(least_words: int):
    """The function that hashes the shortest runs of a document's lines."""

    @F.arrow_udf("array<long>")
    def hashed(lines: pa.Array, words: pa.Array) -> pa.Array:
        found = []
        for hashes, counts in zip(lines.to_pylist(), words.to_pylist()):
            data = np.array(hashes, np.int64).tobytes()
            found.append(list({xxhash.xxh64_intdigest(data[8 * start : 8 * end]) - 2**63 for start, end in shortest_runs(counts, least_words)}))
        return pa.array(found, pa.list_(pa.int64()))

    return hashed


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at these places among its lines with words.

    Blank lines go only where they lie between two deleted lines that follow each other.
    """
    lines = F.split(text, "\n")
    worded = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(r"[^ \t-\r]"), i)), lambda i: i.isNotNull())

    def left(held: Column) -> Column:
        def span(place: Column, i: Column) -> Column:
            start = held["worded"][place]
            return F.sequence(start, F.when(F.get(held["places"], i + 1) == place + 1, held["worded"][place + 1] - 1).otherwise(start))

        kept = F.array_except(F.sequence(F.lit(0), F.size(held["lines"]) - 1), F.flatten(F.transform(held["places"], span)))
        return F.array_join(F.transform(kept, lambda i: held["lines"][i]), "\n")

    # In an array of one, so that the text is split only once.
    return F.transform(F.array(F.struct(lines.alias("lines"), worded.alias("worded"), F.sort_array(places).alias("places"))), left)[0]


def repeated_places(docs: DataFrame, least_words: int) -> DataFrame:
    """Places of repeated lines among the lines with words, for each ``key`` of ``docs`` (``key``, ``text``)."""
    line = F.transform(lines_with_words(F.col("text")), lambda x: F.struct(F.xxhash64(x).alias("hash"), F.size(F.split(F.trim(x), r"[ \t-\r]+")).alias("words")))
    whole = docs.where(F.col("text").isNotNull()).distinct().select("key", line.alias("line")).select("key", "line.hash", "line.words")
    whole = stored(whole.withColumn("runs", run_hashes(least_words)("hash", "words")), "document-lines")
    runs = whole.select("key", F.explode("runs").alias("run"))
    holders = runs.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last")
    holders = stored(holders, "shared-runs")  # so that the join can split a very common run over tasks
    pairs = runs.join(holders, "run").where("first < key").select("key", "first").distinct()
    earlier = whole.select(F.col("key").alias("first"), F.col("hash").alias("earlier"), F.col("words").alias("earlier_words"))
    both = pairs.join(earlier, "first").join(whole.drop("runs"), "key")
    found = both.select("key", F.explode(alignment(least_words)("earlier", "earlier_words", "hash", "words")).alias("place"))
    return found.groupBy("key").agg(F.collect_set("place").alias("places"))


def remove_repeated_blocks(docs: DataFrame, least_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the blocks of lines that a document of smaller id has too; adds ``n_removed``, the lines deleted.

    Only blocks of at least ``least_words`` words count. The first document with
    a line keeps it. Rows that repeat id and text are one document and lose the
    same lines; blank lines outside the deleted blocks stay. Of equal ids with different texts either may count as the first,
    always the same. Null ids come before all others. Null texts stay null, and
    documents of which every line goes keep an empty text.
    """
    key = unused_name(docs, "key")
    keyed = docs.withColumn(key, F.struct(quoted(doc_id).alias("id"), F.xxhash64(quoted(text)).alias("print")))
    places = repeated_places(keyed.select(F.col(key).alias("key"), quoted(text).alias("text")), least_words)
    held = unused_name(keyed, "places")
    found = keyed.join(places.select(F.col("key").alias(key), F.col("places").alias(held)), key, "left")
    kept = without_lines(quoted(text), F.col(held))
    result = F.struct(F.when(F.col(held).isNull(), quoted(text)).otherwise(kept).alias(text), F.coalesce(F.size(held), F.lit(0)).cast("long").alias("n_removed"))
    return add_fields(found, result, [text, "n_removed"]).drop(key, held)
