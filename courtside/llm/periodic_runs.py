"""Periodic runs of words, such as text that a broken crawl or a looping writer repeats.

A run is a stretch of words that repeats itself every so many words and can't be
extended. Each has a Lyndon root: a block that is least among its rotations,
under the order of the words or the reverse of it, and is the longest such
block at its place. The first phase of Baier's suffix sorter groups all places
by just these blocks. It runs once for each order, and blocks that follow each
other are then extended to both sides as far as words stay equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted

FIELDS = ["runs", "collapsed"]
WEIGHTS = np.random.default_rng(11).integers(0, 2**63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def lyndon_lengths(codes: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    The codes are 0 at both ends, and wherever words must not be looked at
    together. Places start in one group per code. From the greatest group down,
    the nearest place to the left in a lower group takes the finished group's
    word onto its own, once for each place of the group that points to it, and
    moves to the group of that longer word, just above its old one.
    """
    count = max(codes) + 1
    members: list[list[int]] = [[] for _ in range(count)]
    for place, code in enumerate(codes):
        members[code].append(place)
    group, size = list(codes), [1] * count
    lower, higher = list(range(-1, count - 1)), list(range(1, count + 1))
    before, after = list(range(-1, len(codes) - 1)), list(range(1, len(codes) + 1))
    lengths = [0] * len(codes)
    current = count - 1
    while current > 0:
        here = [place for place in members[current] if group[place] == current]
        if here:
            length = size[current]
            pointing: dict[int, int] = {}
            for place in here:
                lengths[place] = length
                left, right = before[place], after[place]
                after[left], before[right] = right, left
                pointing[left] = pointing.get(left, 0) + 1
            longer: dict[tuple[int, int], list[int]] = {}
            for place, times in pointing.items():
                if group[place]:
                    longer.setdefault((times, group[place]), []).append(place)
            for times, old in sorted(longer, reverse=True):
                new, above = len(members), higher[old]
                places = longer[times, old]
                members.append(places)
                size.append(size[old] + times * length)
                lower.append(old)
                higher.append(above)
                higher[old] = new
                lower[above] = new
                for place in places:
                    group[place] = new
        current = lower[current]
    return np.array(lengths, np.int64)


def repeated_stretches(words: list[bytes], window: int) -> np.ndarray:
    """Where windows of so many words that occur twice or more in the text cover a word."""
    covered, n = np.zeros(len(words) + 1, np.int64), len(words) - window + 1
    if n < 2:
        return covered[:-1] > 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(hashes[i : i + n] * WEIGHTS[i] for i in range(window))
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    repeated = np.zeros(n, np.int64)
    repeated[order[same]] = repeated[order[same + 1]] = 1
    covered[:n] += repeated
    covered[window : window + n] -= repeated
    return np.cumsum(covered)[:-1] > 0


def periodic_runs(words: list[bytes], least_words: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least_words`` words and ``exponent`` periods, by start.

    The exponent is 3 or more. Any window of such a run that is short enough
    comes twice in it, so that only words inside repeated windows are sorted.
    """
    window = min(max(least_words, exponent * q) - 2 * q + 1 for q in range(1, least_words + 1))
    places = np.flatnonzero(repeated_stretches(words, min(window, len(WEIGHTS))))
    if not len(places):
        return []
    # Each stretch is set apart by a code 0, and its words by codes in the order of their first places.
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(words[i], len(known) + 1) for i in places.tolist()], np.int64)
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    codes = np.concatenate([[0], np.insert(codes, breaks, 0), [0]])
    origin = np.concatenate([[-1], np.insert(places, breaks, -1), [-1]])
    found = set()
    for order in (codes, np.where(codes > 0, len(known) + 1 - codes, 0)):
        lengths = lyndon_lengths(order.tolist())
        roots = np.flatnonzero(lengths)
        for step in range(1, exponent - 1):  # the leftmost root of a run is followed by so many more
            follower = roots + step * lengths[roots]
            roots = roots[lengths[np.minimum(follower, len(codes) - 1)] == lengths[roots]]
        for period in np.unique(lengths[roots]).tolist():
            differ = (codes[period:] != codes[:-period]) | (codes[period:] == 0) | (codes[:-period] == 0)
            ends = np.flatnonzero(differ)
            after = np.searchsorted(ends, roots[lengths[roots] == period])
            for start, end in {(int(ends[i - 1]) + 1, int(ends[i]) + period) for i in after.tolist()}:
                if end - start >= max(least_words, exponent * period):
                    found.add((int(origin[start]), end - start, period))
    return sorted(found)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run has after its first period."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist())


def add_runs(docs: DataFrame, least_words: int, exponent: int, text: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to each row.

    ``runs`` lists start, length and period in words of every run with at least
    ``least_words`` words and ``exponent`` (3 or more) periods. ``collapsed``
    holds the text's words without the repetitions. Words lie between ASCII
    white space. A null, empty or blank text has no runs and collapses to an
    empty one. Repeated rows are treated alike, columns named like the new ones
    give way, and an empty table gives no rows.
    """
    if exponent < 3:
        raise ValueError("runs of fewer than three periods are not looked for")

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, texts = [], []
            for one in batch.cast(pa.binary()):
                words = (one.as_py() or b"").split()
                own = periodic_runs(words, least_words, exponent)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                texts.append(collapsed(words, own))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], FIELDS)

    return add_fields(docs, searched(quoted(text)), FIELDS)
