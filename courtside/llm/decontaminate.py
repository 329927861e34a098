"""Benchmark decontamination with a suffix automaton of the test items.

All items go into one generalised suffix automaton over words. Every document
runs through it word by word; the automaton keeps the longest stretch that ends
at the current word and occurs in some item. Where that stretch reaches the
length limit, or covers the whole of an item shorter than the limit, its last
words are marked as leaked, together with the items they come from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted, stored, unused_name

# Words are runs of digits, letters and anything beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
#: Words of test items in one automaton; more items take several passes over the documents.
ITEM_WORDS = 300_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


class ItemAutomaton:
    """Suffix automaton of many word sequences that knows which items hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The state that holds a long match's last ``window`` words, and whole short items by state.
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.items.setdefault(self.holding(state, window), set()).add(name)
            if 0 < len(words) < window:
                self.short.setdefault(self.holding(state, len(words)), (len(words), set()))[1].add(name)
        # The nearest state with a short item on the way to ever shorter suffixes.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]
        self.window_state = [self.holding(s, window) if self.length[s] >= window else 0 for s in range(len(self.next))]

    def _state(self, length: int, after: dict[bytes, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, reached: int, word: bytes) -> int:
        """The state for exactly the strings that end ``reached`` plus one word."""
        if self.length[reached] == self.length[state] - 1:
            return state
        copy = self._state(self.length[reached] + 1, dict(self.next[state]), self.link[state])
        self.link[state] = copy
        while reached >= 0 and self.next[reached].get(word) == state:
            self.next[reached][word] = copy
            reached = self.link[reached]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(self.next[last][word], last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(self.next[last][word], last, word)
        return new

    def holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a state's strings."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def leaks(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Places of the leaked words, and the items that they come from."""
        after, link, lengths, window = self.next, self.link, self.length, self.window
        nearest, short, window_state = self.nearest, self.short, self.window_state
        hit: set[int] = set()
        found: set[str] = set()
        state = length = 0
        for i, word in enumerate(words):
            step = after[state].get(word)
            while step is None and state:
                state = link[state]
                length = lengths[state]
                step = after[state].get(word)
            if step is None:
                continue
            state = step
            length += 1
            if length >= window:
                hit.update(range(i + 1 - window, i + 1))
                found |= self.items[window_state[state]]
            ending = nearest[state]
            while ending > 0:
                size, names = short[ending]
                if size <= length:
                    hit.update(range(i + 1 - size, i + 1))
                    found |= names
                ending = nearest[link[ending]]
        return sorted(hit), found


def leak_scan(automaton: Broadcast, rest: bool):
    """The function that runs texts through an automaton; ``rest`` is the text without these leaks and those known before."""

    @F.arrow_udf("n_words long, leaked array<int>, leaked_items array<string>" + ", rest string" * rest)
    def scanned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        leaks = automaton.value.leaks
        for texts, known in batches:
            words = [words_of(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
            found = [leaks(w) for w in words]
            columns = {
                "n_words": pa.array([len(w) for w in words], pa.int64()), "leaked": pa.array([h for h, _ in found], pa.list_(pa.int32())),
                "leaked_items": pa.array([sorted(n) for _, n in found], pa.list_(pa.string())),
            }
            if rest:
                places = [{*h, *before} for (h, _), before in zip(found, known.to_pylist())]
                columns["rest"] = pa.array([without(t, p) if p else t for t, p in zip(texts.to_pylist(), places)], pa.string())
            yield pa.StructArray.from_arrays([*columns.values()], [*columns])

    # Otherwise a filter on the leaks would have every text scanned a second time.
    return scanned.asNondeterministic()


def add_leaks(docs: DataFrame, items: DataFrame, window: int, text: str = "text", item_id: str = "item_id", item_text: str = "text", rest: bool = False) -> DataFrame:
    """Add ``n_words``, ``leaked`` (places of leaked words) and ``leaked_items`` (ids as text) to each document.

    A word is leaked inside any ``window`` consecutive words of an item, or
    inside a whole item of fewer words. Null texts have no words; items without
    words, and an empty item table, leak nothing; a null item id is the empty
    text. Repeated items count once. With ``rest``, a column of this name holds the
    text without its leaks. Columns named like the new ones give way.

    The items are read to the driver in parts of about ``ITEM_WORDS`` words,
    one part and one pass over the documents at a time.
    """
    items = items.select(F.coalesce(quoted(item_id).cast("string"), F.lit("")).alias("name"), quoted(item_text).alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = int(total) // ITEM_WORDS + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        automaton = ItemAutomaton([(r.name, words_of(r.text.encode())) for r in rows], window)
        scanned = leak_scan(docs.sparkSession.sparkContext.broadcast(automaton), rest)
        if part == 0:
            docs = add_fields(docs, scanned(quoted(text), F.array().cast("array<int>")), ["n_words", "leaked", "leaked_items"] + ["rest"] * rest)
        else:
            more = unused_name(docs, "more")
            docs = docs.withColumn(more, scanned(quoted(text), "leaked"))
            for name in ("leaked", "leaked_items"):
                docs = docs.withColumn(name, F.array_sort(F.array_union(name, f"{more}.{name}")))
            docs = (docs.withColumn("rest", F.col(more)["rest"]) if rest else docs).drop(more)
        if parts > 1:
            docs = stored(docs, "leaks")
    return docs


def remove_leaks(docs: DataFrame, items: DataFrame, window: int, text: str = "text") -> DataFrame:
    """``docs`` with the leaked stretches cut out of their texts, and without documents of which no word is left.

    Each run of leaked words goes from its first word's start to its last
    word's end. Documents without leaks, also those without words, stay as they are.
    """
    columns = docs.columns
    found = add_leaks(docs.select(F.struct(*map(quoted, columns)).alias("row"), quoted(text).alias("text")), items, window, rest=True)
    found = found.where((F.size("leaked") == 0) | (F.size("leaked") < F.col("n_words")))
    return found.select(*(F.col("rest").alias(c) if c == text else F.col("row")[c].alias(c) for c in columns))


def without(text: str, leaked: set[int]) -> str:
    """A text without the stretches of words at these places."""
    kept, end, inside = [], 0, False
    for place, word in enumerate(WORD.finditer(text)):
        if place in leaked:
            if not inside:
                kept.append(text[end : word.start()])
            end, inside = word.end(), True
        else:
            inside = False
    return "".join(kept) + text[end:]
