"""Token counts of a byte-level BPE vocabulary, without producing the tokens.

Each piece of text that the vocabulary's split pattern cuts out starts as one
symbol per byte. The adjacent pair of lowest merge rank is merged again and
again; every merge makes the piece one token shorter, so the count is the
number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields

# The white space of Unicode, and the split pattern that byte-level BPE vocabularies of this kind are defined with.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
# Words with the space before them, and the white space left over. No piece of the split pattern crosses these.
WORDS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from code point 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Merges:
    """Merge ranks by symbol pair, with symbols as numbers: ``rank[left << 20 | right]`` and ``made[rank]``."""

    def __init__(self, pairs: list[tuple[str, str]]):
        number: dict[str, int] = {}
        self.byte = [number.setdefault(letter, b) for b, letter in sorted(byte_letters().items())]
        numbered = [tuple(number.setdefault(s, len(number)) for s in (left, right, left + right)) for left, right in pairs]
        self.rank = {left << 20 | right: rank for rank, (left, right, _) in enumerate(numbered)}
        self.made = [merged for _, _, merged in numbered]

    def count(self, piece: bytes) -> int:
        """How many symbols of a piece are left when no adjacent pair can merge."""
        rank, made = self.rank.get, self.made
        symbols = [self.byte[b] for b in piece]
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        current = [rank(a << 20 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]  # rank of the pair that starts here
        # One number per pair: its rank, then its place, so that the leftmost of equal pairs merges first.
        queue = [r << 40 | i for i, r in enumerate(current) if r >= 0]
        heapq.heapify(queue)
        while queue:
            lowest = heapq.heappop(queue)
            i, r = lowest & (1 << 40) - 1, lowest >> 40
            if current[i] != r:
                continue  # one of the two has merged with another neighbour since
            merged = symbols[i] = made[r]
            current[after[i]] = current[i] = -1
            k = after[i] = after[after[i]]
            left -= 1
            if k < n:
                before[k] = i
                r = current[i] = rank(merged << 20 | symbols[k], -1)
                if r >= 0:
                    heapq.heappush(queue, r << 40 | i)
            h = before[i]
            if h >= 0:
                r = current[h] = rank(symbols[h] << 20 | merged, -1)
                if r >= 0:
                    heapq.heappush(queue, r << 40 | h)
        return left


class WordCounts(dict):
    """Token count of each word of text, worked out when first asked for."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, cutter = spec["model"], spec["pre_tokenizer"] or {}
        added = spec.get("added_tokens") or []
        if (
            model.get("type") != "BPE" or spec.get("normalizer") or cutter.get("type") != "ByteLevel"
            or cutter.get("add_prefix_space") or not cutter.get("use_regex", True) or model.get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)
        ):
            raise ValueError("only plain byte-level BPE vocabularies can be counted")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = Merges([(left, right) for left, right in pairs])
        self.pieces, self.words = regex.compile(PIECES), re.compile(WORDS)
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names))) if names else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        pieces = self.pieces.findall(word)
        count = sum(map(self.__getitem__, pieces)) if len(pieces) > 1 else self.merges.count(word.encode())
        if len(word) <= 100:
            self[word] = count
        return count

    def of_text(self, text: str) -> int:
        """Tokens of a text; an added token's own string in it counts as one token."""
        parts = self.added.split(text) if self.added else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


@lru_cache(maxsize=2)
def word_counts(definition: str) -> WordCounts:
    """The counts of a vocabulary, kept between the tasks of a worker."""
    return WordCounts(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    ``definition`` is the content of a ``tokenizer.json`` file. No begin, end
    or padding tokens are counted and nothing is truncated. A null text counts
    as empty: no bytes, no tokens. Repeated rows are counted each; every other
    column stays, except those named like the three new ones, which give way.
    Texts of any length are counted whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("n_bytes long, n_tokens long, over_limit boolean")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = word_counts(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            tokens = [counts.of_text(t) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["n_bytes", "n_tokens", "over_limit"],
            )

    return add_fields(docs, counted(F.col(text)), ["n_bytes", "n_tokens", "over_limit"])
