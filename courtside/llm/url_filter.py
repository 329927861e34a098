"""URL rules looked up in a cascade of Bloom filters.

The first filter holds the listed keys. It also lets some other keys through;
as all keys of the corpus are known, exactly those go into a second filter, the
listed keys that the second lets through by mistake into a third, and so on
until none is left. The filters together decide for every key of the corpus
whether it is listed, without an error and without joining the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted, stored, unused_name

BITS_PER_KEY, HASHES = 12, 8
#: Largest filter that is sent to the tasks, in bits (128 MB).
MOST_BITS = 1 << 30


def places(one: np.ndarray, two: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits that stand for each key (a pair of hashes) in a level's filter, one row per hash function."""
    start = (one.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    start ^= start >> np.uint64(31)
    step = two.view(np.uint64) | np.uint64(1)
    return (start + np.arange(HASHES, dtype=np.uint64)[:, None] * step) % np.uint64(bits)


def level_of(keys: DataFrame, level: int) -> np.ndarray:
    """The filter of some keys (``one``, ``two``), put together from the parts that tasks make."""
    count = keys.count()
    bits = max(64, -(-count * BITS_PER_KEY // 64) * 64)
    if bits > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of {bits} bits; the most is {MOST_BITS}")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.unique(places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), level, bits))
            word, first = np.unique(place >> np.uint64(6), return_index=True)
            mask = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(place) else place
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(mask.view(np.int64))], ["word", "mask"])

    found = keys.select("one", "two").mapInArrow(words, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    out = np.zeros(bits // 64, np.int64)
    out[found["word"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64)
    return out.view(np.uint64)


class Cascade:
    """Filters of listed and wrongly passed keys in turn."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def passes(self, one: np.ndarray, two: np.ndarray, level: int) -> np.ndarray:
        words = self.levels[level]
        place = places(one, two, level, 64 * len(words))
        return (words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).all(0)

    def lists(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether keys are listed: the first filter that stops a key decides, an odd number of filters passed means yes."""
        open_, passed = np.arange(len(one)), np.zeros(len(one), np.int64)
        for level in range(len(self.levels)):
            open_ = open_[self.passes(one[open_], two[open_], level)]
            passed[open_] += 1
        return passed % 2 == 1


def first_hash(key: Column | str) -> Column:
    return F.xxhash64(key)


def second_hash(key: Column | str) -> Column:
    """A hash that keys with the same first hash need not share: what goes in before the key changes all that follows."""
    return F.xxhash64(F.lit("second"), key)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every ``key`` of the universe and every listed one."""
    cascade = Cascade()
    listed = stored(listed.select("key").distinct().select("key", first_hash("key").alias("one"), second_hash("key").alias("two")), "listed-keys")

    def passing(keys: DataFrame) -> DataFrame:
        shared, level = keys.sparkSession.sparkContext.broadcast(cascade), len(cascade.levels) - 1

        @F.arrow_udf("boolean")
        def passes(one: pa.Array, two: pa.Array) -> pa.Array:
            return pa.array(shared.value.passes(one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False), level))

        return keys.where(passes("one", "two"))

    cascade.levels.append(level_of(listed, 0))
    inside = listed
    outside = passing(universe.select("key", first_hash("key").alias("one"), second_hash("key").alias("two"))).distinct().join(listed, "key", "left_anti")
    while True:
        outside = stored(outside, "passed-keys")
        if outside.isEmpty():
            return cascade
        cascade.levels.append(level_of(outside, len(cascade.levels)))
        inside, outside = outside, passing(inside)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path of a URL; both empty for null or where ``://`` is missing."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(pages: DataFrame, rules: DataFrame, domains: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path; the
    longest fitting rule decides, the one with the longer host on a tie. A page
    that no rule fits has a null ``rule``; it is blocked if its host or a parent
    domain is among ``domains`` (``host``), and allowed otherwise, as is a null
    URL. Repeated pages are judged alike, and either list may be empty. Columns
    named like the new ones give way.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("size"), "verdict")
    sizes = [r[0] for r in rules.select("size").distinct().collect()]  # no more than the longest path has characters
    rules = stored(rules.select("key", "verdict").union(domains.select(F.concat(F.lit("*."), "host"), F.lit("block"))), "rules")
    host, path = host_and_path(quoted(url))
    pages = add_fields(pages, F.struct(host.alias("host"), path.alias("path")), ["host", "path"])
    held = unused_name(pages, "keys")
    # Every key that could list a URL; those of the domain list have size 0, so that any rule goes before them.
    keys = F.expr(f"""flatten(transform(sequence(1, size(split(host, '[.]'))), labels -> concat(
        array(struct(0 AS size, 0 AS host_size, concat('*.', substring_index(host, '.', -labels)) AS key)),
        transform(filter(cast(array({",".join(map(str, sizes))}) AS array<int>), size -> size <= length(path)), size ->
            struct(length(substring_index(host, '.', -labels)) + size AS size, length(substring_index(host, '.', -labels)) AS host_size,
                   concat(substring_index(host, '.', -labels), substring(path, 1, size)) AS key)))))""")
    universe = pages.select(F.explode(keys).alias("entry")).select("entry.key")
    listed = build_cascade(rules, universe)
    allowed = build_cascade(rules.where("verdict = 'allow'"), rules)
    shared = pages.sparkSession.sparkContext.broadcast((listed, allowed))

    @F.arrow_udf("array<string>")
    def verdicts(ones: pa.Array, twos: pa.Array) -> pa.Array:
        listed, allowed = shared.value
        one, two = (a.flatten().to_numpy(zero_copy_only=False) for a in (ones, twos))
        found = np.where(listed.lists(one, two), np.where(allowed.lists(one, two), "allow", "block"), None)
        ends = np.concatenate([[0], np.cumsum(ones.value_lengths().to_numpy(zero_copy_only=False))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.string()))

    one = F.transform(held, lambda entry: first_hash(entry["key"]))
    two = F.transform(held, lambda entry: second_hash(entry["key"]))
    judged = pages.withColumn(held, keys)
    fitting = F.filter(F.zip_with(held, verdicts(one, two), lambda entry, verdict: F.struct(entry["size"], entry["host_size"], entry["key"], verdict.alias("verdict"))), lambda entry: entry["verdict"].isNotNull())
    best = unused_name(pages, "best")
    judged = judged.withColumn(best, F.array_max(fitting))
    result = F.struct(F.when(F.col(best)["size"] > 0, F.col(best)["key"]).alias("rule"), F.coalesce(F.col(best)["verdict"], F.lit("allow")).alias("verdict"))
    return add_fields(judged, result, ["rule", "verdict"]).drop(held, best)
