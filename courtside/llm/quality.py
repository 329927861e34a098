"""Quality rules: counts per document, and outliers among documents of their kind.

Fixed rules drop very short and very repetitive documents. The others are
compared with the documents of the same language and source: a minimum
covariance determinant estimate finds the centre and spread of the most
concentrated part of each group, and documents far from it in Mahalanobis
distance are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.columns import add_fields, quoted, stored, unused_name

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals", "n_stutters"]
SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in SYMBOLS)
CAPITALS = bytes(range(65, 91))
CONTINUATIONS = bytes(range(0x80, 0xC0))  # bytes that no character starts with
WINDOW = 8
WEIGHTS = np.random.default_rng(8).integers(0, 2**63, WINDOW).astype(np.uint64) * np.uint64(2) + np.uint64(1)

#: Smallest spread that counts in each statistic, so that near-constant ones reject nothing by a hair.
LEAST_SPREAD = (0.1, 0.05, 0.05, 0.05, 0.15, 0.2, 0.1)
#: Squared distance that one in 100,000 documents of a normal group exceeds (chi-square, seven degrees of freedom).
CUTOFF = 35.9
#: Median of the same distribution.
MIDDLE = 6.35
#: Share of a group that its estimate rests on, and rounds of moving to the most concentrated share.
CORE, ROUNDS = 0.75, 4
#: Documents of the language that each source's own estimate is mixed with, as if it had so many more.
BORROWED = 30


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of ``WINDOW`` words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = sum(codes[i : i + n] * WEIGHTS[i] for i in range(WINDOW))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW : WINDOW + n] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def counts_of(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    size = len(text)

    def count(characters: bytes) -> int:
        return size - len(text.translate(None, characters))

    return (
        len(words), size - count(CONTINUATIONS) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), len(lines), count(MARKS), count(CAPITALS), sum(map(eq, words, words[1:])),
    )


def add_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``COUNTS``; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([counts_of(t or b"") for t in batch.cast(pa.binary()).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(rows[:, i].copy()) for i in range(len(COUNTS))], COUNTS)

    # Otherwise a filter on the verdict would have every text counted a second time.
    return add_fields(docs, counted.asNondeterministic()(quoted(text)), COUNTS)


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def statistics() -> list[Column]:
    """The compared statistics; roots even out the spread of shares."""
    characters, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return [
        F.log(characters / words), F.sqrt(F.col("n_symbols") / characters), F.sqrt(F.col("n_marks") / characters),
        F.sqrt(F.col("n_capitals") / characters), F.sqrt(F.col("n_repeat_words") / words), F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))),
        F.sqrt(F.col("n_stutters") / words),
    ]


SIZE = len(LEAST_SPREAD)
GROUP = ["lang", "source"]


def distance(statistic: str, centre: str, precision: str) -> Column:
    """Squared Mahalanobis distance of an array column from a centre."""
    away = [F.col(statistic)[i] - F.col(centre)[i] for i in range(SIZE)]
    return reduce(Column.__add__, (away[i] * F.col(precision)[SIZE * i + j] * away[j] for i in range(SIZE) for j in range(SIZE)))


def _estimate(n: pa.Array, sums: pa.Array, squares: pa.Array) -> pa.Array:
    """Centre and inverse covariance of each group from its sums."""
    count = n.to_numpy()[:, None]
    centre = sums.flatten().to_numpy().reshape(-1, SIZE) / count
    square = (squares.flatten().to_numpy().reshape(-1, SIZE**2) / count).reshape(-1, SIZE, SIZE)
    spread = square - centre[:, :, None] * centre[:, None, :] + np.diag(np.square(LEAST_SPREAD))
    precision = np.linalg.inv(spread).reshape(-1, SIZE**2)
    return pa.array([{"centre": c, "precision": p} for c, p in zip(centre.tolist(), precision.tolist())], pa.struct([("centre", pa.list_(pa.float64())), ("precision", pa.list_(pa.float64()))]))


def _summed(values: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(values)[i]) for i in range(size)))


def estimates(core: DataFrame) -> DataFrame:
    """Centre and precision per group from the documents in ``core``, mixed with ``BORROWED`` of the same language."""
    products = F.array(*(F.col("statistic")[i] * F.col("statistic")[j] for i in range(SIZE) for j in range(SIZE)))
    sums = core.withColumn("product", products).groupBy(*GROUP).agg(F.count("*").alias("n"), _summed("statistic", SIZE).alias("sums"), _summed("product", SIZE**2).alias("squares"))
    sums = stored(sums, "group-sums")
    language = sums.groupBy("lang").agg(F.sum("n").alias("all_n"), _summed("sums", SIZE).alias("all_sums"), _summed("squares", SIZE**2).alias("all_squares"))

    def mixed(own: str, whole: str) -> Column:
        return F.zip_with(own, whole, lambda a, b: a + b * BORROWED / F.col("all_n")).alias(own)

    both = sums.join(language, "lang").select(*GROUP, (F.col("n") + BORROWED).cast("double").alias("n"), mixed("sums", "all_sums"), mixed("squares", "all_squares"))
    estimate = F.arrow_udf(_estimate, "centre array<double>, precision array<double>")
    return both.withColumn("estimate", estimate("n", "sums", "squares")).select(*GROUP, "estimate.*")


def fit_groups(counted: DataFrame) -> DataFrame:
    """Centre, precision and distance scale per language and source of documents with ``COUNTS``.

    Documents that fail the fixed rules are left out. The first core is the
    share closest to the group's medians; each round estimates the core's
    centre and spread and moves on to the share closest to these.
    """
    rows = counted.where(~base_failed()).select(*GROUP, F.array(*statistics()).alias("statistic"))
    rows = stored(rows, "statistics")
    medians = rows.groupBy(*GROUP).agg(F.array(*(F.percentile_approx(F.col("statistic")[i], 0.5) for i in range(SIZE))).alias("centre"))
    unit = np.diag(1 / np.square(LEAST_SPREAD)).ravel().tolist()
    model = medians.withColumn("precision", F.array(*map(F.lit, unit)))
    for step in range(ROUNDS + 1):
        model = stored(model, "group-estimates")
        away = rows.join(model, GROUP).select(*GROUP, "statistic", distance("statistic", "centre", "precision").alias("away"))
        limits = away.groupBy(*GROUP).agg(F.percentile_approx("away", CORE, 1000).alias("limit"), F.percentile_approx("away", 0.5, 1000).alias("middle"))
        limits = stored(limits, "group-limits")
        if step < ROUNDS:
            model = estimates(away.join(limits, GROUP).where("away <= limit"))
    # Distances from a core's estimate run large; the median shows by how much.
    return stored(model.join(limits, GROUP).withColumn("scale", F.greatest(F.lit(1.0), F.col("middle") / MIDDLE)).select(*GROUP, "centre", "precision", "scale"), "group-models")


def judge(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """Add the columns of ``COUNTS``, ``base_failed`` and ``kept`` to each document.

    A null language or source is a group of its own. Repeated rows count as
    often as they occur. Null and empty texts fail the fixed rules, as have
    fewer than 20 words. Columns named like the new ones give way; an empty
    table gives no rows.
    """
    group = unused_name(docs, "kind")
    keys = F.struct(F.coalesce(quoted(lang).cast("string"), F.lit("")).alias("lang"), F.coalesce(quoted(source).cast("string"), F.lit("")).alias("source"))
    counted = add_counts(docs.withColumn(group, keys), text)
    model = fit_groups(stored(counted.select(f"{group}.*", *COUNTS), "counts"))
    return _verdicts(counted, model, group)


def _verdicts(counted: DataFrame, model: DataFrame, group: str) -> DataFrame:
    held = unused_name(counted, "model")
    known = model.select(F.struct(*GROUP).alias(held + "_of"), F.struct("centre", "precision", "scale").alias(held))
    judged = counted.join(known, F.col(group) == F.col(held + "_of"), "left").withColumn(group, F.array(*statistics()))
    near = distance(group, f"{held}.centre", f"{held}.precision") <= CUTOFF * F.col(held)["scale"]
    verdict = F.struct(base_failed().alias("base_failed"), (~base_failed() & F.coalesce(near, F.lit(True))).alias("kept"))
    return add_fields(judged, verdict, ["base_failed", "kept"]).drop(group, held, held + "_of")
