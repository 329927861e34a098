"""Text embedders.

``hashing_embedding`` is a deterministic bag-of-words embedder used as a
stand-in for a sentence-embedding model: lower-case the text, split it on runs
of spaces, tabs, carriage returns and newlines, add 1 to the bucket given by
the first 8 hex digits of each token's MD5 (as an unsigned integer) modulo the
dimension, and scale the counts to unit length (an all-zero vector stays zero).

It exists twice with identical results: as a Spark column expression (runs in
the JVM, no Python) and as a batch callable (``HashingEmbedder``) with the same
interface a real model wrapper has, for ``embed_texts``.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32
TOKEN_SEPARATORS = r"[ \t\r\n]+"


def hashing_embedding(text: Column, dims: int = DIMENSIONS) -> Column:
    """Unit-length bucket counts of a text's tokens, as ``array<double>``.

    One ``aggregate`` pass counts the buckets, so each token is hashed once;
    the finishing step scales the counts by their norm.
    """
    tokens = F.filter(F.split(F.lower(text), TOKEN_SEPARATORS), lambda t: t != F.lit(""))
    buckets = F.transform(
        tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long"), F.lit(dims))
    )

    def count(acc, bucket):
        return F.transform(acc, lambda v, i: F.when(i == bucket, v + F.lit(1.0)).otherwise(v))

    def scale(acc):
        norm = F.sqrt(F.aggregate(acc, F.lit(0.0), lambda total, x: total + x * x))
        return F.when(norm > 0, F.transform(acc, lambda x: x / norm)).otherwise(acc)

    unit = F.aggregate(buckets, F.array_repeat(F.lit(0.0), dims), count, scale)
    return F.when(text.isNotNull(), unit)


class HashingEmbedder:
    """The hashing embedder as a batch model: ``embedder(list_of_texts) -> ndarray (n, dims)``."""

    name = "hashing-32"

    def __init__(self, dims: int = DIMENSIONS):
        self.dims = dims
        self._split = re.compile(TOKEN_SEPARATORS)

    def _one(self, text: str) -> np.ndarray:
        counts = np.zeros(self.dims)
        for token in self._split.split(text.lower()):
            if token:
                counts[int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dims] += 1.0
        norm = np.sqrt(np.sum(counts * counts))
        return counts / norm if norm > 0 else counts

    def __call__(self, texts) -> np.ndarray:
        if len(texts) == 0:
            return np.zeros((0, self.dims))
        return np.stack([self._one(t) if t is not None else np.full(self.dims, np.nan) for t in texts])
