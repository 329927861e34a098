"""A stored vector index that follows its corpus.

The index is an inverted file: k-means centroids cut the vector space into
cells, and every document is stored in the folder of its nearest centroid. A
search reads only the cells nearest to its queries.

Each change of the corpus is a further generation of files that holds only the
documents which changed, a withdrawn one as a row without text. Stored files are
never rewritten; where a document has several rows, the newest version counts.
Merging the same changes again, as after a failed run, therefore adds nothing,
and changes may arrive in any order. One job at a time may write.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.embedding import hashing_embedding
from courtside.operators.neighbours import nearest_in_buckets
from courtside.session import cut_lineage, ship_package

#: Documents that the centroids are learned from, at the most; all documents are indexed.
SAMPLE_ROWS = 200_000
MOST_CELLS = 4096
#: Cells that a search reads for each query unless told otherwise: this share of them, and no fewer than ``LEAST_PROBES``.
PROBED_SHARE, LEAST_PROBES = 1 / 16, 8
#: Queries that ``probes_for`` compares with all documents.
TRIAL_QUERIES = 256
#: Where documents without a vector are kept.
NO_CELL = -1

ENTRIES = (
    "doc_id long, language string, updated_at timestamp, version_id long, text string, embedding array<double>, "
    "generation int, cell int"
)


class VectorIndex:
    """Documents (``doc_id, language, text, updated_at, version_id``) stored in ``location`` by the cell of their vector."""

    def __init__(self, spark: SparkSession, location: str, embed: Callable[[Column], Column] = hashing_embedding):
        self.spark, self.location, self.embed = spark, location.rstrip("/"), embed
        rows = spark.read.schema("cell int, centroid array<double>").parquet(f"{self.location}/centroids").orderBy("cell").collect()
        self.centroids = np.array([r["centroid"] for r in rows])  # no more than MOST_CELLS

    @classmethod
    def create(cls, docs: DataFrame, location: str, embed: Callable[[Column], Column] = hashing_embedding) -> VectorIndex:
        """Learn the cells from ``docs`` and store them all in a new folder."""
        spark = docs.sparkSession
        vectors = docs.where("text is not null").select(embed(F.col("text")).alias("vector"))
        count = vectors.count()
        cells = min(MOST_CELLS, max(1, math.isqrt(count)))
        sample = vectors.sample(min(1.0, SAMPLE_ROWS / max(count, 1)), seed=1).select(array_to_vector("vector").alias("features"))
        centres = KMeans(k=cells, maxIter=10, seed=1).fit(sample).clusterCenters() if cells > 1 else []
        rows = [(i, [float(x) for x in centre]) for i, centre in enumerate(centres)]
        spark.createDataFrame(rows, "cell int, centroid array<double>").coalesce(1).write.parquet(f"{location.rstrip('/')}/centroids")
        index = cls(spark, location, embed)
        index._store(_newest(docs), 0)
        return index

    def _cells(self, vector: str, probes: int) -> Column:
        """The cells nearest to a vector, as an array; an index of few documents has one cell only."""
        ship_package(self.spark)
        if len(self.centroids) == 0:
            return F.array(F.lit(0))
        shared = self.spark.sparkContext.broadcast(self.centroids)

        @F.pandas_udf("array<int>")
        def cells(vectors: pd.Series) -> pd.Series:
            centroids = shared.value
            matrix = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, centroids.shape[1]))
            distance = (centroids**2).sum(axis=1) - 2 * matrix @ centroids.T
            return pd.Series(list(np.argsort(distance, axis=1, kind="stable")[:, :probes].astype(np.int32)), dtype=object)

        return cells(vector)

    def _store(self, docs: DataFrame, generation: int) -> None:
        columns = ["doc_id", "language", "updated_at", "version_id", "text", "embedding", "cell"]
        docs = docs.withColumn("embedding", self.embed(F.col("text")))
        held = docs.where("text is not null").withColumn("cell", self._cells("embedding", 1)[0])
        gone = docs.where("text is null").withColumn("cell", F.lit(NO_CELL))
        rows = held.select(columns).unionByName(gone.select(columns))
        # By ranges, so that a large cell becomes several files and a small one a single file.
        rows = rows.repartitionByRange("cell", "language", "doc_id").sortWithinPartitions("cell", "language", "doc_id")
        rows.write.mode("append").partitionBy("cell").parquet(f"{self.location}/entries/generation={generation}")

    def entries(self) -> DataFrame:
        """All stored rows, those of replaced versions included."""
        return self.spark.read.schema(ENTRIES).parquet(f"{self.location}/entries")

    def documents(self) -> DataFrame:
        """The newest version of every document that isn't withdrawn.

        Only generations after the first can replace a row, and only their
        ids and versions are read for that.
        """
        version = F.struct("updated_at", "version_id")
        changed = self.entries().where("generation > 0").groupBy("doc_id").agg(F.max(version).alias("newest"))
        current = self.entries().join(changed, "doc_id", "left").where(F.col("newest").isNull() | (version >= F.col("newest")))
        return current.where(F.col("cell") != NO_CELL).drop("newest")

    def merge(self, changes: DataFrame) -> None:
        """Store the documents of which ``changes`` has a newer version than the index; a null text withdraws one."""
        version = F.struct("updated_at", "version_id")
        known = self.entries().groupBy("doc_id").agg(F.max(version).alias("known"))
        newer = _newest(changes).join(known, "doc_id", "left").where(F.col("known").isNull() | (version > F.col("known")))
        last = self.entries().agg(F.max("generation")).first()[0]
        self._store(newer.drop("known"), 1 + (last or 0))

    def _grouped_documents(self) -> DataFrame:
        return self.documents().select("cell", "doc_id", F.col("embedding").alias("dvec"), F.explode(_groups()).alias("group"))

    def probes_for(self, queries: DataFrame, k: int, recall: float = 0.95) -> int:
        """How many cells to read for queries like these to find such a share of their ``k`` nearest documents.

        How far the neighbours spread over cells depends on the queries, so a
        few of them are compared with all documents. A search that is repeated
        needs this only once.
        """
        if len(self.centroids) == 0:
            return 1
        trial = cut_lineage(_asked(queries).orderBy(F.xxhash64("qid"), "qid").limit(TRIAL_QUERIES))
        docs = self._grouped_documents()
        found = nearest_in_buckets(trial.select(F.col("group").alias("bucket"), "qid", "qvec"), docs.select(F.col("group").alias("bucket"), "doc_id", "dvec"), k)
        order = trial.select("qid", self._cells("qvec", len(self.centroids)).alias("cells"))
        place = found.join(self.documents().select("doc_id", "cell"), "doc_id").join(order, "qid").select(F.array_position("cells", F.col("cell")).alias("place"))
        return math.ceil(place.agg(F.percentile("place", F.lit(recall))).first()[0] or 1)

    def search(self, queries: DataFrame, k: int, probes: int | None = None) -> DataFrame:
        """The ``k`` nearest documents to each query, as ``qid, rank, doc_id, distance``.

        ``queries`` has ``qid STRING`` (unique), ``qvec`` and ``language``: only
        documents in that language count, whatever the case of its code, or all
        documents if it is null. Each query reads its ``probes`` nearest cells.
        One that finds fewer than ``k`` documents there is compared with all
        documents of its language, so that none comes back short.
        """
        probes = probes or max(LEAST_PROBES, math.ceil(len(self.centroids) * PROBED_SHARE))
        docs, asked = self._grouped_documents(), _asked(queries)
        bucket = F.concat(F.col("cell").cast("string"), "group").alias("bucket")
        near = asked.withColumn("cell", F.explode(self._cells("qvec", probes)))
        probed = [r[0] for r in near.select("cell").distinct().collect()]  # no more than MOST_CELLS
        found = nearest_in_buckets(near.select(bucket, "qid", "qvec"), docs.where(F.col("cell").isin(probed)).select(bucket, "doc_id", "dvec"), k)
        if len(self.centroids) <= probes:
            return found
        complete = found.where(F.col("rank") == k).select("qid")
        short = asked.join(complete, "qid", "left_anti").select(F.col("group").alias("bucket"), "qid", "qvec")
        rest = nearest_in_buckets(short, docs.select(F.col("group").alias("bucket"), "doc_id", "dvec"), k)
        return found.join(complete, "qid", "left_semi").unionByName(rest)


def _asked(queries: DataFrame) -> DataFrame:
    return queries.select("qid", "qvec", F.coalesce(F.concat(F.lit("="), F.lower("language")), F.lit("")).alias("group"))


def _groups() -> Column:
    """The groups of documents that one belongs to: all, and those in its language."""
    return F.array_compact(F.array(F.lit(""), F.concat(F.lit("="), F.lower("language"))))


def _newest(docs: DataFrame) -> DataFrame:
    """The newest version of each document, ties going to the higher version id."""
    row = F.struct("language", "text", "updated_at", "version_id")
    newest = docs.groupBy("doc_id").agg(F.max_by(row, F.struct("updated_at", "version_id")).alias("row"))
    return newest.select("doc_id", "row.*")
