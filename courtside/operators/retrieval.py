"""Retrieval-augmented commentary as batch Spark jobs.

Notable aces get a search text, the nearest knowledge documents, a prompt and
a model-written sentence. Models are arguments: an embedder turns a batch of
texts into vectors, a generator turns a batch of prompts into replies. Both run
inside tasks on Arrow batches (``mapInPandas``), loaded once per task, so a
GPU model or a remote endpoint is called with whole batches, never per row.
Everything else (significance, search text, nearest-neighbour join, context,
prompt text) is plain DataFrame work.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.embedding import DIMENSIONS, hashing_embedding
from courtside.functions.events import serve_event_json
from courtside.operators.neighbours import approximate_nearest, nearest
from courtside.operators.vector_index import VectorIndex
from courtside.session import cut_lineage, ship_package

CONTEXT_DOCUMENTS = 3
#: Rows that are given a text in one go. A text that more rows need is sent to several tasks.
ROWS_PER_TEXT = 2048

# Fixed instruction sent with every prompt.
SYSTEM_MESSAGE = (
    "Describe this tennis moment to people watching at home. One sentence in the present tense, of no more than 35 words. "
    "Say who served and give a figure taken from the event or from the background notes; invent nothing."
)

EmbedderFactory = Callable[[], Callable]
GeneratorFactory = Callable[[], Callable]


def embed_texts(df: DataFrame, text_col: str, embedder_factory: EmbedderFactory, dims: int = DIMENSIONS,
                out_col: str = "embedding") -> DataFrame:
    """Add ``out_col`` (``array<double>``) by running a user-supplied embedder over Arrow batches.

    ``embedder_factory()`` is called once per task and must return a callable
    mapping a list of texts to an ``(n, dims)`` array.
    """
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        model = embedder_factory()
        for batch in batches:
            texts = batch[text_col].tolist()
            vectors = np.asarray(model(texts), dtype=np.float64).reshape(len(texts), dims)
            batch[out_col] = [None if t is None else v.tolist() for t, v in zip(texts, vectors)]
            yield batch

    return df.mapInPandas(run, schema)


def _query_vectors(queries: DataFrame, embed: Callable[[Column], Column]) -> DataFrame:
    """One vector per distinct search text: repeated texts are embedded once.

    The texts are dealt over a fixed number of tasks: they are small and
    embedding them is much work, so one task would get them all. The vectors
    are stored, as a search reads them several times.
    """
    texts = queries.select(F.col("query_text").alias("qid")).filter(F.col("qid").isNotNull())
    return cut_lineage(texts.repartition(_tasks(queries), "qid").distinct().select("qid", embed(F.col("qid")).alias("qvec")))


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def embed_documents(docs: DataFrame, embed: Callable[[Column], Column] = hashing_embedding) -> DataFrame:
    """Document vectors (``doc_id, dvec``) for the nearest-neighbour join."""
    return docs.select("doc_id", embed(F.col("text")).alias("dvec"))


def context_for_queries(
    queries: DataFrame,
    docs: DataFrame,
    k: int = CONTEXT_DOCUMENTS,
    approximate: bool = False,
    embed: Callable[[Column], Column] = hashing_embedding,
    doc_vectors: DataFrame | None = None,
) -> DataFrame:
    """For each row with a ``query_text``: the k nearest documents' ids and their joined texts.

    Keeps the input columns and adds ``doc_ids ARRAY<BIGINT>`` (rank order) and
    ``context`` (texts in rank order, separated by a blank line). A corpus with
    fewer than k documents gives fewer; an empty one gives an empty list.
    ``doc_vectors`` (``doc_id, dvec``) reuses document vectors built once, as a
    stream does across its micro-batches; otherwise ``docs`` are embedded here.
    """
    qv = _query_vectors(queries, embed)
    dv = doc_vectors if doc_vectors is not None else embed_documents(docs, embed)
    # The approximate search reads the document vectors several times.
    found = approximate_nearest(qv, cut_lineage(dv), k) if approximate else nearest(qv, dv, k)
    return _with_context(queries, found, docs, "query_text")


def _with_context(queries: DataFrame, found: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """``queries`` with the ids and joined texts of the documents found for their ``key``.

    A few documents may be near to most queries, and texts are far longer than
    all else in a row. So each context is put together once for all rows with
    the same documents, and only ids are exchanged for each row.
    """
    ranked = F.sort_array(F.collect_list(F.struct("rank", "doc_id")))
    hits = cut_lineage(found.groupBy(F.col("qid").alias(key)).agg(ranked.alias("_hits")))
    rows = queries.join(hits, key, "left")
    rows = _in_parts(rows, "_hits", F.xxhash64(*queries.columns))
    tasks = _tasks(queries)

    wanted = rows.where(F.col("_hits").isNotNull()).select("_hits", "_part").distinct()
    wanted = wanted.select("_hits", F.col("_part").alias("_of"), F.explode("_hits").alias("hit")).select("_hits", "_of", "hit.*")
    parts = _part_counts(wanted, "doc_id")
    texts = docs.select("doc_id", "text").join(parts, "doc_id").withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    wanted = _in_parts(wanted, "doc_id", F.xxhash64("_hits", "_of"))
    # Fixed numbers of tasks: what is joined is small, what comes out of it is not.
    with_text = wanted.repartition(tasks, "doc_id", "_part").join(texts.repartition(tasks, "doc_id", "_part"), ["doc_id", "_part"])
    contexts = (
        with_text.select("_hits", F.col("_of").alias("_part"), F.struct("rank", "doc_id", "text").alias("hit"))
        .repartition(tasks, "_hits", "_part")
        .groupBy("_hits", "_part")
        .agg(F.sort_array(F.collect_list("hit")).alias("hits"))
        .select(
            "_hits",
            "_part",
            F.transform("hits", lambda h: h["doc_id"]).alias("doc_ids"),
            F.array_join(F.transform("hits", lambda h: h["text"]), "\n\n").alias("context"),
        )
    )
    joined = rows.repartition(tasks, "_hits", "_part").join(contexts, ["_hits", "_part"], "left")
    return joined.select(
        *[c for c in queries.columns],
        F.coalesce("doc_ids", F.array().cast("array<bigint>")).alias("doc_ids"),
        F.coalesce("context", F.lit("")).alias("context"),
    )


def _part_counts(rows: DataFrame, key: str) -> DataFrame:
    """In how many parts (``_parts``) the rows of each key are joined with its text."""
    return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_TEXT)).cast("int").alias("_parts"))


def _in_parts(rows: DataFrame, key: str, row_hash: Column) -> DataFrame:
    """The rows with the part (``_part``) of their key's rows that they belong to.

    Rows without a key need no text and go anywhere.
    """
    parts = rows.join(_part_counts(rows, key), key, "left")
    return parts.withColumn("_part", F.coalesce(F.pmod(row_hash, F.col("_parts")), F.pmod(row_hash, F.lit(ROWS_PER_TEXT))).cast("int")).drop("_parts")


def context_from_index(queries: DataFrame, index: VectorIndex, k: int = CONTEXT_DOCUMENTS) -> DataFrame:
    """``context_for_queries`` on a stored index, for rows with ``query_text`` and ``language``.

    Documents must be in the row's language; where it is null, any will do.
    """
    keyed = queries.withColumn("search", F.to_json(F.struct("language", "query_text")))
    asked = keyed.where(F.col("query_text").isNotNull()).select("search", "language", "query_text").repartition(_tasks(queries), "search", "language", "query_text").distinct()
    asked = cut_lineage(asked.select(F.col("search").alias("qid"), "language", index.embed(F.col("query_text")).alias("qvec")))
    return _with_context(keyed, cut_lineage(index.search(asked, k, index.probes_for(asked, k))), index.documents(), "search").drop("search")


def similar_documents(docs: DataFrame, k: int = 3) -> DataFrame:
    """The k closest other documents to each document by stored vector (rank, neighbour, distance)."""
    indexed = docs.filter(F.col("embedding").isNotNull())
    queries = indexed.select(F.col("doc_id").cast("string").alias("qid"), F.col("embedding").alias("qvec"))
    corpus = indexed.select("doc_id", F.col("embedding").alias("dvec"))
    found = nearest(queries, corpus, k, exclude_self=True)
    return found.select(
        F.col("qid").cast("long").alias("doc_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("doc_id").alias("neighbour_id"),
        "distance",
    )


def user_message(event_json: Column, context: Column) -> Column:
    """Event JSON, then the retrieved context, then the request for one sentence."""
    return F.concat(
        F.lit("Event data: "),
        event_json,
        F.lit("\n\nRelevant context:\n"),
        context,
        F.lit("\n\nWrite one commentary sentence:"),
    )


def build_prompts(with_context: DataFrame, system_message: str = SYSTEM_MESSAGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model prompt per row: a fixed instruction and the event with its context.

    ``with_context`` holds the decoded wire fields plus ``context``; ``keep``
    names extra columns to carry along.
    """
    return with_context.select(
        "partition",
        "offset",
        "event_id",
        *keep,
        F.lit(system_message).alias("system_message"),
        user_message(serve_event_json(), F.col("context")).alias("user_message"),
    )


def strip_reply(text: str | None) -> str | None:
    return None if text is None else text.strip()


def generate_text(prompts: DataFrame, generator_factory: GeneratorFactory, model_name: str,
                  keep: tuple[str, ...] | None = None) -> DataFrame:
    """Call a user-supplied model on each prompt: stripped reply and generation time.

    ``keep`` names the columns of ``prompts`` to return, which are all unless
    told otherwise. Prompts are long, so leave them out where only replies count.

    ``generator_factory()`` is called once per task and returns a callable
    mapping a list of (system, user) message pairs to replies. Latency is the
    batch's generation time shared evenly by its prompts, in whole milliseconds.
    """
    ship_package(prompts.sparkSession)
    kept = prompts.columns if keep is None else list(keep)
    schema = T.StructType(
        [prompts.schema[c] for c in kept]
        + [
            T.StructField("commentary_text", T.StringType()),
            T.StructField("latency_ms", T.IntegerType()),
            T.StructField("model_name", T.StringType()),
        ]
    )

    def run(batches):
        model = generator_factory()
        for batch in batches:
            if batch.empty:
                continue
            pairs = list(zip(batch["system_message"].tolist(), batch["user_message"].tolist()))
            batch = batch[kept].copy()
            start = time.perf_counter()
            replies = model(pairs)
            elapsed_ms = (time.perf_counter() - start) * 1000.0
            batch["commentary_text"] = [strip_reply(r) for r in replies]
            batch["latency_ms"] = pd.array([int(elapsed_ms / len(pairs))] * len(pairs), dtype="Int32")
            batch["model_name"] = model_name
            yield batch

    return prompts.mapInPandas(run, schema)
