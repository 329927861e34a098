"""Jobs for retrieval-augmented commentary over the tennis topic and the knowledge corpus.

The registered jobs use the stand-in models (hashing embedder, template
generator); pass real model factories to the operators to run them for real.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.embedding import hashing_embedding
from courtside.functions.models import TemplateGenerator, hashing_embedder, template_generator
from courtside.operators import retrieval
from courtside.operators.significance import is_significant, retrieval_query
from courtside.operators.vector_index import VectorIndex
from courtside.plans.common import load, newest, serve_events
from courtside.session import cut_lineage, new_location
from courtside.sources.tables import KNOWLEDGE_ARTICLES, KNOWLEDGE_DOCS, TOURNAMENTS


def _notable_with_queries(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded notable aces with their search text.

    The notable aces are a small share of all frames and feed both the
    distinct search texts and the final per-event rows, so they are
    checkpointed once instead of scanning and decoding the topic twice.
    """
    notable = serve_events(spark, tables).filter(is_significant())
    return cut_lineage(
        notable.withColumn(
            "query_text", retrieval_query(F.col("player"), F.col("outcome"), F.col("ace_count"), F.col("tournament"))
        )
    )


def _docs(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, KNOWLEDGE_DOCS)


def context_retrieval(spark: SparkSession, tables: str) -> DataFrame:
    """The three nearest knowledge documents and assembled context per notable ace."""
    rows = _notable_with_queries(spark, tables).select("partition", "offset", "event_id", "query_text")
    found = retrieval.context_for_queries(rows, _docs(spark, tables))
    return found.select("partition", "offset", "event_id", "doc_ids", "context")


def approx_context_retrieval(spark: SparkSession, tables: str) -> DataFrame:
    """Context retrieval through random-hyperplane buckets instead of a full scan of the corpus."""
    rows = _notable_with_queries(spark, tables).select("partition", "offset", "event_id", "query_text")
    found = retrieval.context_for_queries(rows, _docs(spark, tables), approximate=True)
    return found.select("partition", "offset", "event_id", "doc_ids", "context")


def knowledge_similarity_join(spark: SparkSession, tables: str) -> DataFrame:
    """The three closest other documents to each indexed document, by stored vector."""
    return retrieval.similar_documents(_docs(spark, tables))


def _prompts(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    with_context = retrieval.context_for_queries(_notable_with_queries(spark, tables), _docs(spark, tables))
    with_context = with_context.withColumn("rag_docs_used", F.size("doc_ids").cast("smallint"))
    return retrieval.build_prompts(with_context, keep=keep)


def build_prompts(spark: SparkSession, tables: str) -> DataFrame:
    """The model prompt for each notable ace."""
    return _prompts(spark, tables)


def embed_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors for every knowledge document and every notable ace's search text, from a batch embedder."""
    docs = _docs(spark, tables).select(
        F.lit("knowledge_docs").alias("source"), F.col("doc_id").cast("string").alias("id"), "text"
    )
    queries = _notable_with_queries(spark, tables).select(
        F.lit("retrieval_queries").alias("source"),
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
        F.col("query_text").alias("text"),
    )
    return retrieval.embed_texts(docs.unionByName(queries), "text", hashing_embedder)


def generate_commentary(spark: SparkSession, tables: str) -> DataFrame:
    """One generated sentence per prompt, stripped, with its generation latency."""
    return retrieval.generate_text(_prompts(spark, tables), template_generator, TemplateGenerator.name)


def commentary_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Commentary table rows for every notable ace: notable aces to retrieval, prompts and sentences."""
    prompts = _prompts(spark, tables, keep=("rag_docs_used",))
    generated = retrieval.generate_text(prompts, template_generator, TemplateGenerator.name, keep=("event_id", "rag_docs_used"))
    return generated.select(
        F.current_timestamp().alias("timestamp"),
        "event_id",
        "commentary_text",
        "latency_ms",
        "model_name",
        "rag_docs_used",
    )


def knowledge_index_build(spark: SparkSession, tables: str) -> DataFrame:
    """Embed the corpus and store document, text and vector for retrieval; returns the stored index."""
    docs = _docs(spark, tables).select("doc_id", "text")
    index = docs.withColumn("embedding", hashing_embedding(F.col("text")))
    location = new_location(spark, "knowledge_index")
    index.repartitionByRange("doc_id").write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def knowledge_index_search(spark: SparkSession, tables: str) -> DataFrame:
    """Context for each notable ace from a stored index of articles, in the language of the event's tournament.

    The index starts with the articles as they stood 30 days before the newest
    one; all later versions and withdrawals are merged into it.
    """
    articles = load(spark, tables, KNOWLEDGE_ARTICLES).select("doc_id", "language", "text", "updated_at", "version_id")
    later = F.col("updated_at") > F.lit(newest(articles, "updated_at")).cast("timestamp") - F.expr("interval 30 days")
    index = VectorIndex.create(articles.where(~later), new_location(spark, "article_index"))
    index.merge(articles.where(later))
    languages = load(spark, tables, TOURNAMENTS).groupBy("tournament").agg(F.min("language").alias("language"))
    rows = _notable_with_queries(spark, tables).join(languages, "tournament", "left")
    found = retrieval.context_from_index(rows.select("partition", "offset", "event_id", "language", "query_text"), index)
    return found.select("partition", "offset", "event_id", "language", "doc_ids", "context")
