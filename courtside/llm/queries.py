"""The corpus jobs: one function per job over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text), each
``<name>.parquet``. Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import ready
from courtside.llm.decontaminate import add_leaks
from courtside.llm.html_text import extract_text
from courtside.llm.line_dedup import remove_repeated_blocks
from courtside.llm.lsh_forest import similar_documents
from courtside.llm.pseudonyms import pseudonymise
from courtside.llm.quality import judge
from courtside.llm.repeated_bytes import remove_repeated
from courtside.llm.sentencepiece_codec import encode_texts
from courtside.llm.simhash import near_duplicates
from courtside.llm.token_count import count_tokens
from courtside.llm.url_filter import judge_urls
from courtside.sources.tables import read_table


def vocabulary(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it outgrows a 512-token context."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary("byte_bpe_50k.json").decode(), 512).drop("text")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    return encode_texts(docs, vocabulary("piece_bpe_32k.model")).drop("text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near-duplicates it belongs to."""
    found = near_duplicates(read_table(ready(spark), folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents with 85 % of their five-word shingles in common that every document belongs to."""
    found = similar_documents(read_table(ready(spark), folder, "documents"), shingle=5, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and the items they come from."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    found = add_leaks(docs, read_table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", F.size("leaked").cast("long").alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("leaked") > 0).alias("contaminated"),
    )


# Host, path and verdict of the rules that crawled pages are judged by.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Domains of advertising, betting, pill and adult sites, blocked where no rule says otherwise.
BLOCKED_DOMAINS = [
    f"{name}.example.{top}"
    for name in ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
    for top in ("com", "net", "org")
]


def url_verdicts(spark: SparkSession, folder: str, domains: DataFrame | None = None) -> DataFrame:
    """The URL rule that fits every page, and whether the page may be used.

    ``domains`` (``host``) are blocked where no rule fits; pass the list that you keep.
    """
    pages = read_table(ready(spark), folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    if domains is None:
        domains = spark.createDataFrame([(d,) for d in BLOCKED_DOMAINS], "host string")
    return judge_urls(pages, rules, domains).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(ready(spark), folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).drop("html")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "lang", "source", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once in the corpus."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    found = remove_repeated(docs, length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has too."""
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    return remove_repeated_blocks(docs, least_words=20)


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms of the same format.

    Runs with the same secret ``key`` give a value the same pseudonym. Without
    one, the Spark setting ``spark.courtside.pseudonymKey`` counts, or else a new
    random key, which nobody can use to undo or continue the pseudonyms.
    """
    key = key or spark.conf.get("spark.courtside.pseudonymKey", None) or secrets.token_hex(32)
    docs = read_table(ready(spark), folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
