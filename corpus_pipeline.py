"""The training-corpus pipeline: from raw documents to token ids in five stages.

``run`` applies the stages in turn. Each works on all that the one before it
kept, and its result is written as Parquet and read back, so that a lost
executor never sends the run back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import ready, stored
from courtside.llm.decontaminate import remove_leaks
from courtside.llm.line_dedup import remove_repeated_blocks
from courtside.llm.quality import judge
from courtside.llm.queries import vocabulary
from courtside.llm.sentencepiece_codec import encode_texts
from courtside.llm.simhash import keep_one_of_each
from courtside.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ready(spark)
    return judge(docs.select(COLUMNS)).where("kept").select(COLUMNS)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the line blocks of earlier ones; those with nothing else in them go."""
    ready(spark)
    left = remove_repeated_blocks(docs.select(COLUMNS), least_words=20)
    return left.where("n_removed = 0 or text <> ''").withColumn("n_chars", F.length("text")).select(COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    ready(spark)
    return keep_one_of_each(docs.select(COLUMNS), shingle=4, distance=4)


def unleaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the stretches that benchmark items have too."""
    ready(spark)
    clean = remove_leaks(docs.select(COLUMNS), read_table(spark, folder, "benchmark"), window=10)
    return clean.withColumn("n_chars", F.length("text"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of the documents."""
    ready(spark)
    return encode_texts(docs.select(COLUMNS), vocabulary("piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(ready(spark), folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
