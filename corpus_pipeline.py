"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  A restart can begin at any stage, and
a lost executor reads files instead of computing earlier stages again.  All stages but the
last return the columns of ``docs``; a document without an id is never dropped as a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality
from ledgerloom.llm.queries import held_out, table, tokenizer_file
from ledgerloom.llm.text import short_batches
from ledgerloom.session import fresh_dir, stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; held-out labels stay unseen."""
    short_batches(spark)
    labels = table(spark, folder, "labels").filter(~held_out())
    return quality.keep_good(docs, quality.learn(docs, labels))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; copies keep what their originals keep."""
    short_batches(spark)
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every class of similar documents."""
    short_batches(spark)
    return jaccard_join.keep_one_per_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    short_batches(spark)
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, their number, and the text decoded from them."""
    short_batches(spark)
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", F.col("decoded_text").alias("text"))


STAGES = [
    ("quality", drop_poor_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; results are kept stage by stage."""
    docs, kept = table(spark, folder, "documents"), fresh_dir(spark, "corpus_pipeline")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), f"{kept}/{name}")
    return docs
