"""The corpus operators applied to the tables of an input folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    licences,
    line_dedup,
    passage_dedup,
    quality,
    sharding,
    source_divergence,
    token_counts,
    vector_links,
    vector_search,
)
from ledgerloom.session import fresh_dir

CONTEXT_TOKENS = 512
N_SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-scoring other vectors for every vector whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    found = vector_search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, through a stored slot map."""
    records = sharding.sized_records(table(spark, folder, "documents"))
    slot_map = sharding.store_map(
        sharding.map_slots(sharding.slot_sizes(records), N_SHARDS), fresh_dir(spark, "slot_map"), version=1)
    return sharding.place_records(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    model = quality.learn(docs, table(spark, folder, "labels").filter(~held_out()))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.encode(table(spark, folder, "documents"), ranks, decoded=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that state a licence, with the licences and the sentences that state them."""
    return licences.scan(table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and in which items'."""
    found = decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line, give or take two edits."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of shingles and the class of similar documents it is in."""
    return jaccard_join.link_documents(table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that another document has too."""
    return passage_dedup.repeated_passages(table(spark, folder, "documents"))


def source_vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of each language's sources lie apart, and which terms make the difference."""
    return source_divergence.divergence(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its near duplicates of the same label (cosine 0.98 or more) and their class."""
    return vector_links.link_vectors(table(spark, folder, "embeddings"))
