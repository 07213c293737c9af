"""The operators applied to a folder of tables.

Every job takes (spark, folder) and reads ``documents.parquet`` (``doc_id,
text, lang, source``), ``pages.parquet`` (``page_id, url, html``),
``labels.parquet`` or ``benchmark.parquet`` in that folder. Tokenizer files
are found through the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    decontamination, language, mixing, quality, ranked_search, repeats, sharding, simhash, token_counts, training_order,
    warc,
)
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import read_table

TOKEN_LIMIT = 2048
MIX_SHARDS = 8
HELD_OUT = 2


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources with weights 5, 2 and 1 takes, and for which of its shards."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    taken = F.col("first_pass") + F.col("second_pass")
    return mixing.mix(docs, shards=MIX_SHARDS).select(
        "doc.doc_id", "size", "source_size", "target", taken.alias("taken"), "pieces")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    return warc.archive_round_trip(read_table(spark, folder, "pages")).drop("payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "quality_score")


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of nearly equal size."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def materialize_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """A row for every token sequence in the binary shards written for training, in slot order within a shard."""
    shards = f"{new_work_dir(spark, 'training-order')}/shards"
    training_order.write_training_order(
        read_table(spark, folder, "documents"), shards, tokenizer_file("byte_bpe_50k.tiktoken"))
    return training_order.training_manifest(spark, shards)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 2,048 tokens."""
    counts = token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 35 words or more that occur elsewhere too."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.benchmark_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, by profiles learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT
    profiles = language.fit_profiles(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "lang_shares")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item's words best."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
