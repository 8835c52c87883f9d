"""Each corpus operator applied to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import (byte_bpe, exact_dedup, html_text, language_id, line_dedup, packing, quality, simhash, source_divergence,
                            token_counts, toxicity)
from streamtally.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")) \
        .drop("lang", "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_50k.tiktoken"))
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of all with its text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), byte_bpe.Merges(ranks))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest tells how well."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page, by one model.

    Documents have no address: their source is taken as the host, and they share one suffix.
    """
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"),
        F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))
    pages = language_id.page_evidence(read_table(spark, tables_dir, "pages")).select(
        F.lit(None).cast("long").alias("doc_id"), "page_id", "text", "declared", "host", "suffix")
    return language_id.identify_language(
        documents.unionByName(pages), declared="declared", host="host", suffix="suffix").drop("text")


def line_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its lines that repeat an earlier line of the corpus up to two edits."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.rows_with_repeats(documents).select(
        "row.doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "repeats")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source, its distance from each other one of its language and the terms that mark it."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, most_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``most_tokens``."""
    with open(vocabulary_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file.read())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > most_tokens).alias("over_limit"))
