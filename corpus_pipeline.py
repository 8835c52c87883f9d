"""Cleaning and packing of a text corpus, stage by stage.

Each stage reads what its predecessor kept and returns the columns of ``documents``;
the last returns the packed pieces. Stages that judge rows name them by their place in
the Parquet files, since a ``doc_id`` may be null or occur more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm import language_id, line_dedup, packing, quality, queries, simhash
from streamtally.llm.byte_bpe import read_ranks
from streamtally.session import new_run_dir
from streamtally.sources.tables import read_table


def with_place(docs: DataFrame) -> DataFrame:
    """Add ``place``: a name of the row in its Parquet file, in the order of ``doc_id``."""
    return docs.withColumn("place", F.struct(
        "doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is certain enough."""
    found = language_id.identify_language(docs, declared="lang", host="source")
    return found.where("accepted").select(docs.columns)


def sound_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    placed = with_place(docs)
    judged = quality.judge_quality(placed.select("place", "text", "lang", "source"))
    return placed.join(judged.where("kept").select("place"), "place", "left_semi").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; those left without text go."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.where(F.col("text").rlike(r"\S")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    placed = with_place(docs)
    groups = simhash.near_duplicates(placed, key="place", shingle_words=3, most_bits=2)
    stay = groups.where("place = component_id").select("place")
    return placed.join(stay, "place", "left_semi").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack(docs, read_ranks(queries.vocabulary_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", known_language),
    ("quality", sound_quality),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
