"""Exact duplicates by whole content, safe when one text fills much of the table.

Texts are combined in three stages: within each input task (Spark's partial
aggregation), then per content and salt, so that a text with very many copies meets
in several tasks, then over the few salt winners of each content. The digest only
spreads the rows; every stage groups by the full text beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; a null is empty.

    The pattern passes over single spaces, which are most of the runs.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", salts: int = SALTS) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``df``.

    Texts are equal when they are identical after ``one_spaced``. ``keep_id`` is the
    smallest key among equal texts and ``kept`` marks the row that bears it.
    Rows are told apart by key alone: of rows with equal texts and the same key all
    are returned, alike. Null and empty texts form one group. Other columns are
    ignored; an empty table gives an empty one.
    """
    narrow = df.select(F.col(f"`{key}`").alias("id"), one_spaced(F.col(f"`{text}`")).alias("content"))
    hashed = narrow.withColumn("digest", F.sha2("content", 256))
    salted = hashed.groupBy("digest", "content", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")).agg(
        F.min("id").alias("first"), F.count("*").alias("n"))
    groups = salted.groupBy("digest", "content").agg(F.min("first").alias("keep_id"), F.sum("n").alias("group_size"))
    # Each digest has one content, as the grouping has just compared them whole. Two
    # would be a SHA-256 collision, which stops the job instead of merging the texts.
    by_digest = groups.groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("contents"))
    checked = by_digest.select("digest", "keep_id", F.when(F.col("contents") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.concat(F.lit("two texts share the digest "), "digest")).cast("long")).alias("group_size"))
    return hashed.select("id", "digest").join(checked, "digest").select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
