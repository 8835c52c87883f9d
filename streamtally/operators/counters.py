"""Retry-safe counters built from per-batch deltas.

A writer sends each batch of deltas under its own (writer, batch_id). A batch may
be delivered again, row for row; counting each (writer, batch_id, counter,
row_key) once makes the totals immune to such replays. Totals are 64-bit sums.

De-duplication and summing are two aggregations: the first is keyed by the batch
and spreads evenly, the second combines map-side, so a hot key that appears in
most batches is pre-summed in every task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_KEY = ["writer", "batch_id"]
DELTA_KEY = ["writer", "batch_id", "counter", "row_key"]


def distinct_deltas(increments: DataFrame) -> DataFrame:
    """One delta per (writer, batch_id, counter, row_key); replayed copies dropped."""
    return increments.groupBy(*DELTA_KEY).agg(F.first("delta").alias("delta"))


def counter_totals(increments: DataFrame) -> DataFrame:
    """Total per (counter, row_key), each batch counted once."""
    return (distinct_deltas(increments).groupBy("counter", "row_key")
            .agg(F.sum("delta").cast("bigint").alias("click_count")))


def compacted_totals(increments: DataFrame) -> DataFrame:
    """Totals plus the number of distinct batches that touched each key."""
    return (distinct_deltas(increments).groupBy("counter", "row_key")
            .agg(F.sum("delta").cast("bigint").alias("click_count"),
                 F.count(F.lit(1)).alias("batches")))


def lookup(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Answer each request with the total of the exactly equal (counter, row_key), else 0.

    Repeated requests each keep their own row; null keys and unknown counters
    give 0. A key requested very often is split by adaptive skew-join handling.
    """
    return (requests.join(totals, ["counter", "row_key"], "left")
            .select("lookup_id", "counter", "row_key",
                    F.coalesce(F.col("click_count"), F.lit(0)).cast("bigint").alias("click_count")))


def prefix_scan(totals: DataFrame, prefix: str) -> DataFrame:
    """Rows whose row_key starts with ``prefix`` character for character.

    ``startswith`` treats '_' and '%' literally (unlike LIKE) and reaches the
    Parquet scan as a pushed filter.
    """
    return totals.where(F.col("row_key").startswith(prefix))


def replay_audit(increments: DataFrame) -> DataFrame:
    """Batches delivered more than once: most rows of one key, and distinct keys, per batch."""
    per_key = increments.groupBy(*DELTA_KEY).agg(F.count(F.lit(1)).alias("rows"))
    return (per_key.groupBy(*BATCH_KEY)
            .agg(F.max("rows").alias("deliveries"), F.count(F.lit(1)).alias("keys"))
            .where(F.col("deliveries") >= 2))


def merge_totals(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Existing totals plus new counts per (counter, row_key), a missing side counting 0."""
    return (existing.select("counter", "row_key", F.col("click_count").alias("_old"))
            .join(new_counts.select("counter", "row_key", F.col("click_count").alias("_new")),
                  ["counter", "row_key"], "full")
            .select("counter", "row_key",
                    (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
                    .cast("bigint").alias("click_count")))
