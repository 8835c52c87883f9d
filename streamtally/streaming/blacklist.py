"""Blacklist filtering of a stream of 'yyyyMMdd,name' lines against a static list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import blacklist as bl
from streamtally.sinks.console import show_batch
from streamtally.streaming import runner
from streamtally.streaming.batches import overwrite_batch, read_batches, stored_batch

TRIGGER = "5 seconds"


def start_blacklist_filter(lines: DataFrame, blacklist: DataFrame, out_path: str, rejects_path: str,
                           checkpoint: str, keep: tuple[str, ...] = ("line_id", "value"),
                           trigger: str | None = TRIGGER, show: bool = False) -> StreamingQuery:
    """Pass on the lines whose name is not blocked; quarantine lines without a name.

    The blocked names are read and de-duplicated once, then joined with every
    micro-batch; adaptive execution broadcasts them when they are small.
    """
    names = bl.blocked_names(blacklist).cache()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = bl.key_by_field(batch)
        kept = keyed.join(names, "name", "left_anti").select(*keep)
        overwrite_batch(kept, out_path, batch_id)
        overwrite_batch(bl.rejected_lines(batch).select(*keep), rejects_path, batch_id)
        if show:
            show_batch(stored_batch(kept, out_path, batch_id), f"batch {batch_id}")

    return runner.start_per_batch(lines, per_batch, checkpoint, trigger)


LINE_SCHEMA = "line_id bigint, value string, batch_id bigint"


def read_kept(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines the filter passed on: (line_id, value)."""
    return read_batches(spark, out_path, LINE_SCHEMA).select("line_id", "value")


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Lines the filter quarantined: (line_id, value)."""
    return read_batches(spark, rejects_path, LINE_SCHEMA).select("line_id", "value")
