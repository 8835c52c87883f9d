"""Printing batches for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(stream: DataFrame, rows: int = 10, checkpoint: str | None = None,
            trigger_seconds: int = 5, output_mode: str = "append") -> StreamingQuery:
    """Print the first ``rows`` records of each micro-batch of any stream to the console."""
    writer = (stream.writeStream.format("console").outputMode(output_mode)
              .option("numRows", rows).option("truncate", "false")
              .trigger(processingTime=f"{trigger_seconds} seconds"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def show_batch(batch: DataFrame, batch_time, rows: int = 20, span: tuple | None = None) -> None:
    """Print a banner with the batch time, then up to ``rows`` rows of the batch.

    With ``span`` the banner also gives the first and last interval the batch covers,
    (None, None) for a batch without rows.
    """
    label = str(batch_time)
    if span is not None:
        first, last = span
        label = f"{first} .. {last} ({batch_time})" if first is not None else label
    print("-" * 41)
    print(f"Time: {label}")
    print("-" * 41)
    batch.show(rows, truncate=False)
