"""Starting stream writers with a trigger and a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """A processing-time trigger every ``interval``; None drains what is available and stops."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def start(writer: DataStreamWriter, checkpoint: str, interval: str | None,
          name: str | None = None) -> StreamingQuery:
    """Start a writer with its checkpoint folder and trigger."""
    writer = with_trigger(writer.option("checkpointLocation", checkpoint), interval)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_per_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                    interval: str | None = "5 seconds", name: str | None = None) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch of ``stream``.

    This is a processing-time batch: each trigger hands
    over what arrived since the last one. ``process`` should write by batch id
    (see ``streaming.batches``) so that a replayed batch replaces its own rows.
    """
    return start(stream.writeStream.foreachBatch(process), checkpoint, interval, name)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; raises if the query failed."""
    query = start(writer, checkpoint, None, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
