"""Streams that land their input as tables: topic records, agent events, file lines,
cleaned clicks for publishing, and a console preview of any stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.text import decode_utf8, strip_control
from streamtally.operators import access_log as al
from streamtally.session import RECOMMENDED_CONF
from streamtally.sinks import topics as topic_sink
from streamtally.sinks.console import show_batch
from streamtally.sources.files import BATCH_BYTES
from streamtally.sources.topics import RECORD_KEY
from streamtally.streaming import runner
from streamtally.streaming.batches import overwrite_batch, stored_batch
from streamtally.streaming.click_stats import drop_redeliveries

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """While inside, streams look up the files of a micro-batch in a bounded number of tasks, not in one for each file."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, RECOMMENDED_CONF[LISTING_TASKS])
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def start_file_sink(stream: DataFrame, out_path: str, checkpoint: str, trigger: str | None = None,
                    partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append a stream to Parquet files, exactly once through the file sink's log."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", out_path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return runner.start(writer, checkpoint, trigger)


def topic_intake(records: DataFrame, repeats: bool = True) -> DataFrame:
    """Records with the broker's schema, each (topic, partition, offset) once."""
    return drop_redeliveries(records, repeats).select(*RECORD_KEY, "key", "value", "timestamp")


def event_bodies(events: DataFrame) -> DataFrame:
    """Agent events as trimmed UTF-8 body text with the landing time; headers dropped."""
    return events.select("landed", strip_control(decode_utf8(F.col("body"))).alias("text"))


def landed_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files landing anywhere under ``folder``, each with its file and split.

    Lines end at line feeds only, so carriage returns and other white space stay part of
    the line, and a final line feed does not make an extra empty line. Each file is read once
    (tracked in the checkpoint); files present before the start are read too. A micro-batch
    takes files up to ``BATCH_BYTES`` in all, so that many small files need few batches, or
    up to a stated number of files.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
            .option(*limit).load(folder)
            .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split")))


def numbered_lines(lines: DataFrame, root: str) -> DataFrame:
    """(file_name, line_no, value) of a micro-batch of ``landed_file_stream``, numbered from 1 in each file.

    A large file is read in splits by several tasks. Within a split the rows come in order;
    the lines of the splits before it are counted and added, so no file passes through one task.
    ``lines`` must be persisted, with ``place`` from ``monotonically_increasing_id``.
    """
    before = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines")).select(
        "path", "split", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    relative = F.regexp_extract(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "\\Q" + root.strip("/") + "\\E/(.*)$", 1)
    return lines.join(splits, ["path", "split"]).select(
        relative.alias("file_name"), (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "value")


def start_landed_lines(spark: SparkSession, folder: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
                       trigger: str | None = None) -> StreamingQuery:
    """Store the numbered lines of text files as they land in ``folder``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        placed = batch.withColumn("place", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_batch(numbered_lines(placed, folder), out_path, batch_id)
        finally:
            placed.unpersist()

    return runner.start_per_batch(landed_file_stream(spark, folder, max_files_per_trigger), per_batch, checkpoint, trigger)


def clean_click_messages(records: DataFrame) -> DataFrame:
    """Keyless messages holding each clean click's decoded line, unchanged."""
    classified = al.classify(records)
    return topic_sink.as_messages(al.only(classified, ["line"], al.is_click(classified)), "line")


def start_publish_clicks(records: DataFrame, checkpoint: str, brokers: str | None = None,
                         topic: str | None = None, outbox: str | None = None,
                         trigger: str | None = "30 seconds", repeats: bool = True) -> StreamingQuery:
    """Publish each clean click to a broker topic (acks from all replicas).

    Without brokers, the messages go to a Parquet outbox with the same (key,
    value) columns, for a later relay or for inspection.
    """
    messages = clean_click_messages(drop_redeliveries(records, repeats))
    if brokers:
        return runner.start(topic_sink.publish_stream(messages, brokers, topic, checkpoint),
                            checkpoint, trigger)
    return start_file_sink(messages, outbox, checkpoint, trigger)


def start_preview(stream: DataFrame, checkpoint: str, rows: int = 10, trigger: str | None = "5 seconds",
                  keep_path: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` records of every micro-batch.

    With ``keep_path`` the printed rows are also stored per batch, so a preview
    can be looked at again later.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        if keep_path:
            overwrite_batch(head, keep_path, batch_id)
            show_batch(stored_batch(head, keep_path, batch_id), f"batch {batch_id}", rows)
        else:
            show_batch(head, f"batch {batch_id}", rows)

    return runner.start_per_batch(stream, per_batch, checkpoint, trigger)
