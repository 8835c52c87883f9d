"""The click statistics stream: access-log topic records to two counter tables.

Each micro-batch (every 30 seconds by default):

1. Redelivered copies are dropped by (topic, partition, offset), whenever they
   arrive, with ranges of seen offsets (``seen_offsets``). A broker subscription
   repeats no offset and can skip this.
2. Lines are parsed once and the parsed batch is persisted for the writes below.
3. Rejects are written with their reason (or, in strict mode, fail the batch).
4. Course clicks are counted per arrival interval, log day and course, and
   referred clicks per arrival interval, day, host and course, in one
   grouping-sets aggregate; one write job puts both into their counter tables'
   partitions of this batch.

Because every write replaces the partition of its batch id, re-running a batch
after a failure, wherever it stopped, leaves both tables exact. Offsets live in the checkpoint. Late clicks (old log days) simply add to
old days' counters; no watermark ever drops a click by its log time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.operators import access_log as al
from streamtally.operators import clicks as ck
from streamtally.sinks import files
from streamtally.sinks.counter_store import CounterStore
from streamtally.sources.topics import RECORD_KEY
from streamtally.streaming import runner
from streamtally.streaming.batches import overwrite_batch, read_batches
from streamtally.streaming.seen_offsets import SeenOffsets

DEFAULT_WRITER = "click_stats"

# Schemas of the stored tables, for reading a table no batch has written yet.
COURSE_DELTA_SCHEMA = ("row_key string, batch_start timestamp, day string, host string, course_id int, "
                       "delta bigint, writer string, batch_id bigint")
REFERRAL_DELTA_SCHEMA = COURSE_DELTA_SCHEMA
REJECT_SCHEMA = "topic string, partition int, offset bigint, line string, reason string"


def drop_redeliveries(records: DataFrame, repeats: bool = True) -> DataFrame:
    """Stream of records with redelivered copies removed, however late they come.

    The state keeps every (topic, partition, offset) seen, on disk and spread over the
    state partitions, so no first delivery is ever taken for late. ``repeats=False``
    skips the step: a broker subscription tracked by the query's checkpoint delivers
    each offset once, so only archives and relays that can repeat records need it.
    """
    return records.dropDuplicates(RECORD_KEY) if repeats else records


class ClickStats:
    """Output tables of the click statistics stream under one folder."""

    def __init__(self, spark: SparkSession, out_root: str, writer: str = DEFAULT_WRITER):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.writer = writer
        self.store = CounterStore(spark, f"{self.out_root}/counters")
        self.rejects_path = f"{self.out_root}/rejects"
        self.seen = SeenOffsets(spark, f"{self.out_root}/seen_offsets")

    def process_batch(self, batch: DataFrame, batch_id: int, strict: bool = False, repeats: bool = False,
                      between_writes: Callable[[int, DataFrame], None] | None = None) -> None:
        """Clean one micro-batch and write its rejects and counter increments."""
        if repeats:
            batch = self.seen.first_deliveries(batch, batch_id)
        classified = al.with_click_keys(al.classify(batch)).select(
            *RECORD_KEY, "timestamp", "line", "reject_reason", "course_id", "day", "host")
        classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if classified.isEmpty():
                return
            rejects = (classified.where(F.col("reject_reason").isNotNull())
                       .select(*RECORD_KEY, "line", F.col("reject_reason").alias("reason")))
            if strict:
                bad = rejects.limit(1).collect()
                if bad:
                    raise ValueError(f"malformed access-log record: {bad[0].asDict()}")
            overwrite_batch(rejects, self.rejects_path, batch_id, self.writer)
            keys = ck.with_batch_start(
                classified.where(F.col("reject_reason").isNull() & (F.col("course_id") != 0)))
            deltas = ck.batch_counter_deltas(keys)
            if between_writes is None:
                self.store.write_counters(deltas, self.writer, batch_id)
            else:
                self.store.write_counters(deltas.where(F.col("counter") == ck.COURSE_COUNTER), self.writer, batch_id)
                between_writes(batch_id, deltas)
                self.store.write_counters(deltas.where(F.col("counter") == ck.REFERRAL_COUNTER), self.writer, batch_id)
            if repeats:
                self.seen.add(classified, batch_id)
        finally:
            classified.unpersist()

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = ck.CLICK_BATCH_INTERVAL,
              strict: bool = False, repeats: bool = True,
              between_writes: Callable[[int, DataFrame], None] | None = None) -> StreamingQuery:
        """Start the stream over ``records`` (broker or archived topic records).

        Pass ``repeats=False`` for a broker subscription, which repeats no offset, to keep no
        ranges of seen offsets. ``between_writes`` is called with the batch id and its increments after the course
        counters of a batch are written and before its referral counters are, so that a restart
        from there can be rehearsed; without it one job writes both.
        """
        writer = records.writeStream.foreachBatch(
            lambda batch, batch_id: self.process_batch(batch, batch_id, strict, repeats, between_writes))
        return runner.start(writer, checkpoint, interval, name=None)

    def _deltas(self, counter: str, schema: str) -> DataFrame:
        if not files.exists(self.spark, self.store.table(counter)):
            return self.spark.createDataFrame([], schema)
        return self.store.deltas(counter)

    def _totals(self, counter: str) -> DataFrame:
        """Totals of one counter table: compacted snapshot plus newer batches."""
        if not files.exists(self.spark, self.store.table(counter)):
            return self.spark.createDataFrame([], "row_key string, click_count bigint")
        return self.store.totals().where(F.col("counter") == counter).select("row_key", "click_count")

    def course_counters(self) -> DataFrame:
        """Course counter table: (row_key, day, course_id, click_count).

        Keys are day (8 characters), '_' and the course number, so the typed
        columns are read back from the key.
        """
        totals = self._totals(ck.COURSE_COUNTER)
        return totals.select(
            "row_key", F.substring("row_key", 1, 8).alias("day"),
            F.substring_index("row_key", "_", -1).cast("int").alias("course_id"), "click_count")

    def referral_counters(self) -> DataFrame:
        """Referral counter table: (row_key, day, host, course_id, click_count).

        Keys are day (8 characters), '_', host, '_' and the course number; the host
        is what lies between, and may itself hold '_'.
        """
        totals = self._totals(ck.REFERRAL_COUNTER)
        return totals.select(
            "row_key", F.substring("row_key", 1, 8).alias("day"),
            F.regexp_extract("row_key", r"(?s)^.{8}_(.*)_[^_]*\z", 1).alias("host"),
            F.substring_index("row_key", "_", -1).cast("int").alias("course_id"), "click_count")

    def compact(self, checkpoint: str) -> str:
        """Roll the batches the stream's checkpoint has committed into a snapshot."""
        return self.store.compact(self.store.committed_marks(checkpoint, self.writer))

    def course_increments(self) -> DataFrame:
        """Course increments per arrival interval: (batch_start, day, course_id, delta)."""
        return (self._deltas(ck.COURSE_COUNTER, COURSE_DELTA_SCHEMA)
                .groupBy("batch_start", "day", "course_id")
                .agg(F.sum("delta").cast("bigint").alias("delta")))

    def referral_increments(self) -> DataFrame:
        """Referral increments per arrival interval: (batch_start, day, host, course_id, delta)."""
        return (self._deltas(ck.REFERRAL_COUNTER, REFERRAL_DELTA_SCHEMA)
                .groupBy("batch_start", "day", "host", "course_id")
                .agg(F.sum("delta").cast("bigint").alias("delta")))

    def rejects(self) -> DataFrame:
        """Quarantined records: (topic, partition, offset, line, reason)."""
        stored = read_batches(self.spark, self.rejects_path, f"{REJECT_SCHEMA}, writer string, batch_id bigint")
        return stored.select(*RECORD_KEY, "line", "reason")
