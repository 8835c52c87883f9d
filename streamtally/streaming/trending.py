"""A live board of the courses clicked most in the past hour, renewed every few minutes.

A click stands on every board that closes after its log time and after its arrival, as
long as the board's window reaches back to it. A late click thus changes no board that
had closed before it came. Each micro-batch stores its clicks per board and course, and
then the new places of the boards that it changes, so boards can be read at any time and
do not depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.access_log import epoch_millis
from streamtally.operators import access_log as al
from streamtally.sources.topics import RECORD_KEY
from streamtally.streaming import runner
from streamtally.streaming.batches import overwrite_batch, read_batches, stored_batch
from streamtally.streaming.seen_offsets import SeenOffsets


def board_clicks(clicks: DataFrame, window_seconds: int, step_seconds: int) -> DataFrame:
    """(board_time, course_id, clicks) from clicks with ``timestamp``, ``time`` and ``course_id``."""
    logged = F.floor(epoch_millis(F.col("time")) / 1000)
    arrived = F.floor(F.unix_micros("timestamp") / 1_000_000)
    first = (F.floor(F.greatest(logged, arrived) / step_seconds) + 1) * step_seconds
    last = F.floor((logged + window_seconds) / step_seconds) * step_seconds
    # Clicks that share their boards are counted before they are put on each.
    spans = clicks.select("course_id", first.alias("first"), last.alias("last")).where("first <= last").groupBy(
        "course_id", "first", "last").agg(F.count("*").alias("clicks"))
    boards = F.explode(F.sequence("first", "last", F.lit(step_seconds).cast("long")))
    return (spans.select(boards.alias("board"), "course_id", "clicks").groupBy("board", "course_id")
            .agg(F.sum("clicks").alias("clicks")).select(F.timestamp_seconds("board").alias("board_time"), "course_id", "clicks"))


class TrendingCourses:
    """Boards of the ``size`` most clicked courses, kept under one folder."""

    CLICKS = "board_time timestamp, course_id int, clicks bigint, batch_id bigint"
    PLACES = "board_time timestamp, place int, course_id int, clicks bigint, batch_id bigint"

    def __init__(self, spark: SparkSession, root: str, window_seconds: int = 3600, step_seconds: int = 300, size: int = 10):
        self.spark, self.root = spark, root.rstrip("/")
        self.window_seconds, self.step_seconds, self.size = window_seconds, step_seconds, size
        self.seen = SeenOffsets(spark, f"{self.root}/seen_offsets")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Count a micro-batch's clicks and renew the boards they stand on; a repeated batch changes nothing."""
        classified = al.classify(self.seen.first_deliveries(records, batch_id))
        parsed = classified.select(*RECORD_KEY, "timestamp", "time", "course_id", al.is_click(classified).alias("click")).persist()
        try:
            overwrite_batch(board_clicks(parsed.where("click"), self.window_seconds, self.step_seconds), f"{self.root}/clicks", batch_id)
            self._renew(batch_id)
            self.seen.add(parsed, batch_id)
        finally:
            parsed.unpersist()

    def _renew(self, batch_id: int) -> None:
        """Store the places of the boards that a batch's clicks stand on."""
        counts = read_batches(self.spark, f"{self.root}/clicks", self.CLICKS).where(F.col("batch_id") <= batch_id)
        changed = stored_batch(counts.drop("batch_id"), f"{self.root}/clicks", batch_id).select("board_time").distinct()
        first, last = changed.agg(F.min(F.unix_micros("board_time")), F.max(F.unix_micros("board_time"))).first()
        if first is None:
            return
        totals = (counts.where(F.col("board_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
                  .join(changed, "board_time", "left_semi").groupBy("board_time", "course_id").agg(F.sum("clicks").alias("clicks")))
        place = F.row_number().over(Window.partitionBy("board_time").orderBy(F.desc("clicks"), "course_id"))
        places = totals.withColumn("place", place).where(F.col("place") <= self.size)
        overwrite_batch(places.select("board_time", "place", "course_id", "clicks"), f"{self.root}/boards", batch_id)

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = "1 minute") -> StreamingQuery:
        """Keep the boards up to date with a stream of topic records."""
        return runner.start_per_batch(records, self.add, checkpoint, interval)

    def boards(self) -> DataFrame:
        """(board_time, place, course_id, clicks) of every board, as last renewed."""
        places = read_batches(self.spark, f"{self.root}/boards", self.PLACES)
        newest = places.groupBy("board_time").agg(F.max("batch_id").alias("batch_id"))
        return places.join(newest, ["board_time", "batch_id"]).select("board_time", "place", "course_id", "clicks")
