"""Visits: a client's course clicks, cut where the client paused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.access_log import epoch_millis
from streamtally.operators import access_log as al
from streamtally.sources.topics import RECORD_KEY

SLICE_SECONDS = 3600


def _last_start(starts: Column, first: Column, window) -> Column:
    """``first`` of the latest row so far at which ``starts`` holds."""
    return F.last(F.when(starts, first), ignorenulls=True).over(window)


def client_visits(records: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: client, first and last click, clicks, distinct courses, first course and referring host.

    A pause of ``gap_seconds`` or more begins a new visit. Each hour of a client is cut into
    parts by itself, so a client that sends a large share of all clicks is spread over many
    tasks. Only the first part of an hour can go on with an earlier visit; those that do
    are found from the parts alone and take over that visit. A visit is named by its first click.
    """
    classified = al.with_click_keys(al.classify(records)).withColumn(
        "at", (epoch_millis(F.col("time")) / 1000).cast("long")).withColumn("hour", F.floor(F.col("at") / SLICE_SECONDS))
    hour = Window.partitionBy("ip", "hour").orderBy("at", *RECORD_KEY, "course_id", "host")
    clicks = al.keep_distinct(classified, ["ip", "hour", "at", "course_id", "host"], al.is_click(classified), hour)
    # Every click has both. Said here, it holds for both sides of the join below, which then share one parse of the log.
    clicks = clicks.where(F.col("ip").isNotNull() & F.col("hour").isNotNull())

    def paused(before: Column, after: Column) -> Column:
        """True between two visits, and where the hour has no click before or after."""
        return F.coalesce((after > before) & (after - before >= gap_seconds), F.lit(True))

    at = F.col("at")
    parts = (clicks.withColumns({"starts": paused(F.lag("at").over(hour), at), "ends": paused(at, F.lead("at").over(hour))})
             .withColumn("part", _last_start(F.col("starts"), F.struct("at", "course_id", "host"), hour)))

    client = Window.partitionBy("ip").orderBy("start")
    spans = parts.where("ends").select("ip", "hour", "part", F.col("part.at").alias("start"), F.col("at").alias("end"))
    rest = F.col("start") - F.coalesce(F.lag("end").over(client), F.col("start") - gap_seconds)
    continued = (spans.withColumn("starts", rest >= gap_seconds)
                 .withColumn("visit", _last_start(F.col("starts"), F.col("part"), client))
                 .where(~F.col("starts")).select("ip", "hour", "start", "visit"))

    visit = F.when(F.col("part.at") == F.col("start"), F.col("visit")).otherwise(F.col("part"))
    courses = parts.join(continued.hint("merge"), ["ip", "hour"], "left").groupBy("ip", visit.alias("visit"), "course_id").agg(
        F.max("at").alias("end"), F.count("*").alias("clicks"))
    return courses.groupBy("ip", "visit").agg(
        F.max("end").alias("end"), F.sum("clicks").alias("clicks"), F.count("*").alias("courses")).select(
        "ip", F.timestamp_seconds("visit.at").alias("visit_start"), F.timestamp_seconds("end").alias("visit_end"), "clicks",
        "courses", F.col("visit.course_id").alias("entry_course_id"), F.col("visit.host").alias("entry_host"))
