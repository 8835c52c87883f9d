"""Streaming jobs run over table archives until everything available is consumed.

Each job streams its input table as landed files (the same rows a broker, an
agent or a watched folder would deliver), runs the streaming query with an
available-now trigger under a new checkpoint, and returns a batch read of what
the query wrote. Live deployments start the same queries with their
processing-time triggers through the functions in ``streamtally.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from streamtally.functions.text import decode_utf8
from streamtally.operators import access_log as al
from streamtally.operators import clicks as ck
from streamtally.session import new_run_dir
from streamtally.sinks import snapshots
from streamtally.sources.files import AGENT_EVENT_SCHEMA, landed_text_lines
from streamtally.sources.tables import read_table, stream_table, table_path
from streamtally.sources.topics import ACCESS_LOG_TOPICS, RECORD_SCHEMA, archived_records
from streamtally.streaming import blacklist as bls
from streamtally.streaming import intake
from streamtally.streaming import words as ws
from streamtally.streaming.batches import read_batches
from streamtally.streaming.click_stats import ClickStats
from streamtally.streaming.trending import TrendingCourses

# Files taken into one micro-batch when a job drains an archive: a large archive
# is consumed as a sequence of bounded batches, never as one giant batch.
FILES_PER_BATCH = 256

LOG_TABLE = "log_records"
LINES_TABLE = "text_lines"
EVENTS_TABLE = "agent_events"
VISITORS_TABLE = "visitor_lines"
BLACKLIST_TABLE = "blocked_names"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_click_stats(spark: SparkSession, tables_dir: str, topics: str = ACCESS_LOG_TOPICS) -> ClickStats:
    """Run the click statistics stream over the archived topic records."""
    run = new_run_dir(spark, "click_stats")
    stats = ClickStats(spark, f"{run}/out")
    records = archived_records(spark, table_path(tables_dir, LOG_TABLE), topics,
                               max_files_per_trigger=FILES_PER_BATCH)
    _await(stats.start(records, f"{run}/checkpoint", interval=None))
    return stats


def click_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course counter table kept by the click statistics stream."""
    return run_click_stats(spark, tables_dir).course_counters()


def click_stats_referral_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral counter table kept by the same stream."""
    return run_click_stats(spark, tables_dir).referral_counters()


def click_stats_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the click statistics stream quarantined, with the reason, instead of failing."""
    return run_click_stats(spark, tables_dir).rejects()


def trending_courses(spark: SparkSession, tables_dir: str, topics: str = ACCESS_LOG_TOPICS) -> DataFrame:
    """Boards of the courses clicked most in the hour before, one every five minutes."""
    run = new_run_dir(spark, "trending_courses")
    trending = TrendingCourses(spark, f"{run}/out")
    records = archived_records(spark, table_path(tables_dir, LOG_TABLE), topics, max_files_per_trigger=FILES_PER_BATCH)
    _await(trending.start(records, f"{run}/checkpoint", interval=None))
    return trending.boards()


class _Stopped(Exception):
    """Raised inside a micro-batch to stop the stream there."""


def click_stream_restart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both click counters after the stream was stopped between its two counter writes and restarted.

    The log lands in two parts, cut at the median arrival of a referred click. The first part
    is processed as usual. In the second, the first batch with a referred click is stopped
    once its course counters are written; then the stream goes on from its checkpoint.
    Returns every counter as it was while the stream stood still, and at the end.
    """
    run = new_run_dir(spark, "click_stream_restart")
    log = read_table(spark, tables_dir, LOG_TABLE)
    arrival = F.unix_micros("timestamp")
    referred = al.click_keys(log).where(F.col("host") != "")
    median = referred.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    # Without any referred click, any cut and any batch will do.
    cut = median or log.agg(F.percentile_approx(arrival, 0.5)).first()[0] or 0
    stats, stopped_at = ClickStats(spark, f"{run}/out"), []

    def stop(batch_id: int, deltas: DataFrame) -> None:
        if median is None or not deltas.where(F.col("counter") == ck.REFERRAL_COUNTER).isEmpty():
            stopped_at.append(batch_id)
            raise _Stopped(f"stopped in batch {batch_id}")

    def process(between_writes=None) -> None:
        records = archived_records(spark, f"{run}/landed/*", max_files_per_trigger=FILES_PER_BATCH)
        _await(stats.start(records, f"{run}/checkpoint", interval=None, between_writes=between_writes))

    log.where(arrival < cut).write.parquet(f"{run}/landed/1")
    process()
    log.where(arrival >= cut).write.parquet(f"{run}/landed/2")
    try:
        process(stop)
    except StreamingQueryException:
        if not stopped_at:
            raise
    snapshots.publish(stats.store.totals(), f"{run}/at_stop")
    process()
    before = snapshots.read_latest(spark, f"{run}/at_stop").withColumnRenamed("click_count", "at_stop")
    return stats.store.totals().join(before, ["counter", "row_key"], "left").select(
        "counter", "row_key", F.coalesce("at_stop", F.lit(0)).cast("bigint").alias("count_at_stop"), "click_count")


def click_deltas_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course counter increments the stream applied per 30-second arrival interval."""
    return run_click_stats(spark, tables_dir).course_increments()


def referral_deltas_by_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral counter increments the stream applied per 30-second arrival interval."""
    return run_click_stats(spark, tables_dir).referral_increments()


def _lines_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    schema = read_table(spark, tables_dir, LINES_TABLE).schema
    return stream_table(spark, tables_dir, LINES_TABLE, schema, FILES_PER_BATCH)


def _interval_counts(spark: SparkSession, lines: DataFrame, time_col: str, name: str,
                     text_col: str = "value") -> DataFrame:
    run = new_run_dir(spark, name)
    _await(ws.start_interval_counts(lines, time_col, f"{run}/out", f"{run}/checkpoint",
                                    text_col=text_col, trigger=None, show=True))
    return ws.read_interval_counts(spark, f"{run}/out")


def network_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second batch of a text-line stream."""
    return _interval_counts(spark, _lines_stream(spark, tables_dir), "arrived", "network_word_count")


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second batch of landed-file lines kept as table rows.

    For a folder of real text files use ``folder_word_count``, which batches each
    file by its landing (modification) time.
    """
    return _interval_counts(spark, _lines_stream(spark, tables_dir), "arrived", "file_word_count")


def folder_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 5-second batch of the lines of text files landing in ``folder``.

    A file's batch is the interval holding its landing (modification) time.
    """
    with intake.few_listing_tasks(spark):
        return _interval_counts(spark, landed_text_lines(spark, folder), "landed", "folder_word_count")


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second batch of topic record values."""
    records = archived_records(spark, table_path(tables_dir, LOG_TABLE), ACCESS_LOG_TOPICS,
                               max_files_per_trigger=FILES_PER_BATCH)
    lines = intake.topic_intake(records).select(
        "timestamp", decode_utf8(F.col("value")).alias("line"))
    return _interval_counts(spark, lines, "timestamp", "topic_word_count", text_col="line")


def agent_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second batch of agent event bodies."""
    events = stream_table(spark, tables_dir, EVENTS_TABLE, AGENT_EVENT_SCHEMA, FILES_PER_BATCH)
    return _interval_counts(spark, intake.event_bodies(events), "landed", "agent_word_count", text_col="text")


def word_count_to_database(spark: SparkSession, tables_dir: str, jdbc: dict | None = None) -> DataFrame:
    """Rows (word, wordcount) appended per 5-second batch; the table after the stream.

    With ``jdbc`` settings the rows go to that relational table and the result is
    read back from it; without them they go to a Parquet table.
    """
    run = new_run_dir(spark, "word_count_to_database")
    rows = ws.IntervalRows(spark, f"{run}/intervals", ws.table_writer(f"{run}/out", jdbc))
    _await(ws.start_interval_rows_append(_lines_stream(spark, tables_dir), "arrived", rows, f"{run}/checkpoint", trigger=None))
    rows.finish()
    if jdbc:
        return spark.read.jdbc(jdbc["url"], jdbc["table"], properties=dict(jdbc.get("properties") or {}))
    return read_batches(spark, f"{run}/out", "word string, wordcount bigint, batch_id bigint").select(
        "word", "wordcount")


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running count of every word of the stream."""
    run = new_run_dir(spark, "running_word_count")
    _await(ws.start_running_totals(_lines_stream(spark, tables_dir), f"{run}/totals",
                                   f"{run}/checkpoint", trigger=None))
    return ws.read_running_totals(spark, f"{run}/totals")


def running_word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second batch, the words seen in it with their new running totals."""
    run = new_run_dir(spark, "running_word_count_updates")
    updates = ws.RunningUpdates(spark, f"{run}/out")
    _await(ws.start_running_updates(_lines_stream(spark, tables_dir), "arrived", updates, f"{run}/checkpoint", trigger=None))
    return updates.read()


def sql_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second batch, word counts by SQL over the batch's view ``words``."""
    run = new_run_dir(spark, "sql_word_count")
    _await(ws.start_sql_interval_counts(_lines_stream(spark, tables_dir), "arrived", f"{run}/out",
                                        f"{run}/checkpoint", trigger=None, show=True))
    return ws.read_sql_interval_counts(spark, f"{run}/out")


def blacklist_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed visitor lines whose name is not blocked."""
    run = new_run_dir(spark, "blacklist_filter_job")
    schema = read_table(spark, tables_dir, VISITORS_TABLE).schema
    lines = stream_table(spark, tables_dir, VISITORS_TABLE, schema, FILES_PER_BATCH)
    _await(bls.start_blacklist_filter(lines, read_table(spark, tables_dir, BLACKLIST_TABLE),
                                      f"{run}/kept", f"{run}/rejects", f"{run}/checkpoint", trigger=None,
                                      show=True))
    return bls.read_kept(spark, f"{run}/kept")


def topic_intake(spark: SparkSession, tables_dir: str, topics: str = ACCESS_LOG_TOPICS) -> DataFrame:
    """Each record of the subscribed topics once, with the broker's schema."""
    run = new_run_dir(spark, "topic_intake")
    records = archived_records(spark, table_path(tables_dir, LOG_TABLE), topics,
                               max_files_per_trigger=FILES_PER_BATCH)
    _await(intake.start_file_sink(intake.topic_intake(records), f"{run}/out", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/out", RECORD_SCHEMA).select(
        "topic", "partition", "offset", "key", "value", "timestamp")


def agent_event_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed agent event with the declared envelope schema."""
    run = new_run_dir(spark, "agent_event_intake")
    events = stream_table(spark, tables_dir, EVENTS_TABLE, AGENT_EVENT_SCHEMA, FILES_PER_BATCH)
    _await(intake.start_file_sink(events, f"{run}/out", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/out", AGENT_EVENT_SCHEMA).select("headers", "body", "landed")


def publish_clean_clicks(spark: SparkSession, tables_dir: str, brokers: str | None = None,
                         topic: str = "course-clicks-clean") -> DataFrame:
    """Each clean click's line as a keyless message; the published values.

    With ``brokers`` the messages go to ``topic``; without, to a Parquet outbox.
    """
    run = new_run_dir(spark, "publish_clean_clicks")
    records = archived_records(spark, table_path(tables_dir, LOG_TABLE), max_files_per_trigger=FILES_PER_BATCH)
    _await(intake.start_publish_clicks(records, f"{run}/checkpoint", brokers=brokers, topic=topic,
                                       outbox=f"{run}/outbox", trigger=None))
    if brokers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
                .option("subscribe", topic).load().select(F.col("value").cast("string")))
    return read_batches(spark, f"{run}/outbox", "key binary, value string").select("value")


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the first ten lines of each micro-batch of the text stream; the printed rows."""
    run = new_run_dir(spark, "batch_preview")
    _await(intake.start_preview(_lines_stream(spark, tables_dir), f"{run}/checkpoint", trigger=None,
                                keep_path=f"{run}/shown"))
    schema = read_table(spark, tables_dir, LINES_TABLE).schema.add("batch_id", "long")
    return read_batches(spark, f"{run}/shown", schema)
