"""Stream laws: results do not depend on how the input is cut into batches, on
restarts from the checkpoint, or on replayed batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtally.operators import clicks as ck
from streamtally.plans import stream_jobs
from streamtally.sources.tables import read_table
from streamtally.sources.topics import archived_records
from streamtally.streaming import trending
from streamtally.streaming.click_stats import ClickStats
from streamtally.streaming.seen_offsets import BLOCK_OFFSETS, SeenOffsets


def land(df, folder, pieces, order_col):
    """Write ``df`` as ``pieces`` files ordered by ``order_col``, one sub-folder per piece."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for piece in range(1, pieces + 1):
        ranked.where(F.col("_piece") == piece).drop("_piece").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{piece:03d}"))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_click_stream_equals_batch_across_batches_and_restart(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "log_records")
    staged = f"{scratch}/staged"
    land(log, staged, 4, F.struct("topic", "partition", "offset"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    stats = ClickStats(spark, f"{scratch}/out")
    for phase in ([1, 2], [3, 4]):
        for piece in phase:
            os.rename(f"{staged}/part-{piece:03d}", f"{landing}/part-{piece:03d}")
        records = archived_records(spark, f"{landing}/*", max_files_per_trigger=1)
        query = stats.start(records, f"{scratch}/checkpoint", interval=None)
        query.awaitTermination()
        assert query.exception() is None
    batch_course = ck.daily_course_clicks(log)
    assert rows(stats.course_counters(), "row_key", "click_count") == rows(batch_course, "row_key", "click_count")
    assert rows(stats.referral_counters(), "row_key", "click_count") == \
        rows(ck.daily_referral_clicks(log), "row_key", "click_count")
    assert rows(stats.course_increments(), "batch_start", "day", "course_id", "delta") == \
        rows(ck.click_deltas_by_interval(log), "batch_start", "day", "course_id", "delta")
    assert stats.rejects().count() > 0


def test_replayed_batch_and_failure_during_the_write(spark, sf0001, scratch, monkeypatch):
    log = read_table(spark, sf0001, "log_records").dropDuplicates(["topic", "partition", "offset"])
    stats = ClickStats(spark, f"{scratch}/out")
    original = stats.store.write_counters
    calls = {"n": 0}

    def failing(deltas, writer, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure after the rejects were written")
        return original(deltas, writer, batch_id)

    monkeypatch.setattr(stats.store, "write_counters", failing)
    with pytest.raises(RuntimeError):
        stats.process_batch(log, 0)
    stats.process_batch(log, 0)
    stats.process_batch(log, 0)
    assert rows(stats.course_counters(), "row_key", "click_count") == \
        rows(ck.daily_course_clicks(log), "row_key", "click_count")
    assert rows(stats.referral_counters(), "row_key", "click_count") == \
        rows(ck.daily_referral_clicks(log), "row_key", "click_count")


def test_boards_renew_while_the_stream_runs_and_do_not_depend_on_its_batches(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "log_records")
    land(log, f"{scratch}/staged", 3, F.desc("timestamp"))
    os.makedirs(f"{scratch}/landing")
    whole, parts = trending.TrendingCourses(spark, f"{scratch}/whole"), trending.TrendingCourses(spark, f"{scratch}/parts")
    whole.add(log, 0)
    seen = []
    for phase in ([1], [2, 3]):
        for piece in phase:
            os.rename(f"{scratch}/staged/part-{piece:03d}", f"{scratch}/landing/part-{piece:03d}")
        records = archived_records(spark, f"{scratch}/landing/*", max_files_per_trigger=1)
        parts.start(records, f"{scratch}/checkpoint", interval=None).awaitTermination()
        seen.append(parts.boards().count())
    columns = ("board_time", "place", "course_id", "clicks")
    assert rows(parts.boards(), *columns) == rows(whole.boards(), *columns)
    assert 0 < seen[0] < seen[1]
    whole.add(log, 1)
    assert rows(parts.boards(), *columns) == rows(whole.boards(), *columns)


def test_topic_intake_each_record_once_across_restarts(spark, sf0001, scratch):
    from streamtally.streaming import intake
    log = read_table(spark, sf0001, "log_records")
    staged = f"{scratch}/staged"
    land(log, staged, 3, F.struct("topic", "partition", "offset"))
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for phase in ([1], [2, 3]):
        for piece in phase:
            os.rename(f"{staged}/part-{piece:03d}", f"{landing}/part-{piece:03d}")
        records = archived_records(spark, f"{landing}/*", max_files_per_trigger=1)
        query = intake.start_file_sink(intake.topic_intake(records), f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    expected = log.dropDuplicates(["topic", "partition", "offset"])
    assert out.count() == expected.count()
    assert rows(out, "topic", "partition", "offset") == rows(expected, "topic", "partition", "offset")


def test_clean_log_has_no_rejects(spark, sf0001, scratch):
    clean = read_table(spark, sf0001, "log_records").where("topic = 'course-access'").limit(1).withColumn(
        "value", F.encode(F.lit('1.1.1.1\t2026-05-01 10:00:00\t"GET /class/1.html HTTP/1.1"\t200\t-'), "UTF-8"))
    stats = ClickStats(spark, f"{scratch}/out")
    stats.process_batch(clean, 0)
    assert stats.rejects().count() == 0 and stats.course_counters().count() == 1


def test_strict_click_batch_refuses_rejects(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "log_records")
    stats = ClickStats(spark, f"{scratch}/out")
    with pytest.raises(ValueError):
        stats.process_batch(log, 0, strict=True)


def test_landed_lines_keep_carriage_returns(spark, scratch):
    from streamtally.streaming import intake
    folder = f"{scratch}/landing"
    os.makedirs(f"{folder}/day")
    # Made-up file contents for the test.
    with open(f"{folder}/day/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("x y\r\n\n  z\t\n")
    with open(f"{folder}/b.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("last line without newline")
    intake.start_landed_lines(spark, folder, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1).awaitTermination()
    got = rows(spark.read.parquet(f"{scratch}/out"), "file_name", "line_no", "value")
    assert got == [("b.txt", 1, "last line without newline"), ("day/a.txt", 1, "x y\r"),
                   ("day/a.txt", 2, ""), ("day/a.txt", 3, "  z\t")]


def test_many_small_files_need_few_micro_batches(spark, scratch):
    from streamtally.streaming import intake
    os.makedirs(f"{scratch}/landing")
    for i in range(250):
        with open(f"{scratch}/landing/{i}", "w", encoding="utf-8") as fh:
            fh.write(f"line {i}\n")
    with intake.few_listing_tasks(spark):
        intake.start_landed_lines(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 250
    assert [n for n in os.listdir(f"{scratch}/ck/commits") if n.isdigit()] == ["0"]


def test_lines_of_files_in_many_splits_are_numbered(spark, scratch):
    from streamtally.streaming import intake
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    lines = {name: [f"{name} {'x' * (i % 7)}" if i % 5 else "" for i in range(size)] for name, size in (("a b+c%.txt", 300), ("d", 40))}
    for name, content in lines.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    intake.start_landed_lines(session, folder, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    found = rows(spark.read.parquet(f"{scratch}/out"), "file_name", "line_no", "value")
    assert found == sorted((name, i, line) for name, content in lines.items() for i, line in enumerate(content, 1))


def test_click_counters_read_the_same_after_compaction(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "log_records")
    stats = ClickStats(spark, f"{scratch}/out")
    query = stats.start(archived_records(spark, table_path_of(sf0001)), f"{scratch}/checkpoint", interval=None)
    query.awaitTermination()
    before = rows(stats.referral_counters(), "row_key", "day", "host", "course_id", "click_count")
    stats.compact(f"{scratch}/checkpoint")
    assert rows(stats.referral_counters(), "row_key", "day", "host", "course_id", "click_count") == before
    assert rows(stats.course_counters(), "row_key", "day", "course_id", "click_count") == \
        rows(ck.daily_course_clicks(log), "row_key", "day", "course_id", "click_count")


def table_path_of(tables_dir):
    from streamtally.sources.tables import table_path
    return table_path(tables_dir, "log_records")


def test_seen_offsets_keep_first_deliveries_in_few_ranges(spark, scratch):
    seen = SeenOffsets(spark, f"{scratch}/seen")

    def deliver(batch_id, *offsets):
        batch = spark.createDataFrame([("t", 0, o, f"v{o}") for o in offsets], "topic string, partition int, offset long, value string")
        found = [r.offset for r in seen.first_deliveries(batch, batch_id).collect()]
        seen.add(batch, batch_id)
        return sorted(found), seen.ranges().count()

    assert deliver(0, 5, 3, 3, 4) == ([3, 4, 5], 1)
    assert deliver(1, 9, 4, 0, 9) == ([0, 9], 3)
    # The same batch again, as after a failure, decides as before.
    assert deliver(1, 9, 4, 0, 9) == ([0, 9], 3)
    assert deliver(2, *range(9)) == ([1, 2, 6, 7, 8], 1)
    # An unbroken log stays one range, however long it grows.
    assert deliver(3, *range(10, 3000)) == (list(range(10, 3000)), 1)
    assert deliver(4, 2999, BLOCK_OFFSETS, BLOCK_OFFSETS - 1) == ([BLOCK_OFFSETS - 1, BLOCK_OFFSETS], 3)


def test_counters_are_exact_after_a_stop_between_their_writes(spark, sf0001):
    log = read_table(spark, sf0001, "log_records")
    found = stream_jobs.click_stream_restart_totals(spark, sf0001).cache()
    assert rows(found, "counter", "row_key", "click_count") == rows(ck.both_counter_tables(log), "counter", "row_key", "click_count")
    assert found.where("count_at_stop > click_count").count() == 0
    sums = {r.counter: (r.a, r.b) for r in found.groupBy("counter").agg(F.sum("count_at_stop").alias("a"), F.sum("click_count").alias("b")).collect()}
    # The stopped batch was the last: its course counters were written, its referral counters were not.
    assert sums[ck.COURSE_COUNTER][0] == sums[ck.COURSE_COUNTER][1]
    assert 0 < sums[ck.REFERRAL_COUNTER][0] < sums[ck.REFERRAL_COUNTER][1]
