"""Counter stores: replay safety, lookups, prefix scans, compaction, merges and cells."""

import os
import shutil

from pyspark.sql import functions as F

from streamtally.operators import cells
from streamtally.operators import counters as ops
from streamtally.sinks.counter_store import COMPACTED, CounterStore

SCHEMA = "writer string, batch_id long, counter string, row_key string, delta long"


def increments(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def totals_of(df):
    return {(r.counter, r.row_key): r.click_count for r in df.collect()}


def test_store_increments_and_replays(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    batch = spark.createDataFrame([("20181111_8", 8), ("20181111_9", 9), ("20190523_6", 666)],
                                  "row_key string, delta long")
    store.write_batch(batch, "course_clickcount", "w", 0)
    assert totals_of(store.totals()) == {("course_clickcount", "20181111_8"): 8,
                                         ("course_clickcount", "20181111_9"): 9,
                                         ("course_clickcount", "20190523_6"): 666}
    store.write_batch(batch, "course_clickcount", "w", 1)
    store.write_batch(batch, "course_clickcount", "w", 1)
    assert totals_of(store.totals())[("course_clickcount", "20190523_6")] == 1332
    assert totals_of(store.totals())[("course_clickcount", "20181111_8")] == 16


def test_totals_lookup_and_prefix(spark):
    rows = [("w", 0, "c", "20181111_8", 8), ("w", 0, "c", "20181111_88", 1), ("w", 0, "c", "20181112_8", 2),
            ("w", 1, "c", "20181111_8", 2 ** 40), ("w", 1, "c", "20181111_8", 2 ** 40),
            ("v", 0, "c", "20181111_8", 1)]
    totals = ops.counter_totals(increments(spark, rows))
    assert totals_of(totals) == {("c", "20181111_8"): 8 + 2 ** 40 + 1, ("c", "20181111_88"): 1,
                                 ("c", "20181112_8"): 2}
    scan = sorted(r.row_key for r in ops.prefix_scan(totals, "20181111_8").collect())
    assert scan == ["20181111_8", "20181111_88"]
    assert ops.prefix_scan(totals, "20181111%").count() == 0
    requests = spark.createDataFrame(
        [(1, "c", "20181111_88"), (2, "c", "20000101_1"), (3, "c", None), (4, "x", "20181111_8"),
         (5, "c", " 20181111_88"), (6, "c", "20181111_88")], "lookup_id long, counter string, row_key string")
    got = {r.lookup_id: r.click_count for r in ops.lookup(requests, totals).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1}
    audit = ops.replay_audit(increments(spark, rows)).collect()
    assert [(r.writer, r.batch_id, r.deliveries, r.keys) for r in audit] == [("w", 1, 2, 1)]


def test_compaction_keeps_totals_and_adds_later_batches(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    rows = [("w", 0, "a", "k1", 1), ("w", 1, "a", "k1", 2), ("w", 1, "a", "k1", 2), ("v", 0, "b", "k2", 5)]
    store.write_history(increments(spark, rows))
    before = totals_of(store.totals())
    store.compact()
    assert totals_of(store.totals()) == before == {("a", "k1"): 3, ("b", "k2"): 5}
    compacted = {(r.counter, r.row_key): (r.click_count, r.batches) for r in store.compacted().collect()}
    assert compacted == {("a", "k1"): (3, 2), ("b", "k2"): (5, 1)}
    store.write_batch(spark.createDataFrame([("k1", 10)], "row_key string, delta long"), "a", "w", 2)
    store.write_batch(spark.createDataFrame([("k1", 10)], "row_key string, delta long"), "a", "w", 2)
    assert totals_of(store.totals()) == {("a", "k1"): 13, ("b", "k2"): 5}


def test_compaction_rolls_up_only_committed(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    store.write_history(increments(spark, [("w", 0, "a", "k", 1), ("w", 1, "a", "k", 2)]))
    store.compact(committed=spark.createDataFrame([("w", 0)], "writer string, last_batch_id long"))
    assert totals_of(store.compacted().select("counter", "row_key", "click_count")) == {("a", "k"): 1}
    assert totals_of(store.totals()) == {("a", "k"): 3}


def test_batch_stored_between_compacted_ones_counts(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    store.write_history(increments(spark, [("w", 0, "a", "k", 1), ("w", 2, "a", "k", 1)]))
    store.compact()
    store.write_batch(spark.createDataFrame([("k", 10)], "row_key string, delta long"), "a", "w", 1)
    assert totals_of(store.totals()) == {("a", "k"): 12}
    store.compact()
    assert totals_of(store.totals()) == {("a", "k"): 12}


def test_merge_totals(spark):
    old = spark.createDataFrame([("c", "a", 1), ("c", "b", 2)], "counter string, row_key string, click_count long")
    new = spark.createDataFrame([("c", "b", 3), ("d", "a", 4)], "counter string, row_key string, click_count long")
    assert totals_of(ops.merge_totals(old, new)) == {("c", "a"): 1, ("c", "b"): 5, ("d", "a"): 4}


def test_latest_cell_wins_and_typed_counts(spark):
    puts = spark.createDataFrame(
        [(1, "20181111_88", "info", "click_count", "123"), (2, "20181111_88", "info", "click_count", "7"),
         (3, "20181111_88", "Info", "click_count", "9"), (4, "20181111_88", "info", "click_count ", "5"),
         (5, "r2", "info", "click_count", " 12"), (6, "r3", "info", "click_count", "12.0"),
         (7, "r4", "info", "click_count", ""), (8, "r5", "info", "click_count", "-3")],
        "seq long, row_key string, family string, qualifier string, value string")
    latest = {(r.row_key, r.family, r.qualifier): r.value for r in cells.latest_cells(puts).collect()}
    assert latest[("20181111_88", "info", "click_count")] == "7"
    assert len(latest) == 7
    typed = {r.row_key: (r.raw, r.click_count) for r in cells.typed_click_counts(puts).collect()}
    assert typed == {"20181111_88": ("7", 7), "r2": (" 12", None), "r3": ("12.0", None), "r4": ("", None),
                     "r5": ("-3", -3)}


def test_prefix_filter_reaches_the_scan(spark, scratch):
    rows = [("w", 0, "c", "20181111_8", 8)]
    increments(spark, rows).write.parquet(f"{scratch}/inc")
    df = ops.prefix_scan(ops.counter_totals(spark.read.parquet(f"{scratch}/inc")), "20181111")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(row_key,20181111)" in plan
    assert df.where(F.col("click_count") == 8).count() == 1


def test_merge_into_store_is_idempotent(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    store.write_history(increments(spark, [("w", 0, "a", "k", 5), ("w", 0, "a", "j", 1)]))
    new = spark.createDataFrame([("k", 2), ("n", 3)], "row_key string, delta long")
    for _ in range(2):
        store.write_batch(new, "a", "merge", 0)
    assert totals_of(store.totals()) == {("a", "k"): 7, ("a", "j"): 1, ("a", "n"): 3}


def test_cell_store_appends_and_reads_latest(spark, scratch):
    from streamtally.sinks.cell_store import CellStore
    store = CellStore(spark, f"{scratch}/cells")
    puts = spark.createDataFrame([(1, "r", "info", "click_count", "1"), (2, "r", "info", "click_count", "2")],
                                 "seq long, row_key string, family string, qualifier string, value string")
    store.put(puts)
    store.put(puts.where("seq = 1"))
    assert [(r.row_key, r.value) for r in store.cells().collect()] == [("r", "2")]
    assert [(r.raw, r.click_count) for r in store.click_counts().collect()] == [("2", 2)]


def test_totals_after_compaction_read_only_newer_batches(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    store.write_history(increments(spark, [("w", b, "a", "k", 1) for b in range(5)] + [("v", 0, "a", "k", 10)]))
    store.compact()
    store.write_batch(spark.createDataFrame([("k", 100)], "row_key string, delta long"), "a", "w", 5)
    store.write_batch(spark.createDataFrame([("k", 1000)], "row_key string, delta long"), "a", "u", 0)
    totals = store.totals()
    assert totals_of(totals) == {("a", "k"): 5 + 10 + 100 + 1000}
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "batch_id" in plan


def test_committed_marks_from_checkpoint(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    os.makedirs(f"{scratch}/ck/commits")
    for n in (0, 1, 2):
        open(f"{scratch}/ck/commits/{n}", "w").close()
    marks = store.committed_marks(f"{scratch}/ck", "click_stats").collect()
    assert [(r.writer, r.last_batch_id) for r in marks] == [("click_stats", 2)]


def test_numeric_looking_writer_names_stay_exact(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    store.write_history(increments(spark, [("007", 0, "a", "k", 1), ("7", 0, "a", "k", 2), ("007", 0, "a", "k", 1)]))
    writers = sorted(r.writer for r in store.all_deltas().select("writer").distinct().collect())
    assert writers == ["007", "7"]
    assert totals_of(store.totals()) == {("a", "k"): 3}
    store.compact()
    assert totals_of(store.totals()) == {("a", "k"): 3}


def test_compaction_builds_on_the_last_snapshot(spark, scratch):
    store = CounterStore(spark, f"{scratch}/old")
    store.write_history(increments(spark, [("w", 0, "a", "k", 5), ("w", 1, "a", "k", 7), ("v", 0, "b", "k", 1)]))
    store.compact()
    # The snapshot alone moves to a new place, as if a retention job had removed the compacted batches.
    shutil.copytree(f"{scratch}/old/{COMPACTED}", f"{scratch}/new/{COMPACTED}")
    store = CounterStore(spark, f"{scratch}/new")
    assert totals_of(store.totals()) == {("a", "k"): 12, ("b", "k"): 1}
    store.write_history(increments(spark, [("w", 1, "a", "k", 7), ("w", 2, "a", "k", 100)]))
    for _ in range(2):
        store.compact()
        assert totals_of(store.totals()) == totals_of(store.compacted()) == {("a", "k"): 112, ("b", "k"): 1}
    assert {r.row_key: r.batches for r in store.compacted().where("counter = 'a'").collect()} == {"k": 3}


def test_merges_of_other_counts_add_up_and_repeats_do_not(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    counts = "counter string, row_key string, click_count long"
    first, second = (spark.createDataFrame([("a", "k", n)], counts) for n in (3, 4))
    for batch in (first, first, second):
        store.merge(batch, "merge")
    store.compact()
    for batch in (first, second):
        store.merge(batch, "merge")
    assert totals_of(store.totals()) == {("a", "k"): 7}


def long_history(spark, root):
    store = CounterStore(spark, root)
    store.write_history(increments(spark, [("w", b, "a", "k", 1) for b in range(200)]))
    return store


def test_merge_into_a_long_history_reads_few_files(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    store.merge(spark.createDataFrame([("a", "k", 5)], "counter string, row_key string, click_count long"), "merge")
    assert len(store.all_deltas().inputFiles()) < 50
    assert totals_of(store.totals()) == {("a", "k"): 205}


def test_totals_read_a_store_once_unless_it_may_repeat_batches(spark, scratch):
    def scans(store):
        return store.totals()._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")

    one = "row_key string, delta long"
    single = CounterStore(spark, f"{scratch}/single")
    for delta in (1, 10):  # the second delivery replaces the first
        single.write_batch(spark.createDataFrame([("k", delta), (None, delta)], one), "a", "w", 0)
    single.write_batch(spark.createDataFrame([("k", 100)], one), "a", "w", 1)
    loaded = CounterStore(spark, f"{scratch}/loaded")
    loaded.write_history(increments(spark, [("w", 0, "a", "k", 1), ("w", 0, "a", "k", 1), ("w", 1, "a", "k", 1)]))
    assert totals_of(single.totals()) == {("a", "k"): 110, ("a", None): 10}
    assert totals_of(loaded.totals()) == {("a", "k"): 2}
    assert scans(single) == scans(loaded) == 1
    for again in (3, 5):
        loaded.write_history(increments(spark, [("w", 0, "a", "k", again)]))
        assert totals_of(loaded.totals()) == {("a", "k"): again + 1}


def test_last_delivery_of_a_batch_counts(spark, scratch):
    store = CounterStore(spark, f"{scratch}/counters")
    one = "row_key string, delta long"
    store.write_history(increments(spark, [("w", 0, "a", "k", 1), ("w", 0, "a", "j", 1), ("w", 1, "a", "k", 1)]))
    store.write_batch(spark.createDataFrame([("k", 10)], one), "a", "w", 0)
    assert totals_of(store.totals()) == {("a", "k"): 11}
    store.write_history(increments(spark, [("w", 0, "a", "k", 100)]))
    assert totals_of(store.totals()) == {("a", "k"): 101}
    store.write_batch(spark.createDataFrame([("k", 1000)], one), "a", "w", 0)
    store.compact()
    assert totals_of(store.totals()) == {("a", "k"): 1001}


def test_totals_after_compacting_a_long_history_read_few_files(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    store.compact()
    store.write_history(increments(spark, [("w", b, "a", "k", 1) for b in range(100, 300)]))
    totals = store.totals()
    assert len(totals.inputFiles()) < 100
    assert totals_of(totals) == {("a", "k"): 300}


def test_compaction_of_a_long_history_leaves_few_files(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    store.compact()
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(scratch) for name in names) < 100
    assert [(r.click_count, r.batches) for r in store.compacted().collect()] == [(200, 200)]


def test_increments_of_a_long_history_read_few_files(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    assert len(store.totals().inputFiles()) < 50
    assert totals_of(store.totals()) == {("a", "k"): 200}


def joins_of(df, kind):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Join" in line and kind in line]


def test_compaction_does_not_broadcast_its_list_of_batches(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    totals = store.totals_of(spark.read.parquet(f"{store.compact()}/batches"))
    joins = joins_of(totals, "LeftSemi")
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert [(r.click_count, r.batches) for r in totals.collect()] == [(200, 200)]


def test_totals_do_not_broadcast_the_list_of_compacted_batches(spark, scratch):
    store = long_history(spark, f"{scratch}/counters")
    store.compact()
    store.write_history(increments(spark, [("w", b, "a", "k", 1) for b in range(100, 300)]))
    joins = joins_of(store.totals(), "LeftOuter")
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert totals_of(store.totals()) == {("a", "k"): 300}
