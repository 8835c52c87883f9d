"""Jobs over the counter tables: increments, lookups, scans, compaction, merges,
the batch rebuild of the click counters, and the cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators import access_log as al
from streamtally.operators import clicks as ck
from streamtally.operators import counters as ops
from streamtally.session import new_run_dir
from streamtally.sinks import snapshots
from streamtally.sinks.cell_store import CellStore
from streamtally.sinks.counter_store import CounterStore
from streamtally.sources.tables import read_table

INCREMENTS_TABLE = "counter_increments"
LOOKUPS_TABLE = "key_lookups"
LOG_TABLE = "log_records"
CELLS_TABLE = "cell_puts"

# Default prefix of the scans: one log day.
DEFAULT_PREFIX = "20260503"

# Writer under which merges of the access log's counts are stored.
MERGE_WRITER = "access_log_merge"


def _loaded_store(spark: SparkSession, tables_dir: str, name: str) -> CounterStore:
    store = CounterStore(spark, f"{new_run_dir(spark, name)}/counters")
    store.write_history(read_table(spark, tables_dir, INCREMENTS_TABLE))
    return store


def counter_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every batch of counter deltas to the counter tables and read the totals."""
    return _loaded_store(spark, tables_dir, "counter_increment").totals()


def counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the requested counter keys, 0 for keys never incremented."""
    totals = ops.counter_totals(read_table(spark, tables_dir, INCREMENTS_TABLE))
    return ops.lookup(read_table(spark, tables_dir, LOOKUPS_TABLE), totals)


def counter_prefix_scan(spark: SparkSession, tables_dir: str, counter: str = ck.COURSE_COUNTER,
                        prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keys of one counter table starting with ``prefix``, with their totals."""
    increments = read_table(spark, tables_dir, INCREMENTS_TABLE).where(
        (F.col("counter") == counter) & F.col("row_key").startswith(prefix))
    return ops.counter_totals(increments).select("row_key", "click_count")


def counter_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll the stored delta history up into one total per key, as a published snapshot."""
    store = _loaded_store(spark, tables_dir, "counter_compaction")
    store.compact()
    return store.compacted().select("counter", "row_key", "click_count", "batches")


def counter_totals_after_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals read from a compacted store to which late and replayed batches came afterwards.

    The batches with even ids are stored and compacted; then those with odd ids arrive, and
    every batch that the input repeats is delivered again. Returns what each key had in the
    snapshot, what came later, and the total that readers find.
    """
    increments = read_table(spark, tables_dir, INCREMENTS_TABLE)
    store = CounterStore(spark, f"{new_run_dir(spark, 'counter_totals_after_compaction')}/counters")
    early = F.col("batch_id") % 2 == 0
    store.write_history(increments.where(early))
    store.compact()
    compacted = store.compacted().select("counter", "row_key", F.col("click_count").alias("compacted_count"))
    replayed = increments.join(ops.replay_audit(increments).select(*ops.BATCH_KEY), ops.BATCH_KEY, "left_semi")
    store.write_history(increments.where(~early))
    store.write_history(replayed)
    before = F.coalesce("compacted_count", F.lit(0)).cast("bigint")
    # The snapshot has a row per key, so it is not broadcast, however small its files are.
    return store.totals().join(compacted.hint("merge"), ["counter", "row_key"], "left").select(
        "counter", "row_key", before.alias("compacted_count"), (F.col("click_count") - before).alias("later_count"), "click_count")


def counter_replay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter batches that were delivered more than once."""
    return ops.replay_audit(read_table(spark, tables_dir, INCREMENTS_TABLE))


def counter_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing counter totals plus the access log's click counts."""
    store = _loaded_store(spark, tables_dir, "counter_merge")
    # Stored once, since a merge reads the counts twice.
    counts = f"{new_run_dir(spark, 'merged_counts')}/counts"
    snapshots.publish(click_counters(spark, tables_dir), counts)
    store.merge(snapshots.read_latest(spark, counts), MERGE_WRITER)
    return store.totals()


def click_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both click counter tables built from the access log: (counter, row_key, click_count)."""
    return ck.both_counter_tables(read_table(spark, tables_dir, LOG_TABLE))


def click_counter_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter-key requests answered from the click counters of the access log."""
    return ops.lookup(read_table(spark, tables_dir, LOOKUPS_TABLE), click_counters(spark, tables_dir))


def click_counter_day_scan(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Click counters of both tables whose key starts with ``prefix``."""
    return ops.prefix_scan(click_counters(spark, tables_dir), prefix)


def backfill_click_counters(spark: SparkSession, records: DataFrame, out_root: str) -> str:
    """Rebuild both click counter tables from a whole topic history in one batch.

    Rejected lines are quarantined with their reason. Both tables are published
    together as one snapshot, so readers see the old pair or the new pair and
    never a mix. Returns the published version folder.
    """
    snapshots.publish(al.access_log_rejects(records), f"{out_root}/rejects")
    return snapshots.publish(ck.both_counter_tables(records), f"{out_root}/click_counters",
                             partition_by=("counter",))


def click_stats_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt click counter tables from the whole retained access log."""
    out_root = new_run_dir(spark, "click_stats_backfill")
    backfill_click_counters(spark, read_table(spark, tables_dir, LOG_TABLE), out_root)
    return snapshots.read_latest(spark, f"{out_root}/click_counters").select(
        "counter", "row_key", "click_count")


def _loaded_cells(spark: SparkSession, tables_dir: str, name: str) -> CellStore:
    store = CellStore(spark, f"{new_run_dir(spark, name)}/cells")
    store.put(read_table(spark, tables_dir, CELLS_TABLE))
    return store


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every cell write to a cell store and read each cell's current text."""
    return _loaded_cells(spark, tables_dir, "cell_upsert").cells()


def cell_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest info:click_count cell of each row as raw text and as a number."""
    return _loaded_cells(spark, tables_dir, "cell_click_counts").click_counts()
