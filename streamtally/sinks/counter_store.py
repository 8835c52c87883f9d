"""Counter tables kept as per-batch deltas.

Layout: ``<root>/counter=<name>/writer=<w>/batch_id=<n>/``, one table per counter
name. A batch's deltas overwrite exactly their own partition, so delivering the
same batch again (a retried task, a restarted stream) leaves the totals
unchanged; totals are sums over the partitions, read back with Spark.

A history of many batches is stored as one load, ``<root>/_history/v=<n>/counter=<name>/``,
whose rows name their writer and batch, so files grow with the rows and not with the
number of batches. Of a batch that was stored several times, the last delivery counts.

As batches accumulate, ``compact`` adds the committed ones to the last snapshot of
totals and publishes the result together with the list of all batches it covers.
Readers add the deltas of every other batch to the snapshot, so totals read the same
before and after a compaction, a batch stored late still counts, and one delivered
again after its compaction does not. Folders and loads that hold only covered batches
may be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamtally.operators import counters as ops
from streamtally.sinks import files, snapshots

COMPACTED = "_compacted"
HISTORY = "_history"
BATCH = ["counter", "writer", "batch_id"]
COVERED_SCHEMA = "counter string, writer string, batch_id bigint"
# ``stored`` numbers the writes: of two deliveries of a batch, the later has the higher one.
STORED_SCHEMA = "counter string, writer string, batch_id bigint, row_key string, delta bigint, stored bigint"


class CounterStore:
    """Retry-safe counter tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, counter: str) -> str:
        """Folder of one counter table."""
        return f"{self.root}/counter={counter}"

    def counters(self) -> list[str]:
        """Names of the counter tables present."""
        return [n.split("=", 1)[1] for n in files.child_names(self.spark, self.root)
                if n.startswith("counter=")]

    def _write(self, df: DataFrame, writer: str, batch_id: int) -> None:
        number = snapshots.version_of(snapshots.next_version(self.spark, f"{self.root}/{HISTORY}"))
        named = df.withColumns({"writer": F.lit(writer), "batch_id": F.lit(batch_id).cast("bigint"), "stored": F.lit(number)})
        # The rows come spread by their keys; one batch is written as it lies.
        (named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("counter", "writer", "batch_id").parquet(self.root))

    def write_batch(self, deltas: DataFrame, counter: str, writer: str, batch_id: int) -> None:
        """Store one batch's deltas (``row_key``, ``delta`` and any attributes) for a counter.

        Replaces that batch's partition only, so a replay rewrites the same rows.
        """
        self._write(deltas.withColumn("counter", F.lit(counter)), writer, batch_id)

    def write_counters(self, deltas: DataFrame, writer: str, batch_id: int) -> None:
        """Store one batch's deltas of several counters at once (a ``counter`` column).

        One job replaces this batch's partition in every counter table named in
        the rows, so the tables are written together.
        """
        self._write(deltas, writer, batch_id)

    def write_history(self, increments: DataFrame) -> None:
        """Store many batches at once from rows of (writer, batch_id, counter, row_key, delta).

        Rows repeated by replayed deliveries are stored once. Readers see all of the
        batches or none.
        """
        snapshots.publish(ops.distinct_deltas(increments), f"{self.root}/{HISTORY}", partition_by=("counter",))

    def deltas(self, counter: str) -> DataFrame:
        """Deltas of one counter that were stored batch by batch, with their writer and batch id.

        The partition columns are read with declared types, so a writer named
        like a number ('007') keeps its exact name.
        """
        table = self.table(counter)
        inferred = self.spark.read.option("basePath", table).parquet(table).schema
        declared = StructType([
            StructField("writer", StringType()) if f.name == "writer"
            else StructField("batch_id", LongType()) if f.name == "batch_id" else f
            for f in inferred.fields])
        return self.spark.read.schema(declared).option("basePath", table).parquet(table)

    def _deliveries(self) -> tuple[list[DataFrame], bool]:
        """Rows of ``STORED_SCHEMA`` as they lie: those stored batch by batch, and those of all loads.

        Also whether they may hold several deliveries of a batch. A batch stored by itself
        replaces its earlier delivery and a load holds each of its batches once, so that
        takes two loads, or a load beside single batches.
        """
        history = f"{self.root}/{HISTORY}"
        tables, loads = [self.table(c) for c in self.counters()], snapshots.complete_versions(self.spark, history)
        frames = []
        if tables:
            frames.append(self.spark.read.schema(STORED_SCHEMA).option("basePath", self.root).parquet(*tables))
        if loads:
            rows = self.spark.read.schema(f"{STORED_SCHEMA}, v bigint").option("basePath", history).parquet(*loads)
            frames.append(rows.withColumn("stored", F.col("v")).drop("v"))
        return [f.select("counter", "writer", "batch_id", "row_key", "delta", F.coalesce("stored", F.lit(0)).alias("stored"))
                for f in frames], bool(tables) + len(loads) > 1

    def all_deltas(self) -> DataFrame:
        """Deltas of every counter as (counter, writer, batch_id, row_key, delta), each batch as delivered last."""
        frames, repeated = self._deliveries()
        if not frames:
            return self.spark.createDataFrame([], STORED_SCHEMA).drop("stored")
        rows = reduce(DataFrame.union, frames)
        if not repeated:
            return rows.drop("stored")
        # Few batches are delivered again, so the join side that names them is small.
        again = (rows.groupBy(*BATCH).agg(F.min("stored").alias("first"), F.max("stored").alias("last"))
                 .where("first < last").select(*[F.col(c).alias(f"_{c}") for c in BATCH], "last"))
        same = reduce(lambda x, y: x & y, [F.col(c) == F.col(f"_{c}") for c in BATCH])
        return rows.join(again, same & (F.col("stored") < F.col("last")), "left_anti").drop("stored")

    def merge(self, counts: DataFrame, writer: str) -> None:
        """Add counts (counter, row_key, click_count) as one batch named after their content.

        Merging the same counts again changes nothing; other counts add up.
        """
        content = counts.agg(F.coalesce(F.bit_xor(F.xxhash64("counter", "row_key", "click_count")), F.lit(0)).alias("name"))
        batch_id = content.first()["name"] & (2**63 - 1)
        self.write_counters(counts.select("counter", "row_key", F.col("click_count").alias("delta")), writer, batch_id)

    def _snapshot(self) -> str | None:
        versions = snapshots.complete_versions(self.spark, f"{self.root}/{COMPACTED}", "totals")
        return versions[-1] if versions else None

    def _open_batches(self, version: str | None) -> DataFrame:
        """Stored batches (counter, writer, batch_id) that the snapshot ``version`` does not cover."""
        stored = self.all_deltas().select(*BATCH).distinct()
        if version is None:
            return stored
        covered = self.spark.read.schema(COVERED_SCHEMA).parquet(f"{version}/batches")
        # Written as a comparison, from which Spark learns that it may skip the folders of covered batches.
        return (stored.join(covered.withColumn("covered", F.lit(1)).hint("merge"), BATCH, "left")
                .where(F.coalesce("covered", F.lit(0)) == 0).drop("covered"))

    def totals(self) -> DataFrame:
        """Current total of every (counter, row_key): the last snapshot plus all batches it does not cover."""
        version = self._snapshot()
        deltas = self.all_deltas()
        if version is not None:
            deltas = deltas.join(self._open_batches(version), BATCH, "left_semi")
        later = deltas.groupBy("counter", "row_key").agg(F.sum("delta").cast("bigint").alias("click_count"))
        return later if version is None else ops.merge_totals(self.compacted(), later)

    def totals_of(self, batches: DataFrame) -> DataFrame:
        """Totals of the listed batches (counter, writer, batch_id) alone, and how many of them touched each key.

        A list of batches takes a hundred times its stored size in memory. Spark would
        broadcast it by the stored size, so the join is by shuffle.
        """
        return (self.all_deltas().join(batches.hint("merge"), BATCH, "left_semi").groupBy("counter", "row_key")
                .agg(F.sum("delta").cast("bigint").alias("click_count"),
                     F.countDistinct("writer", "batch_id").alias("batches")))

    def compact(self, committed: DataFrame | None = None) -> str:
        """Add committed batches to the last snapshot and publish the new one. Returns its version.

        ``committed`` holds (writer, last_batch_id): only batches up to that id are
        rolled up (for a stream, the last batch its checkpoint has committed).
        Without it, every stored batch counts as committed.
        """
        before = self._snapshot()
        version = snapshots.next_version(self.spark, f"{self.root}/{COMPACTED}")
        batches = self._open_batches(before)
        if committed is not None:
            batches = (batches.join(committed.select("writer", "last_batch_id"), "writer")
                       .where(F.col("batch_id") <= F.col("last_batch_id")).select(*BATCH))
        # The list is fixed first: a batch that lands meanwhile is neither on it nor in the totals.
        batches.write.mode("errorifexists").parquet(f"{version}/new_batches")
        batches = self.spark.read.schema(COVERED_SCHEMA).parquet(f"{version}/new_batches")
        covered = batches if before is None else batches.union(
            self.spark.read.schema(COVERED_SCHEMA).parquet(f"{before}/batches"))
        covered.write.mode("errorifexists").parquet(f"{version}/batches")
        totals = self.totals_of(batches)
        if before is not None:
            totals = (totals.union(self.spark.read.parquet(f"{before}/totals").select(*totals.columns))
                      .groupBy("counter", "row_key").agg(F.sum("click_count").alias("click_count"),
                                                         F.sum("batches").alias("batches")))
        totals.write.mode("errorifexists").parquet(f"{version}/totals")
        return version

    def committed_marks(self, checkpoint: str, writer: str) -> DataFrame:
        """(writer, last_batch_id) of the last batch a stream's checkpoint has committed.

        Pass it to ``compact`` so that a batch still being written (and possibly
        replayed after a failure) is never rolled up.
        """
        done = [int(n) for n in files.child_names(self.spark, f"{checkpoint.rstrip('/')}/commits") if n.isdigit()]
        rows = [(writer, max(done))] if done else []
        return self.spark.createDataFrame(rows, "writer string, last_batch_id bigint")

    def compacted(self) -> DataFrame:
        """The newest compacted snapshot: (counter, row_key, click_count, batches)."""
        version = self._snapshot()
        if version is None:
            raise FileNotFoundError(f"no compacted snapshot under {self.root}")
        return self.spark.read.parquet(f"{version}/totals")
