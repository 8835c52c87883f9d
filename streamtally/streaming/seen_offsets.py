"""Which topic records a stream has seen, kept as ranges of offsets.

A log that arrives without gaps is one range per block of offsets, however many records it
holds, so the state grows with the gaps and not with the records. Blocks spread a busy topic
partition over tasks. Each micro-batch stores the ranges seen up to its end under its id and
starts from those of the batch before, so a batch that runs again decides as it did first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.sinks import files

BLOCK_OFFSETS = 1 << 16
PLACE = ["topic", "partition", "block"]
RANGE_SCHEMA = "topic string, partition int, block long, first long, last long"


class SeenOffsets:
    """Ranges of offsets under one folder, a version for each micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def ranges(self, before: int | None = None) -> DataFrame:
        """The ranges seen by the newest complete batch, or by the newest one with an id under ``before``."""
        done = [int(path.split("batch_id=")[1].split("/")[0]) for path in files.glob(self.spark, f"{self.root}/batch_id=*/_SUCCESS")]
        done = [number for number in done if before is None or number < before]
        if not done:
            return self.spark.createDataFrame([], RANGE_SCHEMA)
        return self.spark.read.schema(RANGE_SCHEMA).parquet(f"{self.root}/batch_id={max(done)}")

    def first_deliveries(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The records of a batch that neither it nor an earlier batch has delivered before."""
        placed = records.select(
            "topic", "partition", F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"), F.col("offset").alias("first"),
            F.col("offset").alias("last"), F.struct(*records.columns).alias("record"))
        known = self.ranges(before=batch_id).withColumn("record", F.lit(None).cast(placed.schema["record"].dataType))
        # Ranges come before the record at which they start: a null record sorts first.
        order = Window.partitionBy(*PLACE).orderBy("first", F.col("record").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
        covered = placed.unionByName(known).withColumn("until", F.max("last").over(order))
        return covered.where(F.col("record").isNotNull() & (F.coalesce("until", F.lit(-1)) < F.col("first"))).select("record.*")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Store the ranges seen up to the end of a batch, its ``records`` included."""
        new = records.select("topic", "partition", F.floor(F.col("offset") / BLOCK_OFFSETS).alias("block"),
                             F.col("offset").alias("first"), F.col("offset").alias("last"))
        place = Window.partitionBy(*PLACE).orderBy("first", "last")
        until = F.max("last").over(place.rowsBetween(Window.unboundedPreceding, -1))
        gaps = new.unionByName(self.ranges(before=batch_id)).withColumn(
            "gap", F.coalesce(F.col("first") > until + 1, F.lit(False)).cast("int"))
        joined = gaps.withColumn("run", F.sum("gap").over(place.rowsBetween(Window.unboundedPreceding, 0)))
        (joined.groupBy(*PLACE, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")
         .write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}"))
