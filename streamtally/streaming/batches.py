"""Writing micro-batch results so that a replayed batch replaces its own rows.

``foreachBatch`` hands each micro-batch with an id that stays the same when the
batch is re-run after a failure. Writing the batch's rows into the partition of
that id with dynamic partition overwrite makes the write idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_batch(df: DataFrame, path: str, batch_id: int, writer: str | None = None) -> None:
    """Store ``df`` as the rows of batch ``batch_id`` (of ``writer``) under ``path``."""
    parts = ["batch_id"]
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if writer is not None:
        out = out.withColumn("writer", F.lit(writer))
        parts = ["writer", "batch_id"]
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def read_batches(spark, path: str, schema: str) -> DataFrame:
    """Every stored batch under ``path``; empty with ``schema`` when none was written."""
    from streamtally.sinks import files

    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stored_batch(like: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The rows stored for one batch, with the columns of ``like``; only its own folder is read."""
    from streamtally.sinks import files

    spark, folder = like.sparkSession, f"{path}/batch_id={batch_id}"
    if not files.exists(spark, folder):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(folder)
