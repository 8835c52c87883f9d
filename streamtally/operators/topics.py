"""Delivery audits of topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, raw deliveries and the offset range."""
    per_offset = (records.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies")))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
