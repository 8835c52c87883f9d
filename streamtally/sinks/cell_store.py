"""A wide-column cell store kept as an append-only table of writes.

Each put is appended with its ``seq``; the current text of a cell is the value of
its write with the largest seq. Appending never rewrites earlier writes, so a
retried append of the same puts only adds identical rows, which the latest-write
rule ignores. Cells hold text and live apart from the numeric counter tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import cells

PUT_COLUMNS = ["seq", "row_key", "family", "qualifier", "value"]


class CellStore:
    """Cells under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def put(self, puts: DataFrame) -> None:
        """Append writes of (seq, row_key, family, qualifier, value)."""
        puts.select(*PUT_COLUMNS).write.mode("append").parquet(self.root)

    def writes(self) -> DataFrame:
        return self.spark.read.parquet(self.root)

    def cells(self) -> DataFrame:
        """Current value of every written cell."""
        return cells.latest_cells(self.writes())

    def click_counts(self, family: str = "info", qualifier: str = "click_count") -> DataFrame:
        """Latest ``family:qualifier`` cell per row as raw text and as a number."""
        return cells.typed_click_counts(self.writes(), family, qualifier)
