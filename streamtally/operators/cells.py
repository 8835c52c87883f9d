"""A wide-column cell store expressed as a table of writes.

Every put is a row (seq, row_key, family, qualifier, value); a cell's current
text is the value of its write with the largest seq. Cells hold text and are kept
apart from the numeric counters, which live in their own delta tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import is_int_literal

CELL_KEY = ["row_key", "family", "qualifier"]


def latest_cells(puts: DataFrame) -> DataFrame:
    """Current value of every written cell: the text of its latest write, unchanged."""
    return puts.groupBy(*CELL_KEY).agg(F.max_by("value", "seq").alias("value"))


def typed_click_counts(puts: DataFrame, family: str = "info",
                       qualifier: str = "click_count") -> DataFrame:
    """Latest ``family:qualifier`` cell of each row as raw text and as a 64-bit number.

    The number is null unless the text is an optional sign and ASCII digits. The
    family and qualifier filter sits below the aggregation and reaches the scan.
    """
    cells = latest_cells(puts.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    return cells.select("row_key", F.col("value").alias("raw"),
                        F.when(is_int_literal(F.col("value")), F.col("value").try_cast("bigint"))
                        .alias("click_count"))
