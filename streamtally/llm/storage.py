"""Intermediate results that outlive the executors which computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.session import checkpoint_root

# Rows of a stored table of short rows that may be copied to every task: at about
# 200 bytes a row this is 20 MB.
COPIED_ROWS = 100_000


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs only the tasks it
    was running, and an expensive step feeding several others runs once.
    """
    context = df.sparkSession.sparkContext
    root = checkpoint_root(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def small_side(df: DataFrame, most_rows: int = COPIED_ROWS) -> DataFrame:
    """Store a join side of short rows; mark it for broadcast if it has few of them.

    A larger side is returned unmarked and joins by shuffle, with the same result.
    """
    kept = stored(df)
    return F.broadcast(kept) if kept.limit(most_rows + 1).count() <= most_rows else kept
