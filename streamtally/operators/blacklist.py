"""Blacklist filtering of 'yyyyMMdd,name' lines.

A line's fields come from splitting at ',' with trailing empty fields dropped; a
line with fewer than two fields is a reject. The name is field 2, matched
exactly (no trimming, no case folding) against the blacklist.

Adaptive execution broadcasts the blacklist while it is small; a larger list joins
by shuffle, where a name that dominates the lines is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.functions.text import split_fields


def _fields(lines: DataFrame, text_col: str) -> DataFrame:
    return lines.withColumn("_fields", split_fields(F.col(text_col), ","))


def key_by_field(lines: DataFrame, text_col: str = "value", index: int = 1) -> DataFrame:
    """Accepted lines keyed by their field ``index`` (0-based) as ``name``, line kept whole.

    Also adds ``day``, the first field as written.
    """
    df = _fields(lines, text_col)
    return (df.where(F.size("_fields") > index)
            .withColumn("name", F.get(F.col("_fields"), index))
            .withColumn("day", F.get(F.col("_fields"), 0))
            .drop("_fields"))


def rejected_lines(lines: DataFrame, text_col: str = "value", index: int = 1) -> DataFrame:
    """Lines without field ``index``; they are quarantined instead of failing a batch."""
    df = _fields(lines, text_col)
    return df.where(F.size("_fields") <= index).drop("_fields")


def blocked_names(blacklist: DataFrame, name_col: str = "name") -> DataFrame:
    """Distinct blocked names; adaptive execution broadcasts them when they are small."""
    return blacklist.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()


def flag_blacklisted(keyed: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add ``blocked``: true when the name equals a blocked name exactly, else false."""
    names = blocked_names(blacklist).withColumn("blocked", F.lit(True))
    return (keyed.join(names, "name", "left")
            .withColumn("blocked", F.coalesce(F.col("blocked"), F.lit(False))))


def drop_blacklisted(keyed: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Keyed lines whose name is not blocked; repeated lines are all kept."""
    return keyed.join(blocked_names(blacklist), "name", "left_anti")


def blacklist_hits_by_day(keyed: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Lines removed by the blacklist, per first field and blocked name."""
    return (keyed.join(blocked_names(blacklist), "name", "left_semi")
            .groupBy("day", "name").agg(F.count(F.lit(1)).alias("removed")))
