"""Batch jobs over visitor lines and the blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import blacklist as bl
from streamtally.sources.tables import read_table

LINES_TABLE = "visitor_lines"
BLACKLIST_TABLE = "blocked_names"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINES_TABLE)


def _blacklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BLACKLIST_TABLE)


def key_by_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines keyed by their name field, line kept whole."""
    return bl.key_by_field(_lines(spark, tables_dir)).select("line_id", "name", "value")


def visitor_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with no second comma field."""
    return bl.rejected_lines(_lines(spark, tables_dir)).select("line_id", "value")


def blacklist_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted line with whether its name is blocked."""
    keyed = bl.key_by_field(_lines(spark, tables_dir))
    return bl.flag_blacklisted(keyed, _blacklist(spark, tables_dir)).select("line_id", "name", "blocked")


def blacklist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines whose name is not blocked, as one batch."""
    keyed = bl.key_by_field(_lines(spark, tables_dir))
    return bl.drop_blacklisted(keyed, _blacklist(spark, tables_dir)).select("line_id", "value")


def blacklist_hits_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines removed per first field and blocked name."""
    keyed = bl.key_by_field(_lines(spark, tables_dir))
    return bl.blacklist_hits_by_day(keyed, _blacklist(spark, tables_dir)).select("day", "name", "removed")
