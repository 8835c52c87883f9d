"""Batch jobs over text lines and agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.operators import collectors, landed_files
from streamtally.operators import words as wops
from streamtally.sources.tables import read_table
from streamtally.streaming.intake import event_bodies

LINES_TABLE = "text_lines"
EVENTS_TABLE = "agent_events"

# Frequency threshold and error bound of the frequent-words report.
FREQUENT_PHI = 0.001
FREQUENT_EPS = 0.0001


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every line with its line id and 1-based position."""
    return wops.tokenize_with_position(read_table(spark, tables_dir, LINES_TABLE))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return wops.word_counts(read_table(spark, tables_dir, LINES_TABLE))


def sql_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts by SQL over the view ``words``."""
    return wops.sql_word_counts(read_table(spark, tables_dir, LINES_TABLE))


def heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words holding at least 0.1% of all tokens, with their exact counts, in bounded memory."""
    return wops.frequent_words(read_table(spark, tables_dir, LINES_TABLE), phi=FREQUENT_PHI,
                               eps=FREQUENT_EPS)


def agent_event_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent events as trimmed body text with their landing time."""
    return event_bodies(read_table(spark, tables_dir, EVENTS_TABLE))


def repeated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file's lines under another name."""
    return landed_files.repeated_files(read_table(spark, tables_dir, LINES_TABLE))


def collector_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of each log collector, and how many others reported meanwhile."""
    return collectors.collector_outages(read_table(spark, tables_dir, EVENTS_TABLE))
