"""Whole-table replacement that readers never see half done.

Each replacement is written as a new version folder ``v=<n>`` under the table
path. Spark's committer writes ``_SUCCESS`` only after every file of the job is
in place, and readers pick the newest version that has it, so a reader sees
either the old contents or the new, never a mix. Old versions stay for readers
still using them; removing them is left to the table's retention policy.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from streamtally.sinks import files

MARKER = "_SUCCESS"


def version_of(path: str) -> int:
    """Number of a version folder."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return int(name.split("=", 1)[1])


def complete_versions(spark: SparkSession, table: str, part: str = "") -> list[str]:
    """Complete version folders of a table, oldest first."""
    suffix = f"/{part}" if part else ""
    markers = files.glob(spark, f"{table}/v=*{suffix}/{MARKER}")
    folders = {m.rsplit("/", 2 if part else 1)[0] for m in markers}
    return sorted(folders, key=version_of)


def next_version(spark: SparkSession, table: str) -> str:
    """Folder for a new version, numbered above every existing one."""
    existing = [version_of(p) for p in files.glob(spark, f"{table}/v=*")]
    number = max([time.time_ns() // 1000] + [v + 1 for v in existing])
    return f"{table}/v={number}"


def publish(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the new contents of ``table``; returns the version folder."""
    version = next_version(df.sparkSession, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def latest(spark: SparkSession, table: str) -> str | None:
    """The newest complete version folder of a table, or None."""
    versions = complete_versions(spark, table)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current contents of a table replaced through ``publish``."""
    version = latest(spark, table)
    if version is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.parquet(version)
