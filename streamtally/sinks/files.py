"""Small helpers over the cluster file system (HDFS, object stores or local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, as strings, sorted."""
    fs, hpath = _fs(spark, pattern)
    statuses = fs.globStatus(hpath) or []
    return sorted(str(s.getPath().toString()) for s in statuses)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries of a folder (names starting with '_' or '.' skipped)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith(("_", ".")))
