"""Parquet tables in a folder, read as batches or as streams of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def key_table(spark: SparkSession, keys, column: str = "name") -> DataFrame:
    """A one-column lookup table from a literal list of keys (a blacklist written in code).

    Meant for short lists fixed in configuration; tables that grow with the data
    are read as tables instead.
    """
    return spark.createDataFrame([(k,) for k in keys], f"{column} string")


def watchable(path: str) -> str:
    """A path the file stream source accepts whether it names a file or a folder.

    The file source lists a folder or expands a glob; wrapping the last path
    component in a one-element glob lets it watch a single landed file as well.
    """
    parent, _, leaf = path.rstrip("/").rpartition("/")
    if any(ch in leaf for ch in "*?[{"):
        return path
    return f"{parent}/{{{leaf}}}"


def stream_files(spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of files landing at ``path`` with a declared schema.

    Files present at the start are read too; read files are tracked in the
    query's checkpoint, so a restarted query reads no file twice.
    """
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(watchable(path))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of the folder as landed Parquet files."""
    return stream_files(spark, table_path(tables_dir, name), schema,
                        max_files_per_trigger=max_files_per_trigger)
