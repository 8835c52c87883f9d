"""Text files landing in a watched folder, and events a log agent has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, MapType, StringType, StructField, StructType,
                               TimestampType)

from streamtally.sources.tables import stream_files, watchable

# The agent's envelope: string headers and the body bytes, plus the landing time.
AGENT_EVENT_SCHEMA = StructType([
    StructField("headers", MapType(StringType(), StringType())),
    StructField("body", BinaryType()),
    StructField("landed", TimestampType()),
])

# Text that one micro-batch of landed files takes at most, unless a single file is larger.
BATCH_BYTES = 256 << 20


def text_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    stream: bool = True) -> DataFrame:
    """Lines of text files in a folder, with the file they came from.

    As a stream, files present at the start are read too, each file once, and
    read files are tracked in the checkpoint. Lines keep their white space.
    """
    if stream:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(watchable(folder))
    else:
        df = spark.read.text(folder)
    return df.withColumn("file_name", F.input_file_name())


def landed_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files landing anywhere under ``folder``.

    Lines end at line feeds only, so a carriage return stays part of its line;
    empty lines are kept. ``landed`` is the file's modification time, the moment
    it landed in the folder; ``file_path`` names the file. Each file is read
    once and files present at the start are read too. A micro-batch takes files up to
    ``BATCH_BYTES`` in all, or up to a stated number of files.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", True).option(*limit))
    return reader.load(folder).select(
        "value", F.col("_metadata.file_modification_time").alias("landed"),
        F.col("_metadata.file_path").alias("file_path"))


def agent_events(spark: SparkSession, folder: str, file_format: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream events landed by a log agent, with the declared envelope schema."""
    return stream_files(spark, folder, AGENT_EVENT_SCHEMA, file_format=file_format,
                        max_files_per_trigger=max_files_per_trigger)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream newline-delimited text from a TCP socket, with the receive time.

    The socket source is not replayable; use it for inspection, not for counts
    that must survive a restart.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())
