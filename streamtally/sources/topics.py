"""Topic records: access-log lines as a broker delivers them.

Two readers give the same record schema: a live broker subscription, and an
archive of records landed as Parquet files (the same columns a broker consumer
sees). Offsets are tracked by the streaming query's checkpoint, never by a
consumer group, so a restarted reader neither skips nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from streamtally.sources.tables import stream_files

# The broker's record schema, declared rather than inferred.
RECORD_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Columns naming one record; rows equal in them are redelivered copies.
RECORD_KEY = ["topic", "partition", "offset"]

# The access-log topics the click jobs subscribe to by default.
ACCESS_LOG_TOPICS = "course-access,course-access-app"


def topic_list(topics: str) -> list[str]:
    """Topic names of a comma-separated list, blanks dropped."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def subscribe(spark: SparkSession, brokers: str, topics: str = ACCESS_LOG_TOPICS,
              starting_offsets: str = "earliest", extra_options: dict | None = None) -> DataFrame:
    """Stream records from a broker, subscribed to a comma-separated topic list.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topic_list(topics)))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def archived_records(spark: SparkSession, path: str, topics: str = ACCESS_LOG_TOPICS,
                     stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of the subscribed topics from an archive of landed record files."""
    if stream:
        df = stream_files(spark, path, RECORD_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    else:
        df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    return df.where(F.col("topic").isin(topic_list(topics)))
