"""Publishing messages to a broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def as_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keyless text messages: a null key and the column as the value."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value_col).cast("string").alias("value"))


def publish_stream(messages: DataFrame, brokers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer to ``topic``, each message acknowledged by all in-sync replicas.

    Needs the Spark Kafka connector on the classpath.
    """
    return (messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .option("checkpointLocation", checkpoint))


def publish_batch(messages: DataFrame, brokers: str, topic: str) -> None:
    """Write one batch of messages to ``topic`` with acknowledgement from all replicas."""
    (messages.write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())
