"""Streaming sources and sinks for topic messages.

In production the topics are Kafka topics; a message-log folder (Parquet files
with the message columns, as a topic archive or a replay produces them) is the
file-based equivalent and is what the jobs are exercised with here. Both give a
streaming DataFrame with ``topic, partition_no, offset_no, msg_ts, msg_key,
value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.schemas import MESSAGE_SCHEMA
from caseflow.session import prepare


def read_kafka(spark: SparkSession, servers: str, topics: str, **options) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the classpath)."""
    raw = (prepare(spark).readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers).option("subscribe", topics)
           .options(**options).load())
    return raw.select("topic", F.col("partition").alias("partition_no"), F.col("offset").alias("offset_no"),
                      F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def read_message_log(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A folder of message files read as a stream, oldest file first."""
    reader = prepare(spark).readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def write_kafka(stream: DataFrame, servers: str, checkpoint: str, **options):
    """Publish ``topic, value`` rows to Kafka (each row to the topic it names)."""
    return (stream.select("topic", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint)
            .options(**options).start())
