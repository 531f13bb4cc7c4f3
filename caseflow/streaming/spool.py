"""Spool folders to topics: every spooled line becomes one message.

A spool folder holds one sub-folder per topic; each file in it is a sequence of
lines, one message per line. Files are consumed oldest first and each exactly
once across restarts (the stream's checkpoint records consumed files); lines
are published unchanged, in order, with no length cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import prepare


def read_spool(spark: SparkSession, spool_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream ``topic, value`` from ``<spool_dir>/<topic>/<file>`` lines."""
    lines = (prepare(spark).readStream.option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", "true").option("lineSep", "\n").text(spool_dir))
    path = F.col("_metadata.file_path")
    return lines.select(F.element_at(F.split(path, "/"), -2).alias("topic"), F.col("value"))


def start_spool_to_log(spark: SparkSession, spool_dir: str, log_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Publish spooled lines to a message-log folder (exactly once via the
    file sink and its checkpoint). Use ``write_kafka`` for a Kafka topic."""
    stream = read_spool(spark, spool_dir)
    writer = (stream.writeStream.format("parquet").option("path", log_dir)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()
