"""Continuous landing of the case and survey topics.

Each micro-batch is parsed with the same expressions as the batch parser,
stamped with the batch's processing time, and written to the real-time landing
table, the one that recovered records land in and fact loads read from. A later
write of a case version or response replaces an earlier one. Bad messages and
rejected objects are kept in a quarantine table. A batch's write is named after
its number, so a batch replayed after a failure adds nothing: together with the
checkpoint this makes the landing exactly-once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import messages as M
from caseflow.plans.landing import CASE_KEY, CASE_REALTIME, SURVEY_KEY, SURVEY_REALTIME, columns_of
from caseflow.schemas import CASE_COLUMNS, CASE_TOPIC, SURVEY_COLUMNS, SURVEY_TOPIC
from caseflow.sources.landed import LandedTable

BATCH = "batch_id"
# Micro-batch interval of the landing and KPI streams.
TRIGGER_INTERVAL = "15 seconds"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of the table at ``path``."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def landed_table(spark: SparkSession, path: str, key: list[str]) -> LandedTable:
    """The landing table at ``path``: of surveys if their key is given, else of cases."""
    return LandedTable(spark, path, key, columns_of(SURVEY_REALTIME if key == SURVEY_KEY else CASE_REALTIME))


def _write_once(rows: DataFrame, path: str, key: list[str], checkpoint: str, batch_id: int) -> None:
    """Write a micro-batch under the name of its stream and its number."""
    stream = hashlib.md5(checkpoint.encode()).hexdigest()[:12]
    landed_table(rows.sparkSession, path, key).write(rows, f"{stream}-{batch_id:012d}")


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or TRIGGER_INTERVAL)


def _start(stream: DataFrame, handle, checkpoint: str, trigger: str | None, available_now: bool,
           name: str | None):
    stamped = stream.withColumn("_batch_ts", F.current_timestamp())
    writer = stamped.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger, available_now).start()


def start_case_landing(messages: DataFrame, landing: str, quarantine: str, checkpoint: str,
                       trigger: str | None = None, available_now: bool = False, name: str | None = None):
    """Land the case topic; returns the running ``StreamingQuery``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: accepted rows and quarantine
        try:
            cases = M.parse_case_messages(batch, carry=["_batch_ts"])
            rows = cases.select(*CASE_COLUMNS, F.col("_batch_ts").alias("row_insertion_dttm"))
            _write_once(rows, landing, CASE_KEY, checkpoint, batch_id)
            write_batch(M.message_rejects(batch.where(F.col("topic") == CASE_TOPIC)), quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(messages, handle, checkpoint, trigger, available_now, name)


def start_survey_landing(messages: DataFrame, landing: str, quarantine: str, checkpoint: str,
                         trigger: str | None = None, available_now: bool = False, name: str | None = None):
    """Land the survey topic; returns the running ``StreamingQuery``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: accepted rows and quarantine
        try:
            surveys = M.parse_survey_messages(batch, carry=["_batch_ts"])
            rows = surveys.select(*SURVEY_COLUMNS, F.col("_batch_ts").alias("row_insertion_dttm"))
            _write_once(rows, landing, SURVEY_KEY, checkpoint, batch_id)
            write_batch(M.message_rejects(batch.where(F.col("topic") == SURVEY_TOPIC)), quarantine, batch_id)
        finally:
            batch.unpersist()

    return _start(messages, handle, checkpoint, trigger, available_now, name)
