"""Real-time case KPI: one row per micro-batch of the case topic.

Each batch's case objects are joined (inner) to the priority lookup, which is
read and cached once when the stream starts (restart the stream to refresh
it). A batch with at least one parsed object gives one row with its status
counts and priority-severity counts; counts restart every batch. The row is
written to the batch's own partition, so a replayed batch replaces its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import messages as M
from caseflow.functions.joins import small_side
from caseflow.functions.packing import count_label, packed
from caseflow.operators.kpi import with_priority
from caseflow.schemas import CASE_TOPIC
from caseflow.sources.tables import read_if_written
from caseflow.streaming.landing import BATCH, _start, write_batch


def batch_row(cases: DataFrame, lookup: DataFrame) -> DataFrame:
    """The KPI row of one batch of parsed case objects (carrying ``_batch_ts``),
    or no row when the batch parsed no object."""
    joined = with_priority(cases.select("category", "sub_category", "status"), lookup, "inner")
    grouped = joined.groupBy("status", "priority", "severity").agg(F.count(F.lit(1)).alias("n"))
    by_status = (grouped.groupBy("status").agg(F.sum("n").alias("n"))
                 .select(F.lit("status").alias("kind"),
                         count_label([F.col("status")], F.col("n"), [":"]).alias("item"),
                         F.lit(None).cast("timestamp").alias("_batch_ts")))
    by_ps = (grouped.groupBy("priority", "severity").agg(F.sum("n").alias("n"))
             .select(F.lit("ps").alias("kind"),
                     count_label([F.col("priority"), F.col("severity")], F.col("n"), [",", ":"]).alias("item"),
                     F.lit(None).cast("timestamp").alias("_batch_ts")))
    seen = cases.select(F.lit("seen").alias("kind"), F.lit(None).cast("string").alias("item"), "_batch_ts")
    folded = by_status.unionByName(by_ps).unionByName(seen).agg(
        packed(F.when(F.col("kind") == "status", F.col("item"))).alias("case_status"),
        packed(F.when(F.col("kind") == "ps", F.col("item"))).alias("priority_severity"),
        F.max("_batch_ts").alias("ts"),
        F.count(F.when(F.col("kind") == "seen", 1)).alias("_objects"))
    return folded.where(F.col("_objects") > 0).drop("_objects")


def start_realtime_kpi(messages: DataFrame, lookup: DataFrame, kpi_table: str, checkpoint: str,
                       trigger: str | None = None, available_now: bool = False, name: str | None = None):
    """Start the real-time KPI stream; ``lookup`` is cached once at start."""
    cached = small_side(lookup.cache())

    def handle(batch: DataFrame, batch_id: int) -> None:
        cases = M.parse_case_messages(batch.where(F.col("topic") == CASE_TOPIC), carry=["_batch_ts"])
        used = cases.select("category", "sub_category", "status", "_batch_ts").persist()  # read by both counts
        try:
            write_batch(batch_row(used, cached), kpi_table, batch_id)
        finally:
            used.unpersist()

    return _start(messages, handle, checkpoint, trigger, available_now, name)


def read_kpi(spark: SparkSession, kpi_table: str) -> DataFrame:
    """The real-time KPI table: one row per processed non-empty batch."""
    stored = read_if_written(spark, "parquet", kpi_table)
    if stored is None:
        return spark.createDataFrame([], "case_status array<string>, priority_severity array<string>, ts timestamp")
    return stored.drop(BATCH)
