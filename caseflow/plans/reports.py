"""Operational reports on the landing data: lateness, change volume, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.plans.common import Tables

# A row landing more than two days after its business time counts as late.
LATE_AFTER_SECONDS = 172_800


def lag_seconds(later: str, earlier: str):
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000)).cast("long")


def late_landing_report(spark: SparkSession, tables_dir: str,
                        late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per feed and landing day: rows, late rows and the greatest lag in seconds."""
    landed = Tables(spark, tables_dir)["case_versions"]
    lagged = landed.select("feed", F.to_date("row_insertion_dttm").alias("landing_date"),
                           lag_seconds("row_insertion_dttm", "last_modified_timestamp").alias("lag"))
    return (lagged.groupBy("feed", "landing_date")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("lag") > late_after_seconds, 1)).alias("late_count"),
                 F.max("lag").alias("max_lag_seconds")))


def approx_distinct_cases_by_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct cases changed per UTC day (HyperLogLog++, ``rsd`` relative error).

    The sketch is merged map-side, so no case number is shuffled.
    """
    landed = Tables(spark, tables_dir)["case_versions"]
    return (landed.groupBy(F.to_date("last_modified_timestamp").alias("change_date"))
            .agg(F.approx_count_distinct("case_no", rsd).alias("distinct_cases")))


def repeated_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values delivered more than once per topic, with copies and offsets."""
    msgs = Tables(spark, tables_dir)["topic_messages"]
    return (msgs.where(F.col("value").isNotNull()).groupBy("topic", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("partition_no", "offset_no").alias("offsets"),
                 F.min("msg_ts").alias("first_msg_ts"))
            .where(F.col("copies") > 1))
