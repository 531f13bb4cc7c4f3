"""Case versions: from landed rows to the versions a fact load stores.

A landed row is one write of a case version by one feed. A *version* is one
distinct ``(case_no, status, last_modified_timestamp)``; its content comes from
its earliest-landed row and its time ``t`` is that landing time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.dedupe import earliest_per_key
from caseflow.operators.integrity import reference_flag
from caseflow.schemas import CASE_COLUMNS, CASE_VERSION_KEY

REFERENCE_FLAGS = ["bad_employee", "bad_call_center", "bad_category", "bad_product"]


def feed_preference() -> Column:
    """Tie-break between feeds: a real-time write counts as the later one."""
    return F.when(F.col("feed") == "realtime", 1).otherwise(0)


def combine_feeds(daily: DataFrame, realtime: DataFrame) -> DataFrame:
    """Rows of both landing feeds together, tagged with their feed; duplicates stay."""
    return (daily.withColumn("feed", F.lit("daily"))
            .unionByName(realtime.withColumn("feed", F.lit("realtime"))))


def versions(landed: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per case version: the 11 case columns of its earliest-landed row
    and ``t``, that row's landing time (plus any ``group`` columns)."""
    keys = CASE_VERSION_KEY + (group or [])
    cols = CASE_COLUMNS + ["row_insertion_dttm"] + (group or [])
    first = earliest_per_key(landed.select(*cols, "feed"), keys,
                             ["row_insertion_dttm", feed_preference()])
    return first.select(*CASE_COLUMNS, *(group or []), F.col("row_insertion_dttm").alias("t"))


def with_reference_flags(df: DataFrame, employees: DataFrame, call_centers: DataFrame,
                         categories: DataFrame, products: DataFrame) -> DataFrame:
    """Add one boolean per checked reference, true when the non-NULL value
    matches no key of its dimension (exact match; sub_category is not checked)."""
    out = reference_flag(df, "created_employee_key", employees, "emp_key", "bad_employee")
    out = reference_flag(out, "call_center_id", call_centers, "call_center_id", "bad_call_center")
    out = reference_flag(out, "category", categories, "category_key", "bad_category")
    return reference_flag(out, "product_code", products, "product_id", "bad_product")


def any_bad_reference() -> Column:
    cond = F.lit(False)
    for f in REFERENCE_FLAGS:
        cond = cond | F.col(f)
    return cond


def accepted_versions(landed: DataFrame, employees: DataFrame, call_centers: DataFrame,
                      categories: DataFrame, products: DataFrame,
                      group: list[str] | None = None) -> DataFrame:
    """Versions whose references all resolve, with their time ``t``."""
    flagged = with_reference_flags(versions(landed, group), employees, call_centers,
                                   categories, products)
    return flagged.where(~any_bad_reference()).drop(*REFERENCE_FLAGS)


def current_state(landed: DataFrame) -> DataFrame:
    """Per case, its latest landed version plus ``version_count``.

    Latest: greatest ``last_modified_timestamp``, then greatest landing time,
    then the real-time feed before the daily one. ``version_count`` is the
    number of distinct ``(status, last_modified_timestamp)`` of the case. Two
    partial aggregations; no window holds a whole case.
    """
    per_version = (landed.groupBy(*CASE_VERSION_KEY)
                   .agg(F.max(F.struct(F.col("row_insertion_dttm").alias("r"),
                                       feed_preference().alias("f"),
                                       F.struct(*CASE_COLUMNS).alias("row"))).alias("b")))
    per_case = (per_version.groupBy("case_no")
                .agg(F.max(F.struct(F.col("last_modified_timestamp").alias("m"),
                                    F.col("b.r").alias("r"), F.col("b.f").alias("f"),
                                    F.col("b.row").alias("row"))).alias("best"),
                     F.count(F.lit(1)).alias("version_count")))
    return per_case.select(*[F.col(f"best.row.{c}").alias(c) for c in CASE_COLUMNS], "version_count")


def open_status(status: Column | str) -> Column:
    """True when the status, without surrounding spaces, is 'open' in any case."""
    s = F.col(status) if isinstance(status, str) else status
    return F.lower(F.trim(s)) == "open"
