"""Forecasts of new cases, to plan the staff of call centres."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side
from caseflow.functions.times import midnight, ts_lit, utc
from caseflow.operators.cases import current_state
from caseflow.plans.common import Tables

WEEKS = 6  # of history behind a forecast
LATE_DAYS = 2  # the last days are still landing and would look too quiet


def new_cases(landed: DataFrame) -> DataFrame:
    """Each case once: ``call_center_id`` of its current state and ``created``, the date of
    its earliest creation time. Cases that lack either are left out."""
    first = landed.groupBy("case_no").agg(F.to_date(F.min("create_timestamp")).alias("created"))
    return (current_state(landed).select("case_no", "call_center_id").join(first, "case_no")
            .where(F.col("created").isNotNull() & F.col("call_center_id").isNotNull()))


def forecast_cases(landed: DataFrame, centres: DataFrame, at: dt.datetime, days: int = 14) -> DataFrame:
    """Expected new cases per centre and day: ``call_center_id, forecast_date, expected_cases``.

    A centre's cases a day over the last weeks, times how busy that day of the week is in
    all centres together. A single centre has too few cases a day to show its own week;
    pooled, the pattern is steady. Without any history every forecast is 0.
    """
    day = midnight(at).date()
    end = day - dt.timedelta(days=LATE_DAYS)
    start = end - dt.timedelta(weeks=WEEKS)
    recent = new_cases(landed.where(F.col("row_insertion_dttm") < ts_lit(at))).where(F.col("created").between(start, end - dt.timedelta(days=1)))
    counts = recent.groupBy("call_center_id", F.weekday("created").alias("weekday")).agg(F.count("*").alias("n"))
    # A history shorter than the window has its own number of days; whole weeks keep weekdays equal.
    first = recent.agg(F.min("created").alias("first")).first()["first"]
    weeks = WEEKS if first is None else max(1, min(WEEKS, round((end - first).days / 7)))
    by_centre = counts.groupBy("call_center_id").agg((F.sum("n") / (7 * weeks)).alias("a_day"))
    by_weekday = {row["weekday"]: row["n"] for row in counts.groupBy("weekday").agg(F.sum("n").alias("n")).collect()}
    mean = sum(by_weekday.values()) / 7 or 1
    dates = [day + dt.timedelta(days=k) for k in range(days)]
    busy = F.array(*[F.struct(F.lit(d).alias("date"), F.lit(by_weekday.get(d.weekday(), 0) / mean).alias("factor")) for d in dates])
    return (centres.select("call_center_id").distinct().join(small_side(by_centre, bound=centres), "call_center_id", "left")
            .select("call_center_id", F.coalesce("a_day", F.lit(0.0)).alias("a_day"), F.explode(busy).alias("on"))
            .select("call_center_id", F.col("on.date").alias("forecast_date"), (F.col("a_day") * F.col("on.factor")).alias("expected_cases")))


def forecast_cases_by_call_center(spark: SparkSession, tables_dir: str, at="2024-03-18") -> DataFrame:
    """New cases that each call centre can expect on each of the 14 days from ``at`` on,
    from what had landed by then."""
    t = Tables(spark, tables_dir)
    return forecast_cases(t["case_versions"], t["call_centers"], utc(at))
