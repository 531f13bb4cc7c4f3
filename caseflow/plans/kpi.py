"""Batch KPI jobs and the breakdowns they are built from.

The case KPI reports the all-time number of stored case versions, all-time
counts per priority name, and counts per status within a period; the survey
KPI reports the all-time number of stored surveys and counts per overall
sentiment within a period. Periods end at the run time ``as_of`` (inclusive):
hour, day (since midnight yesterday), week (since midnight seven days ago) and
month (since midnight one calendar month ago). Each row is written once to its
period table, keyed by ``ts``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side
from caseflow.functions.scores import answer_bands, sentiment
from caseflow.functions.times import in_window, period_start, ts_lit
from caseflow.operators import cases as case_ops
from caseflow.operators.kpi import case_kpi_row, priority_lookup, survey_kpi_row, with_priority
from caseflow.plans.common import Tables, new_warehouse, resolve_as_of
from caseflow.plans.facts import (FACT_CASE, FACT_SURVEY, fact_surveys_at, fact_versions_at, stored_surveys,
                                  stored_versions)
from caseflow.plans.totals import stored_totals
from caseflow.sources.keyed import KeyedTable
from caseflow.sources.tables import Warehouse

# Batch KPI modes as the scheduler passes them.
MODES = {"1": "hour", "2": "day", "3": "week", "4": "month"}


def _store(wh: Warehouse, name: str) -> KeyedTable:
    return KeyedTable(wh.spark, ["ts"], wh.path(name))


def write_kpi_row(wh: Warehouse, name: str, row: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Write a KPI row keyed by ``ts`` and return it as stored."""
    store = _store(wh, name)
    store.write_changes(row.coalesce(1), {})  # a run repeated with the same result adds no row
    return store.read(F.col("ts") == ts_lit(as_of))


def case_kpi(spark: SparkSession, tables_dir: str, period: str, as_of=None,
             warehouse: str | None = None) -> DataFrame:
    """The case KPI row for ``period`` at ``as_of``, written to ``case_kpi_<period>``."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    row = case_kpi_row(fact_versions_at(t, run_at), priority_lookup(t["categories"], t["priorities"]),
                       run_at, period, t["categories"])
    return write_kpi_row(new_warehouse(spark, "kpi", warehouse), f"case_kpi_{period}", row, run_at)


def survey_kpi(spark: SparkSession, tables_dir: str, period: str, as_of=None,
               warehouse: str | None = None) -> DataFrame:
    """The survey KPI row for ``period`` at ``as_of``, written to ``survey_kpi_<period>``."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["survey_responses"])
    row = survey_kpi_row(fact_surveys_at(t, run_at), run_at, period)
    return write_kpi_row(new_warehouse(spark, "kpi", warehouse), f"survey_kpi_{period}", row, run_at)


def run_kpis(wh: Warehouse, categories: DataFrame, priorities: DataFrame, period: str,
             as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The production KPI step: both rows from the stored fact tables of ``wh``
    (no landing history is re-read or de-duplicated), written to the period
    tables and returned as stored. All-time totals come from kept counts, so only
    facts stored since the period's start or the last totals are read."""
    start = period_start(period, as_of)
    case_row = case_kpi_row(stored_versions(wh, as_of, start), priority_lookup(categories, priorities), as_of,
                            period, categories, stored_totals(wh, FACT_CASE, as_of))
    survey_row = survey_kpi_row(stored_surveys(wh, as_of, start), as_of, period, stored_totals(wh, FACT_SURVEY, as_of))
    return (write_kpi_row(wh, f"case_kpi_{period}", case_row, as_of),
            write_kpi_row(wh, f"survey_kpi_{period}", survey_row, as_of))


def case_kpi_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case KPI over the last hour."""
    return case_kpi(spark, tables_dir, "hour", as_of)


def case_kpi_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case KPI since midnight yesterday."""
    return case_kpi(spark, tables_dir, "day", as_of)


def case_kpi_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case KPI since midnight seven days ago."""
    return case_kpi(spark, tables_dir, "week", as_of)


def case_kpi_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Case KPI since midnight one calendar month ago."""
    return case_kpi(spark, tables_dir, "month", as_of)


def survey_kpi_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Survey KPI over the last hour."""
    return survey_kpi(spark, tables_dir, "hour", as_of)


def survey_kpi_day(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Survey KPI since midnight yesterday."""
    return survey_kpi(spark, tables_dir, "day", as_of)


def survey_kpi_week(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Survey KPI since midnight seven days ago."""
    return survey_kpi(spark, tables_dir, "week", as_of)


def survey_kpi_month(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Survey KPI since midnight one calendar month ago."""
    return survey_kpi(spark, tables_dir, "month", as_of)


def batch_kpi_entry(spark: SparkSession, tables_dir: str, mode: str = "2", as_of=None,
                    warehouse: str | None = None) -> DataFrame:
    """The batch KPI job: ``mode`` '1'..'4' picks hour, day, week or month.

    A bad mode is rejected before any work. Both rows are computed once,
    written to their period tables, and returned side by side (joined on ts).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, got {mode!r}")
    period = MODES[mode]
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"], t["survey_responses"])
    wh = new_warehouse(spark, "kpi", warehouse)
    case_row = write_kpi_row(wh, f"case_kpi_{period}", case_kpi_row(
        fact_versions_at(t, run_at), priority_lookup(t["categories"], t["priorities"]), run_at, period,
        t["categories"]), run_at)
    survey_row = write_kpi_row(wh, f"survey_kpi_{period}", survey_kpi_row(
        fact_surveys_at(t, run_at), run_at, period), run_at)
    return (case_row.join(survey_row, "ts")
            .select(F.lit(period).alias("period"), "all_cases", "priority_wise_case_count", "case_by_status",
                    "total_survey", "survey_resp_type_count", "ts"))


def print_kpi(row: DataFrame) -> None:
    """Print KPI rows untruncated (the lists can be long)."""
    row.show(truncate=False)


# Breakdowns ------------------------------------------------------------------------------

def total_cases(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All stored case versions (a case opened and closed counts twice)."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    return fact_versions_at(t, run_at).agg(F.count(F.lit(1)).alias("all_cases"))


def cases_by_priority(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored case versions per priority name, through category and sub-category."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    joined = with_priority(fact_versions_at(t, run_at), priority_lookup(t["categories"], t["priorities"]),
                           bound=t["categories"])
    return joined.groupBy("priority").agg(F.count(F.lit(1)).alias("total_cases"))


def cases_by_severity(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored case versions per priority name and severity."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    joined = with_priority(fact_versions_at(t, run_at), priority_lookup(t["categories"], t["priorities"]),
                           bound=t["categories"])
    return joined.groupBy("priority", "severity").agg(F.count(F.lit(1)).alias("total_cases"))


def cases_by_status(spark: SparkSession, tables_dir: str, as_of=None, lo=None, hi=None) -> DataFrame:
    """Stored case versions per status (as stored) first landed in ``(lo, hi]``.

    The default window is the last week: since midnight seven days before
    ``as_of``'s date, up to ``as_of``.
    """
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    lo = period_start("week", run_at) if lo is None else lo
    hi = run_at if hi is None else hi
    return (fact_versions_at(t, run_at).where(in_window("t", lo, hi))
            .groupBy("status").agg(F.count(F.lit(1)).alias("case_count")))


def case_priority_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category and sub-category with its priority name and severity."""
    t = Tables(spark, tables_dir)
    return priority_lookup(t["categories"], t["priorities"])


def survey_answer_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed survey's five answers banded negative, neutral or positive."""
    s = Tables(spark, tables_dir)["survey_responses"]
    bands = answer_bands()
    return s.select("survey_id", "case_no", *[c.alias(n) for n, c in bands.items()])


def survey_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed survey's overall sentiment by vote of its bands."""
    s = Tables(spark, tables_dir)["survey_responses"]
    return s.select("survey_id", "case_no", sentiment().alias("sentiment"))


def surveys_by_sentiment(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored surveys per overall sentiment, all time."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["survey_responses"])
    return (fact_surveys_at(t, run_at).groupBy(sentiment().alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("response_count")))


def total_surveys(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All stored surveys, the survey KPI's total."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["survey_responses"])
    return fact_surveys_at(t, run_at).agg(F.count(F.lit(1)).alias("total_survey"))


def _centre_of_case(t: Tables, run_at: dt.datetime) -> DataFrame:
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(run_at))
    return case_ops.current_state(landed).select("case_no", "call_center_id")


def sentiment_by_call_center(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored surveys per call centre of the case's current state and sentiment."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"], t["survey_responses"])
    surveys = fact_surveys_at(t, run_at).select("case_no", sentiment().alias("sentiment"))
    joined = surveys.join(_centre_of_case(t, run_at), "case_no", "left")
    return joined.groupBy("call_center_id", "sentiment").agg(F.count(F.lit(1)).alias("response_count"))


def open_backlog_by_priority(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cases whose current status is open (any case, spaces ignored) per priority name."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(run_at))
    current = case_ops.current_state(landed).where(case_ops.open_status("status"))
    cat = t["categories"].select(F.col("category_key").alias("category"),
                                 F.col("sub_category_key").alias("sub_category"),
                                 F.col("priority").alias("_pk"))
    pri = t["priorities"].select(F.col("priority_key").alias("_pk"), "priority")
    joined = (current.select("category", "sub_category")
              .join(small_side(cat, bound=t["categories"]), ["category", "sub_category"], "left")
              .join(small_side(pri, bound=t["priorities"]), "_pk", "left"))
    return joined.groupBy("priority").agg(F.count(F.lit(1)).alias("open_cases"))


def status_counts_by_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored case versions per UTC hour of first landing and status."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    return (fact_versions_at(t, run_at).groupBy(F.date_trunc("hour", "t").alias("hour_start"), "status")
            .agg(F.count(F.lit(1)).alias("case_count")))


def survey_response_rate_by_call_center(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per call centre: cases, how many hold a stored survey, and the share."""
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"], t["survey_responses"])
    surveyed = (fact_surveys_at(t, run_at).select("case_no").distinct()
                .withColumn("_surveyed", F.lit(1)))
    cases = _centre_of_case(t, run_at).join(surveyed, "case_no", "left")
    return (cases.groupBy("call_center_id")
            .agg(F.count(F.lit(1)).alias("cases"),
                 F.count("_surveyed").alias("surveyed"))
            .withColumn("response_rate", F.col("surveyed").cast("double") / F.col("cases").cast("double")))

