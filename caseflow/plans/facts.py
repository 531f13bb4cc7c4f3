"""Incremental fact loads from the two landing feeds, with per-feed marks.

A run at ``as_of`` reads each feed's mark (none means load everything), takes
the rows landed after it and at or before ``as_of``, builds the rows to store,
appends them, and only then advances each feed's mark to the latest landing it
read. A run that stops between the data write and the mark write is repaired
by running it again: the case load skips versions already stored, the survey
load skips cases that already hold a survey.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.joins import null_safe_on, restrict_to_keys
from caseflow.functions.times import in_window, midnight, ts_lit, utc
from caseflow.operators import cases as case_ops
from caseflow.operators import surveys as survey_ops
from caseflow.plans.common import FEEDS, Tables, new_warehouse, resolve_as_of
from caseflow.schemas import (CASE_COLUMNS, CASE_VERSION_KEY, FACT_CASE_COLUMNS, FACT_CASE_SCHEMA,
                              FACT_SURVEY_COLUMNS, FACT_SURVEY_SCHEMA, LANDED_CASE_COLUMNS, SURVEY_COLUMNS)
from caseflow.sources.tables import Warehouse

FACT_CASE = "fact_case"
FACT_SURVEY = "fact_survey"
# Fact tables are partitioned by the UTC date they were stored on, so a reader of
# the rows stored after a mark only lists and scans the partitions since then.
LOAD_DATE = "load_date"


def append_facts(wh: Warehouse, rows: DataFrame, name: str, many_dates: bool = False) -> None:
    """Append fact rows partitioned by load date.

    One run stores a single date, so each task writes one file and no extra
    shuffle is needed. Writes spanning many dates (replays) get a rebalance
    hint, so adaptive execution groups rows by date into evenly sized files
    instead of every task writing a file per date. There, rows of one case are put next
    to each other: they are much alike, so files and later shuffles by case get smaller.
    """
    out = rows.withColumn(LOAD_DATE, F.to_date("row_insertion_dttm"))
    if many_dates:
        out = out.hint("rebalance", LOAD_DATE).sortWithinPartitions(LOAD_DATE, "case_no")
    wh.append(out, name, partition_by=[LOAD_DATE])


def read_facts(wh: Warehouse, name: str, after: dt.datetime | None = None) -> DataFrame:
    """The stored fact rows, or only those stored after ``after`` (partition-pruned)."""
    df = wh.read(name)
    if df is None:
        schema = FACT_CASE_SCHEMA if name == FACT_CASE else FACT_SURVEY_SCHEMA
        return wh.spark.createDataFrame([], schema)
    if after is not None:
        df = df.where((F.col(LOAD_DATE) >= F.lit(utc(after).date())) & (F.col("row_insertion_dttm") > ts_lit(after)))
    return df.drop(LOAD_DATE)


@dataclass
class FactLoad:
    """What one run stored and what it rejected."""
    stored: DataFrame
    duplicates: DataFrame | None = None
    orphans: DataFrame | None = None
    marks: dict | None = None


def mark_name(fact: str, feed: str) -> str:
    return f"{fact}__{feed}"


def feed_delta(landed: DataFrame, marks: dict[str, dt.datetime | None], as_of: dt.datetime,
               lookback: dt.timedelta | None = None) -> DataFrame:
    """Rows of each feed landed after that feed's mark and at or before ``as_of``.

    ``lookback`` re-reads that much before each mark, for rows whose landing
    commits late with an earlier stamp; the loads skip what is already stored,
    so the overlap adds nothing.
    """
    cond = F.lit(False)
    for feed in FEEDS:
        mark = marks.get(feed)
        if mark is not None and lookback:
            mark = mark - lookback
        cond = cond | ((F.col("feed") == feed) & in_window("row_insertion_dttm", mark, as_of))
    return landed.where(cond)


def read_marks(wh: Warehouse, fact: str) -> dict[str, dt.datetime | None]:
    return {feed: (utc(m) if (m := wh.read_mark(mark_name(fact, feed))) else None) for feed in FEEDS}


def next_marks(delta: DataFrame) -> dict[str, dt.datetime]:
    """Latest landing per feed in the delta; feeds with no rows are absent."""
    rows = delta.groupBy("feed").agg(F.max("row_insertion_dttm").alias("m")).collect()
    return {r["feed"]: utc(r["m"]) for r in rows if r["feed"] in FEEDS}


def advance_marks(wh: Warehouse, fact: str, marks: dict[str, dt.datetime]) -> None:
    for feed, m in marks.items():
        wh.advance_mark(mark_name(fact, feed), m)


# Case facts -----------------------------------------------------------------------------

def run_case_load(wh: Warehouse, landed: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime,
                  stop_before_marks: bool = False, lookback: dt.timedelta | None = None) -> FactLoad:
    """One run of the case fact load over a landing history with landing times.

    The rows landed after each feed's mark are stored by ``store_cases``.
    """
    marks = read_marks(wh, FACT_CASE)
    delta = feed_delta(landed.select(*LANDED_CASE_COLUMNS), marks, as_of, lookback)
    new_marks = next_marks(delta)  # taken before the write, from the rows read
    load = store_cases(wh, delta, dims, as_of)
    if not stop_before_marks:
        advance_marks(wh, FACT_CASE, new_marks)
    load.marks = new_marks
    return load


def store_cases(wh: Warehouse, delta: DataFrame, dims: dict[str, DataFrame], as_of: dt.datetime) -> FactLoad:
    """Store the case versions of newly landed rows.

    Versions are distinct ``(case_no, status, last_modified_timestamp)`` of the
    delta with content from their earliest-landed row; versions with a broken
    reference are rejected; versions already stored are skipped.
    """
    flagged = case_ops.with_reference_flags(case_ops.versions(delta), dims["employees"],
                                            dims["call_centers"], dims["categories"], dims["products"])
    accepted = flagged.where(~case_ops.any_bad_reference())
    if wh.read(FACT_CASE) is not None:
        stored = restrict_to_keys(read_facts(wh, FACT_CASE).select(*CASE_VERSION_KEY), delta, "case_no")
        accepted = accepted.join(stored,
                                 null_safe_on(accepted, stored, CASE_VERSION_KEY), "left_anti")
    rows = accepted.select(*CASE_COLUMNS, ts_lit(as_of).alias("row_insertion_dttm"), F.col("t").alias("landed_at"))
    append_facts(wh, rows, FACT_CASE)
    dup_keys = (delta.groupBy(*CASE_VERSION_KEY).count().where(F.col("count") > 1).drop("count"))
    duplicates = delta.join(dup_keys, null_safe_on(delta, dup_keys, CASE_VERSION_KEY), "left_semi")
    orphans = flagged.where(case_ops.any_bad_reference())
    return FactLoad(read_facts(wh, FACT_CASE), duplicates, orphans)


def load_fact_case(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Load new case versions of both feeds into the case fact table; returns the table."""
    t = Tables(spark, tables_dir)
    landed = t["case_versions"]
    run_at = resolve_as_of(as_of, landed)
    wh = new_warehouse(spark, "facts", warehouse)
    return run_case_load(wh, landed, t.fact_dimensions(), run_at).stored.select(*FACT_CASE_COLUMNS)


def fact_case_rerun(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """A case load stopped after its data write and run again: stores each version once."""
    t = Tables(spark, tables_dir)
    landed = t["case_versions"]
    run_at = resolve_as_of(as_of, landed)
    wh = new_warehouse(spark, "facts", warehouse)
    run_case_load(wh, landed, t.fact_dimensions(), run_at, stop_before_marks=True)
    return run_case_load(wh, landed, t.fact_dimensions(), run_at).stored.select(*FACT_CASE_COLUMNS)


def fact_case_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case versions landed more than once: row count and number of feeds."""
    landed = Tables(spark, tables_dir)["case_versions"]
    return (landed.groupBy(*CASE_VERSION_KEY)
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("feed").alias("feed_count"))
            .where(F.col("row_count") > 1))


def fact_case_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed case rows with at least one reference that matches no dimension row."""
    t = Tables(spark, tables_dir)
    dims = t.fact_dimensions()
    flagged = case_ops.with_reference_flags(
        t["case_versions"].select("case_no", "last_modified_timestamp", "feed", "created_employee_key",
                                  "call_center_id", "category", "product_code"),
        dims["employees"], dims["call_centers"], dims["categories"], dims["products"])
    return (flagged.where(case_ops.any_bad_reference())
            .select("case_no", "last_modified_timestamp", "feed", *case_ops.REFERENCE_FLAGS))


def landing_high_water_marks(spark: SparkSession, tables_dir: str, as_of=None,
                             warehouse: str | None = None) -> DataFrame:
    """Per landing source and feed: the latest landing time at or before ``as_of``.

    The marks are also recorded in the warehouse's mark tables, where a mark
    only moves forward (a feed with no rows keeps its mark absent).
    """
    t = Tables(spark, tables_dir)
    cases, surveys = t["case_versions"], t["survey_responses"]
    run_at = resolve_as_of(as_of, cases, surveys)

    def marks(df: DataFrame, source: str) -> DataFrame:
        return (df.where(F.col("row_insertion_dttm") <= ts_lit(run_at)).groupBy("feed")
                .agg(F.max("row_insertion_dttm").alias("last_modified_ts"))
                .select(F.lit(source).alias("source"), "feed",
                        F.to_date("last_modified_ts").alias("last_modified_date"), "last_modified_ts"))

    computed = marks(cases, "case").unionByName(marks(surveys, "survey"))
    wh = new_warehouse(spark, "marks", warehouse)
    for r in computed.collect():  # one row per source and feed
        name = f"landing_{r['source']}__{r['feed']}"
        current = wh.read_mark(name)
        new = utc(r["last_modified_ts"])
        if current is None or new > utc(current):
            wh.advance_mark(name, new)
    return computed


def case_delta_since_mark(spark: SparkSession, tables_dir: str, feed: str = "daily",
                          mark="middle", as_of=None) -> DataFrame:
    """Rows of ``feed`` landed strictly after ``mark`` and at or before ``as_of``.

    ``mark=None`` means no mark yet (every row up to ``as_of``); the default
    ``"middle"`` is the midnight starting the middle day of the feed's history,
    as a mark held half-way through an incremental schedule."""
    landed = Tables(spark, tables_dir)["case_versions"]
    run_at = resolve_as_of(as_of, landed)
    rows = landed.where(F.col("feed") == feed)
    if mark == "middle":
        mark = middle_midnight(rows)
    return rows.where(in_window("row_insertion_dttm", utc(mark) if mark else None, run_at))


def middle_midnight(landed: DataFrame) -> dt.datetime:
    """The UTC midnight starting the day that holds the middle of the landing history."""
    b = landed.agg(F.min("row_insertion_dttm").alias("lo"), F.max("row_insertion_dttm").alias("hi")).first()
    lo, hi = utc(b["lo"]), utc(b["hi"])
    return midnight(lo + (hi - lo) / 2)


# Survey facts ---------------------------------------------------------------------------

def run_survey_load(wh: Warehouse, landed: DataFrame, as_of: dt.datetime,
                    stop_before_marks: bool = False, lookback: dt.timedelta | None = None,
                    compare: str = "text") -> FactLoad:
    """One run of the survey fact load over a landing history with landing times."""
    marks = read_marks(wh, FACT_SURVEY)
    delta = feed_delta(landed, marks, as_of, lookback)
    new_marks = next_marks(delta)
    load = store_surveys(wh, delta, as_of, compare)
    if not stop_before_marks:
        advance_marks(wh, FACT_SURVEY, new_marks)
    load.marks = new_marks
    return load


def store_surveys(wh: Warehouse, delta: DataFrame, as_of: dt.datetime, compare: str = "text") -> FactLoad:
    """Select one survey per case from newly landed rows; skip cases already stored."""
    candidates = survey_ops.select_surveys(delta, compare=compare)
    stored = read_facts(wh, FACT_SURVEY).select("case_no")
    if wh.read(FACT_SURVEY) is not None:
        stored = restrict_to_keys(stored, delta, "case_no")
    chosen = survey_ops.new_surveys(candidates, stored)
    rows = chosen.select(*SURVEY_COLUMNS, ts_lit(as_of).alias("row_insertion_dttm"),
                         F.col("row_insertion_dttm").alias("landed_at"))
    append_facts(wh, rows, FACT_SURVEY)
    return FactLoad(read_facts(wh, FACT_SURVEY))


def load_fact_survey(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None,
                     compare: str = "text") -> DataFrame:
    """Load surveys into the survey fact table; returns the table. Answers
    compare as text by default ('9' beats '10'); ``compare="numeric"`` compares
    their whole-number values."""
    landed = Tables(spark, tables_dir)["survey_responses"]
    run_at = resolve_as_of(as_of, landed)
    wh = new_warehouse(spark, "facts", warehouse)
    return run_survey_load(wh, landed, run_at, compare=compare).stored.select(*FACT_SURVEY_COLUMNS)


def fact_survey_rerun(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """A survey load stopped after its data write and run again: stores nothing twice."""
    landed = Tables(spark, tables_dir)["survey_responses"]
    run_at = resolve_as_of(as_of, landed)
    wh = new_warehouse(spark, "facts", warehouse)
    run_survey_load(wh, landed, run_at, stop_before_marks=True)
    return run_survey_load(wh, landed, run_at).stored.select(*FACT_SURVEY_COLUMNS)


def stored_versions(wh: Warehouse, as_of: dt.datetime, after: dt.datetime | None = None) -> DataFrame:
    """Case versions stored by ``as_of`` with their first landing time ``t``,
    read from the fact table (already one row per version). With ``after``, those stored
    later, which include all landed later."""
    return (read_facts(wh, FACT_CASE, after).where(F.col("row_insertion_dttm") <= ts_lit(as_of))
            .withColumnRenamed("landed_at", "t"))


def stored_surveys(wh: Warehouse, as_of: dt.datetime, after: dt.datetime | None = None) -> DataFrame:
    """Surveys stored by ``as_of`` (and later than ``after``) with the landing time ``t`` of their row."""
    return (read_facts(wh, FACT_SURVEY, after).where(F.col("row_insertion_dttm") <= ts_lit(as_of))
            .withColumnRenamed("landed_at", "t"))


# Declarative forms used by reports and KPIs -----------------------------------------------

def fact_versions_at(t: Tables, as_of: dt.datetime) -> DataFrame:
    """The versions a first case load at ``as_of`` stores, each with its time ``t``
    (the earliest landing of its key), computed without writing."""
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(as_of))
    dims = t.fact_dimensions()
    return case_ops.accepted_versions(landed, dims["employees"], dims["call_centers"],
                                      dims["categories"], dims["products"])


def fact_surveys_at(t: Tables, as_of: dt.datetime) -> DataFrame:
    """The surveys a first survey load at ``as_of`` stores, each with its time
    ``t`` (the landing time of the row it came from), computed without writing."""
    landed = t["survey_responses"].where(F.col("row_insertion_dttm") <= ts_lit(as_of))
    return survey_ops.select_surveys(landed).withColumn("t", F.col("row_insertion_dttm"))


def case_current_state(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each case's latest landed version at ``as_of`` plus its number of versions."""
    landed = Tables(spark, tables_dir)["case_versions"]
    run_at = resolve_as_of(as_of, landed)
    return case_ops.current_state(landed.where(F.col("row_insertion_dttm") <= ts_lit(run_at)))


def earliest_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case's earliest landed responses, ties included."""
    return survey_ops.earliest_surveys(Tables(spark, tables_dir)["survey_responses"])


def best_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, responses holding the top q1, q2, q3 and q5 at once (text order)."""
    return survey_ops.best_surveys(Tables(spark, tables_dir)["survey_responses"], "text")


def best_surveys_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, responses holding the top q1, q2, q3 and q5 at once (numeric order)."""
    return survey_ops.best_surveys(Tables(spark, tables_dir)["survey_responses"], "numeric")


def new_surveys(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Selected surveys landed after ``cut`` for cases with no survey stored at ``cut``.

    The default cut is the midnight starting the middle day of the landing history.
    """
    landed = Tables(spark, tables_dir)["survey_responses"]
    cut = middle_midnight(landed) if cut is None else utc(cut)
    stored = survey_ops.select_surveys(landed.where(F.col("row_insertion_dttm") <= ts_lit(cut)))
    later = survey_ops.select_surveys(landed.where(F.col("row_insertion_dttm") > ts_lit(cut)))
    return survey_ops.new_surveys(later, stored).select(*SURVEY_COLUMNS)
