"""Landing: daily files and topic messages into keyed landing tables.

Daily files arrive as ``(file_name, line_no, line)`` rows; lines are validated
by position, typed, and landed one row per key with the last line winning.
Rejected lines are quarantined for repair. Topic messages are parsed into
typed rows with the same rules batch and streaming share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions import lines as L
from caseflow.functions import messages as M
from caseflow.functions.times import ts_lit
from caseflow.operators.dedupe import latest_per_key
from caseflow.plans.common import Tables, daily_run_time, new_warehouse
from caseflow.schemas import (CASE_COLUMNS, CASE_TYPES, LANDED_CASE_COLUMNS, LANDED_SURVEY_COLUMNS,
                              SURVEY_COLUMNS, SURVEY_TYPES)
from caseflow.sources.keyed import KeyedTable
from caseflow.sources.landed import LandedTable
from caseflow.sources.tables import Warehouse

CASE_DAILY, CASE_REALTIME = "case_daily", "case_realtime"
SURVEY_DAILY, SURVEY_REALTIME = "survey_daily", "survey_realtime"
CASE_KEY = ["case_no", "last_modified_timestamp"]
SURVEY_KEY = ["survey_id", "case_no"]
LANDING_KEYS = {CASE_DAILY: CASE_KEY, CASE_REALTIME: CASE_KEY, SURVEY_DAILY: SURVEY_KEY, SURVEY_REALTIME: SURVEY_KEY}


def case_file_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed case rows with their line position, rejected lines with a reason)."""
    d = L.data_lines(lines, L.CASE_FILE_PREFIX).withColumn("reason", L.case_line_reason(F.col("_f")))
    accepted = d.where(F.col("reason").isNull()).select("file_name", "line_no", *L.case_fields(F.col("_f")))
    rejected = d.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def survey_file_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted survey rows with their line position, rejected lines with a reason)."""
    d = L.data_lines(lines, L.SURVEY_FILE_PREFIX).withColumn("reason", L.survey_line_reason(F.col("_f")))
    accepted = d.where(F.col("reason").isNull()).select("file_name", "line_no", *L.survey_fields(F.col("_f")))
    rejected = d.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def columns_of(table: str) -> T.StructType:
    """The columns of a landing table: those of its records and the landing time."""
    columns, types = (CASE_COLUMNS, CASE_TYPES) if table.startswith("case") else (SURVEY_COLUMNS, SURVEY_TYPES)
    return T.StructType([T.StructField(c, types[c]) for c in columns] + [T.StructField("row_insertion_dttm", T.TimestampType())])


def landing_table(wh: Warehouse, table: str) -> LandedTable:
    """A landing table of the warehouse, which files, streams and recovered records share."""
    return LandedTable(wh.spark, wh.path(table), LANDING_KEYS[table], columns_of(table))


def land(wh: Warehouse, table: str, rows: DataFrame, as_of: dt.datetime) -> None:
    """Write rows (one per key) stamped ``as_of``, except those the table already shows."""
    store = landing_table(wh, table)
    store.write(store.changes(rows).withColumn("row_insertion_dttm", ts_lit(as_of)))


def set_aside(wh: Warehouse, table: str, key: list[str], rejected: DataFrame, as_of: dt.datetime) -> None:
    """Keep rejected input of ``table`` for repair, each piece once."""
    KeyedTable(wh.spark, key, wh.path(f"{table}_rejects")).write_changes(
        rejected.distinct(), {"quarantined_at": ts_lit(as_of)})


def read_landed(wh: Warehouse, table: str) -> DataFrame:
    """A landing table's rows, one per key."""
    return landing_table(wh, table).read()


def land_files(wh: Warehouse, table: str, accepted: DataFrame, rejected: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Land accepted lines, the last per key by file and line number; set rejects aside."""
    last = latest_per_key(accepted, LANDING_KEYS[table], ["file_name", "line_no"])
    land(wh, table, last.drop("file_name", "line_no"), as_of)
    set_aside(wh, table, ["file_name", "line_no"], rejected, as_of)
    return read_landed(wh, table)


def land_case_files(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Land the daily case files into the daily case landing table."""
    lines = Tables(spark, tables_dir)["daily_lines"]
    wh = new_warehouse(spark, "landing", warehouse)
    return land_files(wh, CASE_DAILY, *case_file_rows(lines), daily_run_time(as_of))


def land_survey_files(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Land the daily survey files into the daily survey landing table, answers as text."""
    lines = Tables(spark, tables_dir)["daily_lines"]
    wh = new_warehouse(spark, "landing", warehouse)
    return land_files(wh, SURVEY_DAILY, *survey_file_rows(lines), daily_run_time(as_of))


def daily_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the daily files that landing rejects, with the reason."""
    lines = Tables(spark, tables_dir)["daily_lines"]
    return case_file_rows(lines)[1].unionByName(survey_file_rows(lines)[1])


def landing_latest_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The case landing table as a keyed store shows it: last write per feed and version."""
    landed = Tables(spark, tables_dir)["case_versions"].select(*LANDED_CASE_COLUMNS)
    return latest_per_key(landed, ["feed", "case_no", "last_modified_timestamp"])


def landing_latest_surveys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The survey landing table as a keyed store shows it: last write per feed and response."""
    landed = Tables(spark, tables_dir)["survey_responses"].select(*LANDED_SURVEY_COLUMNS)
    return latest_per_key(landed, ["feed", "survey_id", "case_no"])


def parse_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed case rows from the case topic's messages."""
    return M.parse_case_messages(Tables(spark, tables_dir)["topic_messages"])


def parse_survey_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey rows from the survey topic's messages."""
    return M.parse_survey_messages(Tables(spark, tables_dir)["topic_messages"])


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that are invalid JSON or hold rejected objects."""
    return M.message_rejects(Tables(spark, tables_dir)["topic_messages"])
