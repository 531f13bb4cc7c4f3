"""From raw daily files and topic messages to the wide table and the KPIs, in one job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions import messages as M
from caseflow.operators.cases import combine_feeds
from caseflow.operators.dedupe import latest_per_key
from caseflow.plans import landing as L
from caseflow.plans.common import Tables, daily_run_time, new_warehouse
from caseflow.plans.facts import FACT_CASE, FACT_SURVEY, store_cases, store_surveys
from caseflow.plans.kpi import run_kpis
from caseflow.plans.wide import dims_of, run_wide_load
from caseflow.schemas import CASE_COLUMNS, CASE_VERSION_KEY, SURVEY_COLUMNS
from caseflow.sources.tables import Warehouse

REPORT_COLUMNS = ["case_no", "status", "create_timestamp", "last_modified_timestamp", "product_department",
                  "country_name", "case_priority", "case_severity", "call_center_location", "emp_email",
                  "survey_id", "q1", "q2", "q3", "q4", "q5", "survey_timestamp", "case_create_date"]
OFFSET = ["topic", "partition_no", "offset_no"]


def land_feeds(wh: Warehouse, lines: DataFrame, messages: DataFrame, as_of: dt.datetime) -> None:
    """Land both daily files and both topics; lines and messages with faults are set aside."""
    L.land_files(wh, L.CASE_DAILY, *L.case_file_rows(lines), as_of)
    L.land_files(wh, L.SURVEY_DAILY, *L.survey_file_rows(lines), as_of)
    for table, columns, parse in ((L.CASE_REALTIME, CASE_COLUMNS, M.parse_case_messages),
                                  (L.SURVEY_REALTIME, SURVEY_COLUMNS, M.parse_survey_messages)):
        rows = parse(messages, carry=[M.OBJECT_NO])
        last = latest_per_key(rows, L.LANDING_KEYS[table], ["offset_no", "partition_no", M.OBJECT_NO])
        L.land(wh, table, last.select(*columns), as_of)
    L.set_aside(wh, "topic", OFFSET, M.message_rejects(messages), as_of)


def _new_in(wh: Warehouse, fact: str, feeds: dict[str, str]) -> tuple[DataFrame, Callable[[], None]]:
    """Rows that landed in either feed since the last load of ``fact``, and what marks them as loaded."""
    tables = {feed: L.landing_table(wh, name) for feed, name in feeds.items()}
    found = {feed: table.unread(fact) for feed, table in tables.items()}

    def mark() -> None:
        for feed, table in tables.items():
            table.mark_read(fact, found[feed][1])

    return combine_feeds(found["daily"][0], found["realtime"][0]), mark


def load_landed_cases(wh: Warehouse, dims: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Store the case versions that files and streams have landed since the last load.

    Versions with a broken reference are set aside. Each feed is marked after the data is
    written; what lands during a load is left to the next one. Returns the fact table.
    """
    rows, mark = _new_in(wh, FACT_CASE, {"daily": L.CASE_DAILY, "realtime": L.CASE_REALTIME})
    load = store_cases(wh, rows, dims, as_of)
    L.set_aside(wh, FACT_CASE, CASE_VERSION_KEY, load.orphans, as_of)
    mark()
    return load.stored


def load_landed_surveys(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Store the surveys that files and streams have landed since the last load."""
    rows, mark = _new_in(wh, FACT_SURVEY, {"daily": L.SURVEY_DAILY, "realtime": L.SURVEY_REALTIME})
    load = store_surveys(wh, rows, as_of)
    mark()
    return load.stored


def load_feeds(wh: Warehouse, t: Tables, as_of: dt.datetime) -> DataFrame:
    """Load facts from the landing tables, then the wide table; returns the wide table."""
    load_landed_cases(wh, t.fact_dimensions(), as_of)
    load_landed_surveys(wh, as_of)
    return run_wide_load(wh, dims_of(t))


def warehouse_from_raw_feeds(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None,
                             period: str = "day") -> DataFrame:
    """Land files and topics, load facts and the wide table, write the KPI rows of
    ``period``; returns the wide table's reporting columns.

    Every step skips what it stored before, so a stopped job is simply run again,
    and a second run over the same input adds nothing.
    """
    t = Tables(spark, tables_dir)
    run_at, wh = daily_run_time(as_of), new_warehouse(spark, "raw-feeds", warehouse)
    land_feeds(wh, t["daily_lines"], t["topic_messages"], run_at)
    wide = load_feeds(wh, t, run_at)
    run_kpis(wh, t["categories"], t["priorities"], period, run_at)
    return wide.select(*REPORT_COLUMNS)
