"""The real-time KPI row of one micro-batch (parsed case objects made up here)."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.operators.kpi import priority_lookup
from caseflow.streaming.realtime_kpi import batch_row
from tests.helpers import write_dimensions, write_table
from caseflow.plans.common import Tables

SCHEMA = "category string, sub_category string, status string, _batch_ts timestamp"
TS = dt.datetime(2024, 1, 1, 12, 0)


def lookup(spark, folder):
    write_dimensions(spark, folder)
    t = Tables(spark, folder)
    return priority_lookup(t["categories"], t["priorities"])


def test_counts_of_known_categories(spark, tables_dir):
    rows = [("C1", "S1", "Open", TS), ("C1", "S1", "Open", TS), ("C1", "S2", "Closed", TS),
            ("C9", "S9", "Open", TS), ("C2", "S3", "Open", TS)]   # unknown category; unknown priority key
    got = batch_row(spark.createDataFrame(rows, SCHEMA), lookup(spark, tables_dir)).collect()
    assert len(got) == 1
    assert got[0]["case_status"] == ["Closed:1", "Open:2"]
    assert got[0]["priority_severity"] == ["High,Major:1", "Urgent,Critical:2"]
    assert got[0]["ts"] == TS


def test_only_unknown_categories_give_two_empty_lists(spark, tables_dir):
    rows = [("C9", "S9", "Open", TS)]
    got = batch_row(spark.createDataFrame(rows, SCHEMA), lookup(spark, tables_dir)).collect()
    assert [(r["case_status"], r["priority_severity"]) for r in got] == [([], [])]


def test_no_parsed_objects_give_no_row(spark, tables_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert batch_row(empty, lookup(spark, tables_dir)).count() == 0
