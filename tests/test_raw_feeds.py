"""The whole way from raw files and topics to the wide table, and what a rerun adds."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from caseflow.functions.messages import CASE_KEYS, SURVEY_KEYS
from caseflow.plans import raw_feeds, recovery
from caseflow.plans.common import Tables
from caseflow.sources.keyed import KeyedTable
from caseflow.sources.tables import Warehouse
from tests.helpers import rows_of, write_dimensions, write_table

AS_OF = "2024-01-05 00:00:00"
TABLES = ["case_daily", "case_realtime", "survey_daily", "survey_realtime", "fact_case", "fact_survey", "case_daily_rejects",
          "survey_daily_rejects", "topic_rejects", "fact_case_rejects"]


# Case and survey records made up for the tests.
def case_object(case_no, status="Open", modified="2024-01-02 00:00:00", product="10", centre="CC1"):
    return {"case_no": case_no, "created_employee_key": "1", "call_center_id": centre, "status": status,
            "category": "C1", "sub_category": "S1", "communication_mode": "Chat", "country_cd": "LA",
            "product_code": product, "last_modified_timestamp": modified, "create_timestamp": "2024-01-01 00:00:00"}


def survey_object(survey_id, case_no, q1="9"):
    return {"survey_id": survey_id, "case_no": case_no, "survey_timestamp": "2024-01-03 00:00:00",
            "Q1": q1, "Q2": "9", "Q3": "9", "Q4": "Y", "Q5": "9"}


def write_messages(spark, folder, values):
    rows = [(topic, 0, i, None, None, value if isinstance(value, str) else json.dumps(value))
            for i, (topic, value) in enumerate(values)]
    write_table(spark, folder, "topic_messages", rows, "topic string, partition_no int, offset_no long, "
                "msg_ts timestamp, msg_key string, value string")


def file_line(case_no, mode, centre="CC1"):
    return "\t".join([case_no, "2024-01-01 00:00:00", "2024-01-02 00:00:00", "1", centre, "Open", "C1", "S1", mode, "LA", "10"])


def stored_rows(wh):
    tables = {name: wh.read(name) for name in TABLES}
    return {name: 0 if table is None else table.count() for name, table in tables.items()}


def test_raw_feeds_reach_the_wide_table_once(spark, tables_dir, tmp_path):
    write_dimensions(spark, tables_dir)
    write_table(spark, tables_dir, "daily_lines", [
        ("cases/a.tsv", 1, "header"), ("cases/a.tsv", 2, file_line("1", "File")), ("cases/a.tsv", 3, "cut off"),
        ("cases/a.tsv", 4, file_line("3", "File", centre="unknown"))],
        "file_name string, line_no long, line string")
    write_messages(spark, tables_dir, [
        ("crm.cases", [case_object("1"), case_object("2")]), ("crm.cases", '[{"case_no":"4"'),
        ("crm.surveys", survey_object("S1", "2"))])
    root = str(tmp_path / "warehouse")
    wide = raw_feeds.warehouse_from_raw_feeds(spark, tables_dir, AS_OF, root)
    first = rows_of(wide)
    assert [(r[0], r[1], r[6], r[10], r[11]) for r in first] == [(1, "Open", "Urgent", "na", "na"), (2, "Open", "Urgent", "S1", "9")]
    wh = Warehouse(spark, root)
    stored = wh.read("fact_case")
    assert {r["case_no"]: r["communication_mode"] for r in stored.collect()} == {1: "File", 2: "Chat"}

    counts = stored_rows(wh)
    assert counts == {"case_daily": 2, "case_realtime": 2, "survey_daily": 0, "survey_realtime": 1, "fact_case": 2, "fact_survey": 1,
                      "case_daily_rejects": 1, "survey_daily_rejects": 0, "topic_rejects": 1, "fact_case_rejects": 1}
    assert KeyedTable(spark, ["ts"], wh.path("case_kpi_day")).read().first()["all_cases"] == 2
    for again in (AS_OF, "2024-01-06 00:00:00"):
        assert rows_of(raw_feeds.warehouse_from_raw_feeds(spark, tables_dir, again, root)) == first
        assert stored_rows(wh) == counts


def test_new_input_is_added_to_an_existing_warehouse(spark, tables_dir, tmp_path):
    write_dimensions(spark, tables_dir)
    write_table(spark, tables_dir, "daily_lines", [], "file_name string, line_no long, line string")
    write_messages(spark, tables_dir, [("other", "x")])
    root = str(tmp_path / "warehouse")
    assert raw_feeds.warehouse_from_raw_feeds(spark, tables_dir, AS_OF, root).count() == 0
    write_messages(spark, tables_dir, [("crm.cases", case_object("1"))])
    spark.catalog.clearCache()
    assert raw_feeds.warehouse_from_raw_feeds(spark, tables_dir, "2024-01-06 00:00:00", root).count() == 1


def test_lost_records_are_recovered_once(spark, tables_dir, tmp_path):
    write_messages(spark, tables_dir, [("crm.cases", case_object("1")), ("crm.surveys", survey_object("S1", "1"))])
    spool = [("f1", 1, "crm.cases", json.dumps([case_object("1"), case_object("2", "Old"), case_object("2", "New")])),
             ("f0", 9, "crm.cases", json.dumps(case_object("2", "Older"))),
             ("f1", 2, "crm.cases", json.dumps(case_object("3")) + " junk"),
             ("f1", 3, "crm.surveys", json.dumps(survey_object("S1", "2")).replace('"9"', "7.50", 1))]
    write_table(spark, tables_dir, "spool_lines", spool, "file_name string, line_no long, topic string, line string")
    root = str(tmp_path / "warehouse")
    found = recovery.recover_lost_records(spark, tables_dir, AS_OF, root)
    assert sorted((r["topic"], r["case_no"], r["status"], r["survey_id"], r["q1"]) for r in found.collect()) == [
        ("crm.cases", 2, "New", None, None), ("crm.surveys", 2, None, "S1", "7.50")]
    wh = Warehouse(spark, root)
    assert wh.read("case_realtime").count() == 1
    assert [r["offset_no"] for r in wh.read("spool_rejects").where(F.col("partition_no") == "f1").collect()] == [2]
    assert recovery.recover_lost_records(spark, tables_dir, AS_OF, root).count() == 0


def records_of(text, keys, timed):
    """Accepted records of one JSON text, parsed by the standard library."""
    def no_constant(name):
        raise ValueError(name)
    try:
        value = json.loads(text, parse_float=str, parse_int=str, parse_constant=no_constant)
    except ValueError:
        return []
    objects = value if isinstance(value, list) else [value]
    return [o for o in objects if isinstance(o, dict) and set(keys) <= set(o) and o[keys[0]] is not None
            and re.fullmatch(r" *[+-]?[0-9]+ *", o["case_no"] or "")
            and (timed is None or to_timestamp(o[timed]) is not None)]


def to_timestamp(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def test_recovery_agrees_with_a_plain_parse(spark, data_root):
    folder = f"{data_root}/odd"
    read = lambda name: Tables(spark, folder)[name].collect()
    lines = sorted(read("spool_lines"), key=lambda r: (r["file_name"].encode(), r["line_no"]))
    expected = {}
    for topic, keys, timed, key, content in (
            ("crm.cases", CASE_KEYS, "last_modified_timestamp", ("case_no", "last_modified_timestamp"), "status"),
            ("crm.surveys", SURVEY_KEYS, None, ("survey_id", "case_no"), "Q1")):
        known = {tuple(o[k] for k in key) for r in read("topic_messages") if r["topic"] == topic and r["value"] is not None
                 for o in records_of(r["value"], keys, timed)}
        for r in lines:
            for o in records_of(r["line"], keys, timed) if r["topic"] == topic else []:
                if tuple(o[k] for k in key) not in known:
                    expected[(topic, *(o[k] for k in key))] = o[content]
    found = {(r["topic"], str(r["case_no"]), str(r["last_modified_timestamp"])) if r["survey_id"] is None
             else (r["topic"], r["survey_id"], str(r["case_no"])): r["status"] if r["survey_id"] is None else r["q1"]
             for r in recovery.recover_lost_records(spark, folder).collect()}
    assert found == expected
