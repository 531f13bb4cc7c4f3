"""Marks, reruns and nightly replays of the fact loads on small made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from caseflow.plans import facts
from caseflow.plans.common import Tables
from caseflow.plans.facts import FACT_CASE, mark_name, read_marks, run_case_load, run_survey_load
from caseflow.sources.tables import Warehouse
from tests.helpers import (CASE_SCHEMA, SURVEY_SCHEMA, case_row, rows_of, ts, write_dimensions,
                           write_table)

CASES = [
    case_row(1, "Open", "2024-01-01 10:00:00", "2024-01-01 10:00:05", "realtime"),
    case_row(1, "Open", "2024-01-01 10:00:00", "2024-01-02 03:00:00", "daily"),      # same version, other feed
    case_row(1, "Closed", "2024-01-02 09:00:00", "2024-01-02 09:00:03", "realtime"),
    case_row(1, "Closed", "2024-01-02 09:00:00", "2024-01-02 09:00:03", "realtime"),  # replayed copy
    case_row(2, "Open", "2024-01-02 12:00:00", "2024-01-03 00:00:00", "daily"),       # lands exactly at midnight
    case_row(3, "Open", "2024-01-01 08:00:00", "2024-01-05 02:00:00", "daily", product=99),  # orphan product
    case_row(4, None, "2024-01-03 08:00:00", "2024-01-03 08:00:01", "realtime"),      # NULL status
    case_row(5, "open ", "2024-01-03 09:00:00", "2024-01-04 01:00:00", "daily", sub="S9"),  # unknown sub-category
]
SURVEYS = [
    ("S1", 1, ts("2024-01-02 10:00:00"), "8", "9", "8", "Y", "9", ts("2024-01-02 10:00:02"), "realtime"),
    ("S2", 1, ts("2024-01-02 11:00:00"), "9", "9", "9", "Y", "9", ts("2024-01-03 02:00:00"), "daily"),
    ("S3", 2, ts("2024-01-03 10:00:00"), "1", "1", "1", "N", "1", ts("2024-01-04 00:00:00"), "daily"),
    ("S4", 2, ts("2024-01-02 10:00:00"), "5", "5", "5", "N", "5", ts("2024-01-05 01:00:00"), "daily"),  # earlier, later
]


def setup(spark, folder):
    write_dimensions(spark, folder)
    write_table(spark, folder, "case_versions", CASES, CASE_SCHEMA)
    write_table(spark, folder, "survey_responses", SURVEYS, SURVEY_SCHEMA)
    return Tables(spark, folder)


def test_first_run_loads_each_version_once_and_rerun_adds_nothing(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    as_of = ts("2024-01-06 00:00:00")
    first = run_case_load(wh, t["case_versions"], t.fact_dimensions(), as_of)
    keys = sorted((r["case_no"], r["status"] or "") for r in first.stored.collect())
    assert keys == [(1, "Closed"), (1, "Open"), (2, "Open"), (4, ""), (5, "open ")]
    assert sorted(r["case_no"] for r in first.orphans.collect()) == [3]
    assert first.duplicates.count() == 4
    assert read_marks(wh, FACT_CASE) == {"daily": ts("2024-01-05 02:00:00"), "realtime": ts("2024-01-03 08:00:01")}
    again = run_case_load(wh, t["case_versions"], t.fact_dimensions(), as_of)
    assert again.stored.count() == 5
    assert read_marks(wh, FACT_CASE) == {"daily": ts("2024-01-05 02:00:00"), "realtime": ts("2024-01-03 08:00:01")}


def test_stop_before_marks_then_rerun(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    as_of = ts("2024-01-06 00:00:00")
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), as_of, stop_before_marks=True)
    assert wh.read_mark(mark_name(FACT_CASE, "daily")) is None
    assert run_case_load(wh, t["case_versions"], t.fact_dimensions(), as_of).stored.count() == 5


def test_empty_delta_keeps_marks(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-02 00:00:00"))
    before = read_marks(wh, FACT_CASE)
    assert before["daily"] is None
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-02 00:00:00"))
    assert read_marks(wh, FACT_CASE) == before


def test_survey_rerun_stores_nothing_twice(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    as_of = ts("2024-01-06 00:00:00")
    run_survey_load(wh, t["survey_responses"], as_of, stop_before_marks=True)
    stored = run_survey_load(wh, t["survey_responses"], as_of).stored
    assert sorted(r["survey_id"] for r in stored.collect()) == ["S1", "S4"]


def test_kpi_periods_exclude_the_cut(spark, tables_dir):
    setup(spark, tables_dir)
    from caseflow.plans.kpi import case_kpi
    row = case_kpi(spark, tables_dir, "day", as_of="2024-01-03 00:00:00").first()
    # Versions first landed after 2024-01-02 00:00 and at or before 2024-01-03 00:00.
    assert row["case_by_status"] == ["Closed:1", "Open:1"]
    assert row["all_cases"] == 3
    assert row["priority_wise_case_count"] == ["Urgent,3"]


def test_delta_since_mark_excludes_the_mark(spark, tables_dir):
    setup(spark, tables_dir)
    got = facts.case_delta_since_mark(spark, tables_dir, "daily", mark="2024-01-03 00:00:00",
                                      as_of="2024-01-06 00:00:00")
    assert sorted(r["case_no"] for r in got.collect()) == [3, 5]
    everything = facts.case_delta_since_mark(spark, tables_dir, "daily", mark=None, as_of="2024-01-06 00:00:00")
    assert everything.where(F.col("case_no") == 2).count() == 1


def test_kpis_from_stored_facts_equal_kpis_from_landing(spark, tables_dir, tmp_path):
    from caseflow.plans.kpi import case_kpi, run_kpis, survey_kpi
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    as_of = ts("2024-01-04 12:00:00")
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), as_of)
    run_survey_load(wh, t["survey_responses"], as_of)
    for period in ("hour", "day", "week", "month"):
        case_row, survey_row = run_kpis(wh, t["categories"], t["priorities"], period, as_of)
        assert rows_of(case_row) == rows_of(case_kpi(spark, tables_dir, period, as_of))
        assert rows_of(survey_row) == rows_of(survey_kpi(spark, tables_dir, period, as_of))


def test_version_stamped_at_the_cut_is_excluded(spark, tables_dir):
    from caseflow.plans.kpi import case_kpi
    write_dimensions(spark, tables_dir)
    rows = [case_row(1, "Open", "2024-01-01 20:00:00", "2024-01-02 00:00:00"),      # exactly at the day cut
            case_row(2, "Open", "2024-01-02 10:00:00", "2024-01-02 00:00:00.000001"),
            case_row(3, "Closed", "2024-01-02 10:00:00", "2024-01-02 11:00:00")]   # after the hour cut
    write_table(spark, tables_dir, "case_versions", rows, CASE_SCHEMA)
    write_table(spark, tables_dir, "survey_responses", SURVEYS, SURVEY_SCHEMA)
    day = case_kpi(spark, tables_dir, "day", as_of="2024-01-03 11:00:00.500000").first()
    assert day["case_by_status"] == ["Closed:1", "Open:1"] and day["all_cases"] == 3
    hour = case_kpi(spark, tables_dir, "hour", as_of="2024-01-02 12:00:00.900000").first()
    # The hour cut is 11:00:00 (as_of cut to whole seconds, minus one hour): 11:00:00 itself is out.
    assert hour["case_by_status"] == []


def test_marks_listing(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-06 00:00:00"))
    marks = {r["table"]: r["last_modified_ts"] for r in wh.marks().collect()}
    assert set(marks) == {"fact_case__daily", "fact_case__realtime"}


def test_lookback_picks_up_late_commits_without_duplicates(spark, tables_dir, tmp_path):
    t = setup(spark, tables_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-06 00:00:00"))
    # A version whose landing committed after that run, stamped before the daily mark.
    late = CASES + [case_row(9, "Open", "2024-01-01 09:00:00", "2024-01-02 05:00:00", "daily")]
    write_table(spark, tables_dir, "case_versions", late, CASE_SCHEMA)
    t = Tables(spark, tables_dir)
    plain = run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-07 00:00:00"))
    assert plain.stored.where(F.col("case_no") == 9).count() == 0
    again = run_case_load(wh, t["case_versions"], t.fact_dimensions(), ts("2024-01-07 00:00:00"),
                          lookback=dt.timedelta(days=7))
    assert again.stored.count() == 6
    assert again.stored.where(F.col("case_no") == 9).count() == 1
    assert read_marks(wh, FACT_CASE)["daily"] == ts("2024-01-05 02:00:00")
