"""All-time totals from kept counts (made-up cases)."""

import datetime as dt

from caseflow.plans import facts, totals
from caseflow.plans.common import Tables
from caseflow.plans.kpi import case_kpi, print_kpi, run_kpis, survey_kpi
from caseflow.sources.tables import Warehouse
from tests.helpers import CASE_SCHEMA, SURVEY_SCHEMA, case_row, rows_of, ts, write_dimensions, write_table


def test_each_fact_file_is_counted_once(spark, tables_dir, tmp_path):
    write_dimensions(spark, tables_dir)
    write_table(spark, tables_dir, "case_versions", [
        case_row(1, "Open", "2024-01-02 00:00:00", "2024-01-02 10:00:00"),
        case_row(2, "Open", "2024-01-02 00:00:00", "2024-01-02 10:00:00", sub=None),
        case_row(1, "Closed", "2024-01-03 00:00:00", "2024-01-04 11:30:00", sub="S2")], CASE_SCHEMA)
    write_table(spark, tables_dir, "survey_responses", [
        ("S1", n, ts("2024-01-03 00:00:00"), "9", "9", "9", "Y", "9", ts(f"2024-01-0{n} 11:30:00"), "daily") for n in (1, 4)],
        SURVEY_SCHEMA)
    t, wh = Tables(spark, tables_dir), Warehouse(spark, str(tmp_path / "warehouse"))
    runs = [ts("2024-01-03 00:00:00"), ts("2024-01-04 12:00:00")]
    for run in runs:
        facts.run_case_load(wh, t["case_versions"], t.fact_dimensions(), run)
        facts.run_survey_load(wh, t["survey_responses"], run)
        case, survey = run_kpis(wh, t["categories"], t["priorities"], "hour", run)
        assert rows_of(case) == rows_of(case_kpi(spark, tables_dir, "hour", run))
        assert rows_of(survey) == rows_of(survey_kpi(spark, tables_dir, "hour", run))
        assert totals.count_new_files(wh, facts.FACT_CASE) == (0, set())
    earlier = totals.stored_totals(wh, facts.FACT_CASE, runs[0])
    assert rows_of(earlier) == sorted([("C1", "S1", 1), ("C1", None, 1)], key=repr)

    wh.read(facts.FACT_CASE).where("status = 'Open'").write.parquet(str(tmp_path / "fewer"))
    spark.read.parquet(str(tmp_path / "fewer")).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy(facts.LOAD_DATE).parquet(wh.path(facts.FACT_CASE))
    now = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    assert sum(r["n"] for r in totals.stored_totals(wh, facts.FACT_CASE, now).collect()) == 2


def test_no_facts_count_zero(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    assert totals.stored_totals(wh, facts.FACT_SURVEY, ts("2024-01-01 00:00:00")).count() == 0


def test_kpi_rows_print_whole(spark, capsys):
    print_kpi(spark.createDataFrame([(["Open:1"] * 40,)], "case_by_status array<string>"))
    assert capsys.readouterr().out.count("Open:1") == 40
