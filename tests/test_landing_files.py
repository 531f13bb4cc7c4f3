"""Daily file lines: validation, typing and last-line-wins (made-up file contents)."""

from caseflow.plans import landing
from tests.helpers import write_table

HEADER = "\t".join(["case_no", "create_timestamp", "last_modified_timestamp", "created_employee_key",
                    "call_center_id", "status", "category", "sub_category", "communication_mode",
                    "country_cd", "product_code"])


def case_line(no, lmt="2024-01-01 10:00:00", emp="7", status="Open", product="42"):
    return "\t".join([no, "2024-01-01 09:00:00", lmt, emp, "CC1", status, "C1", "S1", "Chat", "NA", product])


def test_case_lines(spark, tables_dir):
    f, g = "cases/2024-01-01/cases-000.tsv", "cases/2024-01-02/cases-000.tsv"
    lines = [
        (f, 1, HEADER), (f, 2, case_line("1")), (f, 3, ""), (f, 4, HEADER),
        (f, 5, case_line("2", emp="x", product="") + "\r"), (f, 6, case_line("3", lmt="2024-02-30 10:00:00")),
        (f, 7, case_line("4")[:20]), (f, 8, case_line('"5"', status='"Closed"')),
        (g, 1, HEADER), (g, 2, case_line("1", status="Closed")),
        ("surveys/2024-01-01/surveys-000.tsv", 1, "survey_id"),
        ("surveys/2024-01-01/surveys-000.tsv", 2, "S1\t1\tbad\t ten\t5\t5\tY\t5"),
        ("surveys/2024-01-01/surveys-000.tsv", 3, "S2\t1\t2024-01-01 10:00:00\t07\t5\t5\tY"),
    ]
    write_table(spark, tables_dir, "daily_lines", lines, "file_name string, line_no long, line string")
    cases = {r["case_no"]: r for r in landing.land_case_files(spark, tables_dir, as_of="2024-01-03").collect()}
    assert sorted(cases) == [1, 2, 5]
    assert cases[1]["status"] == "Closed"
    assert cases[2]["created_employee_key"] is None and cases[2]["product_code"] is None
    assert cases[2]["country_cd"] == "NA"
    assert cases[5]["status"] == "Closed"
    rejects = sorted((r["file_name"][:5], r["line_no"], r["reason"]) for r in
                     landing.daily_file_rejects(spark, tables_dir).collect())
    assert rejects == [("cases", 4, "case_no is not an integer"),
                       ("cases", 6, "last_modified_timestamp is not a valid time"),
                       ("cases", 7, "expected 11 fields"),
                       ("surve", 3, "expected 8 fields")]
    surveys = landing.land_survey_files(spark, tables_dir, as_of="2024-01-03").collect()
    assert [(r["survey_id"], r["q1"], r["survey_timestamp"]) for r in surveys] == [("S1", None, None)]
