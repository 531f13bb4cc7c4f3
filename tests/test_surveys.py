"""Survey selection rules on small cases built here (made-up responses)."""

from caseflow.operators.surveys import best_surveys, earliest_surveys, new_surveys, select_surveys
from tests.helpers import SURVEY_SCHEMA, ts


def row(sid, case, t, q, q4="Y", landed="2024-01-02 00:00:00", feed="daily"):
    return (sid, case, ts(t) if t else None, q[0], q[1], q[2], q4, q[3], ts(landed), feed)


def ids(df):
    return sorted(r["survey_id"] for r in df.collect())


def test_earliest_then_best(spark):
    rows = [
        row("a", 1, "2024-01-01 10:00:00", ("1", "1", "1", "1")),
        row("b", 1, "2024-01-01 11:00:00", ("9", "9", "9", "9")),
        row("c", 2, "2024-01-01 10:00:00", ("5", "5", "5", "5")),
        row("d", 2, "2024-01-01 10:00:00", ("6", "5", "5", "5")),
        row("e", 3, "2024-01-01 10:00:00", ("9", "1", "5", "5")),
        row("f", 3, "2024-01-01 10:00:00", ("1", "9", "5", "5")),
        row("g", 4, "2024-01-01 10:00:00", ("5", "5", "5", "5"), q4="Y"),
        row("h", 4, "2024-01-01 10:00:00", ("5", "5", "5", "5"), q4="N"),
        row("i", 5, "2024-01-01 10:00:00", ("9", "5", "5", "5")),
        row("j", 5, "2024-01-01 10:00:00", ("10", "5", "5", "5")),
        row("k", 6, "2024-01-01 10:00:00", ("5", None, "5", "5")),
        row("l", 7, None, ("5", "5", "5", "5")),
    ]
    df = spark.createDataFrame(rows, SURVEY_SCHEMA)
    assert ids(select_surveys(df)) == ["a", "d", "g", "h", "i"]
    assert ids(best_surveys(earliest_surveys(df), "numeric")) == ["a", "d", "g", "h", "j"]


def test_both_feeds_keep_both_copies_and_latest_landing_wins(spark):
    rows = [
        row("a", 1, "2024-01-01 10:00:00", ("5", "5", "5", "5"), feed="daily"),
        row("a", 1, "2024-01-01 10:00:00", ("5", "5", "5", "5"), feed="realtime"),
        row("b", 2, "2024-01-01 10:00:00", ("1", "1", "1", "1"), landed="2024-01-02 00:00:00"),
        row("b", 2, "2024-01-01 10:00:00", ("2", "2", "2", "2"), landed="2024-01-03 00:00:00"),
    ]
    got = select_surveys(spark.createDataFrame(rows, SURVEY_SCHEMA)).collect()
    assert sorted((r["survey_id"], r["feed"], r["q1"]) for r in got) == [
        ("a", "daily", "5"), ("a", "realtime", "5"), ("b", "daily", "2")]


def test_first_stored_survey_wins(spark):
    stored = spark.createDataFrame([row("old", 1, "2024-01-01 12:00:00", ("1", "1", "1", "1"))], SURVEY_SCHEMA)
    later = spark.createDataFrame([row("early", 1, "2024-01-01 09:00:00", ("9", "9", "9", "9")),
                                   row("new", 2, "2024-01-01 09:00:00", ("9", "9", "9", "9"))], SURVEY_SCHEMA)
    assert ids(new_surveys(later, stored)) == ["new"]


def test_numeric_comparison_in_the_load(spark, tables_dir):
    from caseflow.plans.facts import load_fact_survey
    from tests.helpers import write_table
    rows = [row("nine", 1, "2024-01-01 10:00:00", ("9", "5", "5", "5")),
            row("ten", 1, "2024-01-01 10:00:00", ("10", "5", "5", "5"))]
    write_table(spark, tables_dir, "survey_responses", rows, SURVEY_SCHEMA)
    assert ids(load_fact_survey(spark, tables_dir)) == ["nine"]
    assert ids(load_fact_survey(spark, tables_dir, compare="numeric")) == ["ten"]
