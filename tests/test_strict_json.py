"""JSON texts that are almost valid, and number literals; all values are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from caseflow.functions.messages import json_array, message_rejects, parse_case_messages, parse_survey_messages

CASE = ('{"case_no":"7","created_employee_key":"1","call_center_id":"C1","status":"Open","category":"a","sub_category":"b",'
        '"communication_mode":"x 1, \\"2\\"","country_cd":"de","product_code":"3",'
        '"last_modified_timestamp":"2024-01-01 00:00:00","create_timestamp":"2024-01-01 00:00:00"}')
SURVEY = '{"survey_id":"S1","case_no":7,"survey_timestamp":"2024-01-01 00:00:00","Q1":7.50,"Q2":1e2,"Q3":-0.12345678901234567890123,"Q4":true,"Q5":null}'
SCHEMA = "topic string, partition_no int, offset_no long, value string"


@pytest.mark.parametrize("template, rows, listed", [
    ("[{0}]", 1, False), ("{0}", 1, False), (" [ {0} , null ] ", 1, False), ("[{0},{0}]", 2, False),
    ("[{0}] junk", 0, True), ("[{0}][{0}]", 0, True), ("{0},{0}", 0, True), ("[{0}", 0, True), ("NaN", 0, True),
    ("['a']", 0, True), ("5", 0, False), ('"a"', 0, False), ("null", 0, False), ("[]", 0, False), ("", 0, True),
])
def test_only_whole_valid_json_counts(spark, template, rows, listed):
    for topic, text, parse in (("crm.cases", CASE, parse_case_messages), ("crm.surveys", SURVEY, parse_survey_messages)):
        df = spark.createDataFrame([(topic, 0, 1, template.replace("{0}", text))], SCHEMA)
        assert parse(df).count() == rows
        assert message_rejects(df).count() == int(listed)


def test_bare_numbers_keep_their_literals(spark):
    df = spark.createDataFrame([("crm.surveys", 0, 1, f"[{SURVEY}]")], SCHEMA)
    row = parse_survey_messages(df).first()
    assert [row[f"q{k}"] for k in range(1, 6)] == ["7.50", "1e2", "-0.12345678901234567890123", "true", None]
    case = spark.createDataFrame([("crm.cases", 0, 1, CASE)], SCHEMA)
    assert parse_case_messages(case).first()["communication_mode"] == 'x 1, "2"'


def test_very_long_strings_are_stepped_over(spark):
    df = spark.range(1).select(F.concat(F.lit('[{"a":"'), F.repeat(F.lit("1 \\\\ x"), 50_000), F.lit('","b":1.0}]')).alias("value"))
    assert df.select(F.size(json_array("value")).alias("n")).first()["n"] == 1
