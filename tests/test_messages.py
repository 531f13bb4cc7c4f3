"""Parsing of topic messages; the messages are made up for the tests."""

from caseflow.functions.messages import message_rejects, parse_case_messages, parse_survey_messages

CASE = ('{"case_no":"%s","created_employee_key":"7","call_center_id":"CC1","status":"Open","category":"C1",'
        '"sub_category":"S1","communication_mode":"Chat, phone","country_cd":"NA","product_code":%s,'
        '"last_modified_timestamp":"%s","create_timestamp":"2024-01-30 10:00:00"}')


def msgs(spark, values, topic="crm.cases"):
    return spark.createDataFrame([(topic, 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition_no int, offset_no long, value string")


def test_case_messages(spark):
    good = CASE % ("1", '"42"', "2024-01-30 10:00:00")
    values = [
        "[" + good + "]",                                   # one row; comma kept in a value
        good,                                               # bare object: one row
        "[]",                                               # nothing
        "[null, " + CASE % ("2", "43", "2024-01-30 11:00:00") + "]",  # unquoted number read as text
        None,                                               # nothing
        '[{"case_no":"3"',                                  # invalid JSON
        "[" + CASE % ("x", '"1"', "2024-01-30 10:00:00") + "]",       # case_no not an integer: rejected
        "[" + CASE % ("4", '"1"', "2024-02-30 10:00:00") + "]",       # bad time: rejected
        '[{"case_no":"5"}]',                                # missing keys: rejected
    ]
    rows = parse_case_messages(msgs(spark, values)).collect()
    assert sorted((r["offset_no"], r["case_no"], r["product_code"]) for r in rows) == [(0, 1, 42), (1, 1, 42), (3, 2, 43)]
    assert {r["communication_mode"] for r in rows} == {"Chat, phone"}
    rejects = sorted((r["offset_no"], r["rejected_objects"]) for r in message_rejects(msgs(spark, values)).collect())
    assert rejects == [(5, 0), (6, 1), (7, 1), (8, 1)]


def test_survey_messages(spark):
    values = [
        '[{"survey_id":"S1","case_no":"1","survey_timestamp":"2024-01-30 11:00:00","Q1":8,"Q2":"6","Q3":null,'
        '"Q4":"Y","Q5":1}]',
        '[{"survey_id":"S2","case_no":"2","survey_timestamp":"bad","q1":8,"Q2":6,"Q3":5,"Q4":"Y","Q5":1}]',
        '[{"survey_id":"S3","case_no":"3","survey_timestamp":"bad","Q1":8,"Q2":6,"Q3":5,"Q4":"Y","Q5":1}]',
    ]
    rows = sorted(parse_survey_messages(msgs(spark, values, "crm.surveys")).collect(), key=lambda r: r["survey_id"])
    assert [(r["survey_id"], r["q1"], r["q2"], r["q3"], r["q5"]) for r in rows] == [
        ("S1", "8", "6", None, "1"), ("S3", "8", "6", "5", "1")]
    assert rows[0]["survey_timestamp"] is not None and rows[1]["survey_timestamp"] is None


def test_each_object_is_parsed_once(spark):
    rows = parse_case_messages(msgs(spark, ["[]"]))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(case_no") == 1
