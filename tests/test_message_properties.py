"""Case-message parsing against a plain-Python statement of the rules, on random
messages (made up for the test): random key subsets, NULLs, numbers, booleans,
non-object elements, bare objects and truncated JSON."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseflow.functions.messages import CASE_KEYS, message_rejects, parse_case_messages

TEXTS = ["12", " 7", "x", "", "2024-01-30 10:00:00", "2024-02-30 10:00:00", "Open", "a,b", "-3", "9" * 25]
values = st.one_of(st.none(), st.sampled_from(TEXTS), st.integers(-5, 10**12), st.booleans())
objects = st.fixed_dictionaries({}, optional={k: values for k in CASE_KEYS + ["Case_no", "extra"]})
elements = st.one_of(objects, st.none(), st.integers(0, 3))
messages = st.one_of(
    st.none(),
    st.lists(elements, max_size=3).map(lambda xs: json.dumps(xs, ensure_ascii=False, separators=(",", ":"))),
    objects.map(lambda o: json.dumps(o, ensure_ascii=False, separators=(",", ":"))),
    st.tuples(st.lists(objects, min_size=1, max_size=2), st.integers(1, 30)).map(
        lambda p: json.dumps(p[0], separators=(",", ":"))[:-p[1]] or "["),
)


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def to_long(t):
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t.strip(" ")):
        return None
    n = int(t.strip(" "))
    return n if -2**63 <= n < 2**63 else None


def to_ts(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def expected(values_):
    rows, rejects = [], []
    for offset, v in enumerate(values_):
        if v is None:
            continue
        w = "[" + v + "]" if v.lstrip().startswith("{") else v
        try:
            arr = json.loads(w)
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            rejects.append((offset, 0))
            continue
        bad = 0
        for o in arr:
            if o is None:
                continue
            if not isinstance(o, dict) or any(k not in o for k in CASE_KEYS):
                bad += 1
                continue
            case_no, lmt = to_long(text(o["case_no"])), to_ts(text(o["last_modified_timestamp"]))
            if case_no is None or lmt is None:
                bad += 1
                continue
            rows.append((offset, case_no, lmt, to_long(text(o["product_code"])), text(o["status"])))
        if bad:
            rejects.append((offset, bad))
    return sorted(rows, key=repr), sorted(rejects)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values_=st.lists(messages, max_size=5))
def test_case_parsing_matches_the_rules(spark, values_):
    df = spark.createDataFrame([("crm.cases", 0, i, v) for i, v in enumerate(values_)],
                               "topic string, partition_no int, offset_no long, value string")
    got = sorted(((r["offset_no"], r["case_no"], r["last_modified_timestamp"], r["product_code"], r["status"])
                  for r in parse_case_messages(df).collect()), key=repr)
    got_rejects = sorted((r["offset_no"], r["rejected_objects"]) for r in message_rejects(df).collect())
    assert (got, got_rejects) == expected(values_)


SURVEY_KEYS_ALL = ["survey_id", "case_no", "survey_timestamp", "Q1", "Q2", "Q3", "Q4", "Q5"]
survey_objects = st.fixed_dictionaries({}, optional={k: values for k in SURVEY_KEYS_ALL + ["q1", "extra"]})
survey_messages = st.one_of(
    st.none(),
    st.lists(st.one_of(survey_objects, st.none()), max_size=3).map(
        lambda xs: json.dumps(xs, ensure_ascii=False, separators=(",", ":"))),
    st.tuples(st.lists(survey_objects, min_size=1, max_size=2), st.integers(1, 20)).map(
        lambda p: json.dumps(p[0], separators=(",", ":"))[:-p[1]] or "["),
)


def expected_surveys(values_):
    from caseflow.functions.messages import SURVEY_KEYS
    rows = []
    for offset, v in enumerate(values_):
        if v is None:
            continue
        w = "[" + v + "]" if v.lstrip().startswith("{") else v
        try:
            arr = json.loads(w)
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for o in arr:
            if not isinstance(o, dict) or any(k not in o for k in SURVEY_KEYS):
                continue
            sid, case_no = text(o["survey_id"]), to_long(text(o["case_no"]))
            if sid is None or case_no is None:
                continue
            rows.append((offset, sid, case_no, to_ts(text(o["survey_timestamp"])),
                         *[text(o[q]) for q in ("Q1", "Q2", "Q3", "Q4", "Q5")]))
    return sorted(rows, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values_=st.lists(survey_messages, max_size=5))
def test_survey_parsing_matches_the_rules(spark, values_):
    from caseflow.functions.messages import parse_survey_messages
    df = spark.createDataFrame([("crm.surveys", 0, i, v) for i, v in enumerate(values_)],
                               "topic string, partition_no int, offset_no long, value string")
    got = sorted(((r["offset_no"], r["survey_id"], r["case_no"], r["survey_timestamp"], r["q1"], r["q2"], r["q3"],
                   r["q4"], r["q5"]) for r in parse_survey_messages(df).collect()), key=repr)
    assert got == expected_surveys(values_)
