"""Operators against plain-Python statements of their rules on random small tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from caseflow.operators.cases import current_state
from caseflow.operators.surveys import select_surveys
from tests.helpers import CASE_SCHEMA, SURVEY_SCHEMA

T0 = dt.datetime(2024, 1, 1)
ANSWERS = [None, "", "1", "9", "10", " 7", "7.5"]

survey_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c"]),                       # survey_id
    st.integers(1, 3),                                      # case_no
    st.sampled_from([None, 0, 1]),                          # survey time (hours)
    st.sampled_from(ANSWERS), st.sampled_from(ANSWERS), st.sampled_from(ANSWERS),
    st.sampled_from(["Y", "N", None]), st.sampled_from(ANSWERS),
    st.integers(0, 3),                                      # landing time (hours)
    st.sampled_from(["daily", "realtime"]),
), max_size=12)


def expected_selection(rows):
    latest = {}
    for r in rows:
        k = (r[9], r[0], r[1])
        if k not in latest or r[8] > latest[k][8]:
            latest[k] = r
    kept = []
    by_case = {}
    for r in latest.values():
        by_case.setdefault(r[1], []).append(r)
    for case_rows in by_case.values():
        times = [r[2] for r in case_rows if r[2] is not None]
        if not times:
            continue
        first = [r for r in case_rows if r[2] == min(times)]
        tops = [max((r[i] for r in first if r[i] is not None), default=None) for i in (3, 4, 5, 7)]
        kept += [r for r in first if all(r[i] is not None and r[i] == m for i, m in zip((3, 4, 5, 7), tops))]
    return sorted((r[0], r[1], r[9]) for r in kept)


def as_survey_rows(rows):
    return [(sid, case, None if h is None else T0 + dt.timedelta(hours=h), q1, q2, q3, q4, q5,
             T0 + dt.timedelta(hours=landed), feed) for sid, case, h, q1, q2, q3, q4, q5, landed, feed in rows]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=survey_rows)
def test_survey_selection_matches_the_rules(spark, rows):
    # Rows with equal (feed, survey_id, case_no) must be copies, as the landing tables promise.
    seen, unique = set(), []
    for r in rows:
        if (r[9], r[0], r[1]) not in seen:
            seen.add((r[9], r[0], r[1]))
            unique.append(r)
    df = spark.createDataFrame(as_survey_rows(unique), SURVEY_SCHEMA)
    got = sorted((r["survey_id"], r["case_no"], r["feed"]) for r in select_surveys(df).collect())
    assert got == expected_selection(unique)


case_rows = st.lists(st.tuples(
    st.integers(1, 3), st.sampled_from(["Open", "Closed", None]), st.integers(0, 2),  # case, status, modified
    st.integers(0, 3), st.sampled_from(["daily", "realtime"])), max_size=10)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=case_rows)
def test_current_state_matches_the_rules(spark, rows):
    # Rows equal in (case_no, last_modified_timestamp, feed) are copies, as promised.
    seen, unique = set(), []
    for r in rows:
        if (r[0], r[2], r[4]) not in seen:
            seen.add((r[0], r[2], r[4]))
            unique.append(r)
    data = [(c, T0, T0 + dt.timedelta(hours=m), 1, "CC", s, "C", "S", "Chat", "NA", 10,
             T0 + dt.timedelta(hours=land), feed) for c, s, m, land, feed in unique]
    df = spark.createDataFrame(data, CASE_SCHEMA)
    got = {r["case_no"]: (r["status"], r["last_modified_timestamp"], r["version_count"])
           for r in current_state(df).collect()}
    want = {}
    for c in {r[0] for r in unique}:
        mine = [r for r in unique if r[0] == c]
        best = max(mine, key=lambda r: (r[2], r[3], r[4] == "realtime"))
        want[c] = (best[1], T0 + dt.timedelta(hours=best[2]), len({(r[1], r[2]) for r in mine}))
    assert got == want
