"""Estimated dissatisfaction against the surveys that came in later."""

import datetime as dt

from caseflow.functions.scores import sentiment
from caseflow.plans import risk
from caseflow.plans.common import Tables
from caseflow.plans.facts import load_fact_survey
from tests.helpers import CASE_SCHEMA

SPLIT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_risk_is_near_what_later_surveys_say(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = risk.dissatisfaction_risk(spark, folder).collect()
    assert len({r["case_no"] for r in found}) == len(found) and all(0 <= r["risk"] <= 1 for r in found)
    risks = {r["case_no"]: r["risk"] for r in found}
    negative = lambda at: {r[0]: r[1] for r in load_fact_survey(spark, folder, as_of=at).select(
        "case_no", (sentiment() == "negative").cast("int")).collect()}
    known = negative("2024-03-01")
    share = sum(known.values()) / len(known)
    later = {k: v for k, v in negative("2024-06-01").items() if k in risks}
    errors = lambda guess: sum((guess(k) - v) ** 2 for k, v in later.items())
    assert len(later) > 100 and errors(risks.get) <= 1.05 * errors(lambda k: share), errors(risks.get) / errors(lambda k: share)


def test_a_value_that_annoys_customers_raises_the_risk(spark, data_root):
    """On made-up cases: four in five chats end badly, and one in five calls."""
    dims = Tables(spark, f"{data_root}/odd").fact_dimensions()
    rows, answers = [], []
    for k in range(2000):
        mode, day = ("Chat", "Call")[k % 2], dt.datetime(2024, 2 if k < 1500 else 3, 5 + k % 20, 12)
        rows.append((k, day, day + dt.timedelta(hours=k % 7), None, "CC", " closed", "C", "S", mode, None, None, day + dt.timedelta(days=1), "daily"))
        bad = (k // 2 % 5 == 0) != (mode == "Chat")
        answers.append((k, *(["1"] * 3 + ["N", "1"] if bad else ["10"] * 3 + ["Y", "10"])))
    surveys = spark.createDataFrame(answers[:1500], "case_no long, q1 string, q2 string, q3 string, q4 string, q5 string")
    found = risk.estimate_risk(spark.createDataFrame(rows, CASE_SCHEMA), surveys, dims, SPLIT).collect()
    assert {r["case_no"] for r in found} == set(range(1500, 2000))
    assert min(r["risk"] for r in found if r["case_no"] % 2 == 0) > 0.6 > 0.4 > max(r["risk"] for r in found if r["case_no"] % 2)


def test_every_newly_resolved_case_is_scored_and_repeats_change_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    landed, dims = t["case_versions"], t.fact_dimensions()
    surveys = load_fact_survey(spark, f"{data_root}/odd", as_of="2024-03-01")
    rows = lambda versions, answers: {r["case_no"]: (r["resolved_at"], round(r["risk"], 4))
                                      for r in risk.estimate_risk(versions, answers, dims, SPLIT).collect()}
    found = rows(landed, surveys)
    first = {}
    for r in landed.collect():
        if (r["status"] or "").strip().lower() == "closed":
            first[r["case_no"]] = min(first.get(r["case_no"], r["last_modified_timestamp"]), r["last_modified_timestamp"])
    assert {k: v[0] for k, v in found.items()} == {k: v for k, v in first.items() if v > SPLIT.replace(tzinfo=None)}
    assert rows(landed.unionByName(landed), surveys) == found
    assert {v[1] for v in rows(landed, surveys.limit(0)).values()} == {0.0}
    assert rows(landed.limit(0), surveys) == {}
