"""Forecasts of new cases against what then happened, and against repeating the last week."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from caseflow.plans import forecast
from caseflow.plans.common import Tables

AT = dt.date(2024, 3, 18)


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    folder = f"{data_root}/sf0.01"
    t = Tables(spark, folder)
    found = {(r[0], r[1]): r[2] for r in forecast.forecast_cases_by_call_center(spark, folder).collect()}
    centres = [r[0] for r in t["call_centers"].select("call_center_id").collect()]
    days = [AT + dt.timedelta(days=k) for k in range(14)]
    assert set(found) == {(c, d) for c in centres for d in days} and min(found.values()) >= 0
    actual = Counter((r["call_center_id"], r["created"]) for r in forecast.new_cases(t["case_versions"]).collect())
    errors = lambda guess: sum((guess(c, d) - actual[c, d]) ** 2 for c in centres for d in days)
    last_week = errors(lambda c, d: actual[c, AT - dt.timedelta(days=7 - d.weekday())])
    assert errors(lambda c, d: found[c, d]) < 0.8 * last_week


def test_later_landings_and_repeats_change_nothing(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    at = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc)
    rows = lambda landed: sorted(map(tuple, forecast.forecast_cases(landed, t["call_centers"], at).collect()))
    whole = t["case_versions"]
    known = whole.where(F.col("row_insertion_dttm") < F.lit(at))
    assert rows(whole) == rows(known.unionByName(known))
    assert {r[2] for r in rows(whole.limit(0))} == {0.0}
