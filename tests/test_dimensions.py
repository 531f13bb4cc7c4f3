"""Dimension loads: key and reference rules, rejects with reasons, reruns."""

from caseflow.functions.times import utc
from caseflow.plans.dimensions import DIMENSIONS, load_dimension
from caseflow.sources.tables import Warehouse
from tests.helpers import ts


def test_category_rules_and_rerun(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    priorities = spark.createDataFrame([("P1", "Urgent", "Critical", "2")],
                                       "priority_key string, priority string, severity string, sla string")
    rows = spark.createDataFrame([
        ("C1", "S1", "one", "sub one", "P1"),
        ("C1", "S2", "one", "sub two", None),      # NULL priority passes
        ("C2", "S3", "two", "sub three", "p1"),    # case matters: no such priority
        ("C3", "S4", "three", "dup", "P1"),        # repeated key: both copies rejected
        ("C3", "S4", "three", "dup", "P1"),
        (None, "S5", "none", "none", "P1"),        # NULL key part
    ], "category_key string, sub_category_key string, category_description string, "
       "sub_category_description string, priority string")
    spec = DIMENSIONS["categories"]
    first = load_dimension(wh, spec, rows, {"priorities": priorities}, ts("2024-01-01 00:00:00"))
    assert sorted((r["category_key"], r["sub_category_key"]) for r in first.accepted.collect()) == [
        ("C1", "S1"), ("C1", "S2")]
    reasons = sorted((r["sub_category_key"], r["reason"]) for r in first.rejected.collect())
    assert reasons == [("S3", "priority has no priorities row"),
                       ("S4", "category_key+sub_category_key repeated"),
                       ("S4", "category_key+sub_category_key repeated"),
                       ("S5", "category_key+sub_category_key is NULL")]
    assert {utc(r["row_insertion_dttm"]) for r in first.accepted.collect()} == {ts("2024-01-01 00:00:00")}
    second = load_dimension(wh, spec, rows, {"priorities": priorities}, ts("2024-01-02 00:00:00"))
    assert second.accepted.count() == 0
    assert wh.read(spec.table).count() == 2
    assert utc(wh.read_mark(spec.table)) == ts("2024-01-02 00:00:00")


def test_country_codes_must_be_unique(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([(1, "A", "aa", "aaa"), (2, "B", "aa", "bbb"), (3, "C", None, "ccc"),
                                  (4, "D", None, "ddd"), (5, "E", "Aa", "eee")],
                                 "id long, name string, alpha_2 string, alpha_3 string")
    got = load_dimension(wh, DIMENSIONS["countries"], rows, {}, ts("2024-01-01 00:00:00"))
    assert sorted(r["id"] for r in got.accepted.collect()) == [3, 4, 5]
