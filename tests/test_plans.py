"""Physical plans: filters reach the scan, no Python in the data path, checked broadcasts."""

import os

from pyspark.sql import functions as F

from caseflow.functions.joins import has_at_most, small_side
from caseflow.functions.times import ts_lit
from caseflow.plans import kpi, reports
from caseflow.plans.common import Tables
from tests.helpers import CASE_SCHEMA, case_row


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_time_filter_is_pushed_to_the_scan(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    df = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit("2024-02-01")).select("case_no")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(row_insertion_dttm), LessThanOrEqual(row_insertion_dttm" in p
    assert "ReadSchema: struct<case_no:bigint,row_insertion_dttm:timestamp>" in p


def test_jobs_have_no_python_udfs(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for df in (kpi.cases_by_priority(spark, folder), kpi.survey_sentiment(spark, folder),
               reports.late_landing_report(spark, folder)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_broadcast_only_after_size_check(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert has_at_most(small, 10) and not has_at_most(big, 999)
    assert "ResolvedHint (strategy=broadcast)" in small_side(small, 10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in small_side(big, 999)._jdf.queryExecution().analyzed().toString()


def test_delta_read_prunes_fact_partitions(spark, tmp_path):
    from caseflow.functions.times import utc
    from caseflow.plans.facts import FACT_CASE, append_facts, read_facts
    from caseflow.sources.tables import Warehouse
    from tests.helpers import CASE_SCHEMA, case_row
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = spark.createDataFrame([case_row(1, "Open", "2024-01-01 10:00:00", "2024-01-01 10:00:05"),
                                  case_row(2, "Open", "2024-01-03 10:00:00", "2024-01-03 10:00:05")], CASE_SCHEMA)
    stored = rows.select(*[c for c in rows.columns if c not in ("feed",)]).withColumn("landed_at", F.col("row_insertion_dttm"))
    append_facts(wh, stored, FACT_CASE, many_dates=True)
    delta = read_facts(wh, FACT_CASE, after=utc("2024-01-02 00:00:00"))
    assert "PartitionFilters: [isnotnull(load_date" in plan(delta)
    assert [r["case_no"] for r in delta.collect()] == [2]


def test_restrict_to_keys_filters_only_when_keys_are_few(spark, tmp_path):
    from caseflow.functions.joins import restrict_to_keys
    from caseflow.sources.tables import Warehouse
    big = spark.range(100).withColumnRenamed("id", "case_no")
    keys = spark.createDataFrame([(3,), (5,), (5,), (None,)], "case_no long")
    few = restrict_to_keys(big, keys, "case_no", max_keys=10)
    assert sorted(r["case_no"] for r in few.collect()) == [3, 5]
    assert "BroadcastHashJoin" in plan(few)
    assert restrict_to_keys(big, keys, "case_no", max_keys=1).count() == 100
    assert Warehouse(spark, str(tmp_path / "none")).read("missing") is None


def test_the_row_of_a_key_carries_its_order_once(spark):
    from caseflow.operators.dedupe import latest_per_key
    rows = spark.createDataFrame([(1, 5, "a"), (1, 7, "b"), (2, None, "c")], "k long, moment long, v string")
    latest = latest_per_key(rows, ["k"], ["moment"])
    assert sorted(map(tuple, latest.collect())) == [(1, 7, "b"), (2, None, "c")]
    packed = next(x for x in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "max(" in x)
    assert packed.count("moment#") == 1
    assert sorted(map(tuple, latest_per_key(rows.select("k", "moment"), ["k"], ["moment"]).collect())) == [(1, 7), (2, None)]


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    from caseflow.sources.tables import Warehouse
    Warehouse(spark, str(tmp_path)).append(spark.range(5), "numbers")
    assert list((tmp_path / "numbers").glob("*.zstd.parquet"))
