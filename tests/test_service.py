"""Management lines, response ranges, compaction and safe failure."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from caseflow import session
from caseflow.plans import compaction, service
from caseflow.sources.tables import Warehouse


def test_management_lines_follow_deep_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(1, 9)] + [(9, None), (20, 21), (21, 20), (22, 20), (30, 99)]
    employees = spark.createDataFrame(chain, "emp_key long, manager long")
    found = {tuple(r) for r in service.management_lines(employees).collect()}
    expected = {(a, b) for a in range(1, 9) for b in range(a + 1, 10)}
    expected |= {(a, b) for a in (20, 21, 22) for b in (20, 21)} | {(30, 99)}
    assert found == expected


@pytest.mark.parametrize("answer,response_range,inside", [
    (" 5 ", "1-5", True), ("6", "1-5", False), ("1-5", "1-5", False), ("N", "N", True), (" N", "N", True),
    ("n", "N", False), (None, "1-5", False), ("5", None, False), ("5.0", "1-5", False)])
def test_response_range(spark, answer, response_range, inside):
    row = spark.createDataFrame([(answer, response_range)], "a string, r string")
    assert row.select(service.in_response_range(F.col("a"), F.col("r"))).first()[0] is inside


def test_compacting_again_changes_nothing(spark, data_root, tmp_path):
    folder, root = f"{data_root}/odd", str(tmp_path)
    first = compaction.compact_landing_tables(spark, folder, root)
    kept = {tuple(r[:3]): r["rows_after"] for r in first.collect() if r["rows_after"]}
    again = compaction.compact_landing_tables(spark, folder, root).collect()
    assert {tuple(r[:3]): r["rows_before"] for r in again} == kept == {tuple(r[:3]): r["rows_after"] for r in again}


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.read("absent") is None
    with pytest.raises(AnalysisException):
        wh.read("absent", "avro")  # its reader is not installed


def test_only_local_masters_share_a_disk():
    assert session.is_local("local") and session.is_local("local[8]")
    assert not session.is_local("local-cluster[2,1,1024]") and not session.is_local("yarn")
