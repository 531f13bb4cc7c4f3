"""Typed TSV reads, catalog tables written by position, SQL views, keyed tables."""

import datetime as dt
import os

from caseflow.sources import delimited
from caseflow.sources.keyed import KeyedTable


def test_read_tsv_binds_by_position(spark, tmp_path):
    path = tmp_path / "cases.tsv"
    header = "\t".join(f.name for f in delimited.CASE_FILE_SCHEMA.fields)
    path.write_text(header + "\n"
                    "1\t2024-01-01 00:00:00\t2024-01-01 01:00:00\tx\tCC1\tOpen\tC1\tS1\tChat\tNA\t5\n")
    row = delimited.read_tsv(spark, str(path), delimited.CASE_FILE_SCHEMA).first()
    assert row["case_no"] == 1 and row["created_employee_key"] is None and row["country_cd"] == "NA"
    assert row["last_modified_timestamp"] == dt.datetime(2024, 1, 1, 1, 0)


def test_keyed_table_last_write_wins(spark, tmp_path):
    store = KeyedTable(spark, ["k"], str(tmp_path / "kt"))
    store.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), seq=1)
    store.write(spark.createDataFrame([(1, "c")], "k int, v string"), seq=2)
    store.write(spark.createDataFrame([(1, "c")], "k int, v string"), seq=2)  # a replay
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, "c"), (2, "b")]
