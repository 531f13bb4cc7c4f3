"""Exports to external stores: a relational warehouse and a keyed wide-column store.

The relational export appends the fact and dimension rows of a warehouse run
over JDBC and refreshes each table's mark there. The keyed export writes
landing and KPI rows to a store where rewriting a key replaces the row; with
a Cassandra connector that is native, and on files the last write per key is
what readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import messages as M
from caseflow.operators.kpi import case_kpi_row, priority_lookup, survey_kpi_row
from caseflow.plans.common import Tables, new_warehouse, resolve_as_of
from caseflow.plans.facts import FACT_CASE, FACT_SURVEY, fact_surveys_at, fact_versions_at
from caseflow.schemas import CASE_COLUMNS, SURVEY_COLUMNS
from caseflow.sources import jdbc
from caseflow.sources.keyed import KeyedTable
from caseflow.sources.tables import Warehouse


def export_facts_to_warehouse(wh: Warehouse, url: str, properties: dict | None = None,
                              tables: tuple[str, ...] = (FACT_CASE, FACT_SURVEY)) -> None:
    """Append the warehouse run's tables to a JDBC database, each followed by its mark."""
    for name in tables:
        df = wh.read(name)
        if df is not None:
            jdbc.export_table(df, url, name, properties)


# (table, key) of each keyed table the landing and KPI rows go to.
KEYED_TABLES = {
    "case_daily": ["case_no", "last_modified_timestamp"],
    "case_realtime": ["case_no", "last_modified_timestamp"],
    "survey_daily": ["survey_id", "case_no"],
    "survey_realtime": ["survey_id", "case_no"],
    "case_kpi_day": ["ts"],
    "survey_kpi_day": ["ts"],
}


def keyed_store(spark: SparkSession, root: str | None, table: str, fmt: str = "parquet", **options) -> KeyedTable:
    """A keyed table on files under ``root`` or in an external store (``fmt``, ``options``)."""
    if fmt in ("parquet", "orc"):
        return KeyedTable(spark, KEYED_TABLES[table], f"{root}/{table}", fmt)
    return KeyedTable(spark, KEYED_TABLES[table], None, fmt, table=table, **options)


def kpi_rows_to_keyed_store(spark: SparkSession, tables_dir: str, root: str | None = None, fmt: str = "parquet",
                            **options) -> DataFrame:
    """Write landing rows (per feed) and the daily KPI rows to keyed tables.

    Landing rows come from both feeds of the landing tables and from the
    parsed topic messages (written after them, so topic rows replace landed
    rows with the same key). Returns per table how many rows were written and
    how many the keyed store shows.
    """
    t = Tables(spark, tables_dir)
    root = root or new_warehouse(spark, "keyed").root
    cases, surveys = t["case_versions"], t["survey_responses"]
    as_of = resolve_as_of(None, cases, surveys)
    writes: list[tuple[str, DataFrame]] = []
    for feed in ("daily", "realtime"):
        writes.append((f"case_{feed}", cases.where(F.col("feed") == feed).select(*CASE_COLUMNS, "row_insertion_dttm")))
        writes.append((f"survey_{feed}", surveys.where(F.col("feed") == feed)
                       .select(*SURVEY_COLUMNS, "row_insertion_dttm")))
    msgs = t["topic_messages"]
    writes.append(("case_realtime", M.parse_case_messages(msgs, carry=["msg_ts"])
                   .select(*CASE_COLUMNS, F.col("msg_ts").alias("row_insertion_dttm"))))
    writes.append(("survey_realtime", M.parse_survey_messages(msgs, carry=["msg_ts"])
                   .select(*SURVEY_COLUMNS, F.col("msg_ts").alias("row_insertion_dttm"))))
    writes.append(("case_kpi_day", case_kpi_row(fact_versions_at(t, as_of),
                                                priority_lookup(t["categories"], t["priorities"]),
                                                as_of, "day", t["categories"])))
    writes.append(("survey_kpi_day", survey_kpi_row(fact_surveys_at(t, as_of), as_of, "day")))
    for table, rows in writes:
        keyed_store(spark, root, table, fmt, **options).write(rows)
    summaries = []
    for table in KEYED_TABLES:
        store = keyed_store(spark, root, table, fmt, **options)
        written = store.raw().agg(F.count(F.lit(1)).alias("rows_written"))
        visible = store.read().agg(F.count(F.lit(1)).alias("rows_visible"))
        summaries.append(written.join(visible).select(F.lit(table).alias("table"), "rows_written", "rows_visible"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
