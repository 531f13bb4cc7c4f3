"""Compaction of the landing history: each key once, in few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.dedupe import latest_per_key
from caseflow.plans.common import Tables, new_warehouse
from caseflow.plans.landing import CASE_KEY, LANDING_KEYS, SURVEY_KEY, landing_table
from caseflow.sources.tables import Warehouse

LANDING_DATE = "landing_date"
# Landing history by kind of record: its table and the key within a feed.
HISTORIES = {"case": ("case_versions", CASE_KEY), "survey": ("survey_responses", SURVEY_KEY)}


def compact(wh: Warehouse, history: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Replace table ``name`` by the last write per feed and key of ``history``.

    The rebalance hint gives each landing date few, evenly sized files. Readers see
    the old version until the new one is complete.
    """
    kept = latest_per_key(history, ["feed", *key]).withColumn(LANDING_DATE, F.to_date("row_insertion_dttm"))
    wh.publish(kept.hint("rebalance", LANDING_DATE), name, [LANDING_DATE])
    stored = wh.published(name)
    return history.limit(0) if stored is None else stored.select(*history.columns)


def compact_landed(wh: Warehouse) -> None:
    """Compact the landing tables that files and streams write to and fact loads read from."""
    for table in LANDING_KEYS:
        landing_table(wh, table).compact()


def compact_landing_tables(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Compact the case and survey landing history; rows before and after per landing date.

    A warehouse that holds a compacted version already has that one compacted again.
    """
    t, wh = Tables(spark, tables_dir), new_warehouse(spark, "compaction", warehouse)
    parts = None
    for source, (name, key) in HISTORIES.items():
        stored = wh.published(name)
        before = t[name] if stored is None else stored.drop(LANDING_DATE)
        after = compact(wh, before, name, key)
        for rows, kept in ((before, 0), (after, 1)):
            part = rows.select(F.lit(source).alias("source"), "feed",
                               F.to_date("row_insertion_dttm").alias(LANDING_DATE), F.lit(kept).alias("kept"))
            parts = part if parts is None else parts.unionByName(part)
    return (parts.groupBy("source", "feed", LANDING_DATE)
            .agg(F.count(F.when(F.col("kept") == 0, 1)).alias("rows_before"),
                 F.count(F.when(F.col("kept") == 1, 1)).alias("rows_after")))
