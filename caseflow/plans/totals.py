"""All-time totals without reading all facts again.

Fact files never change once written, so each is counted once and its counts are kept. A
total is the sum over the kept counts; only files written since the last total are read.
Counts are keyed by file and run time: counting a file twice, after a stop or by two jobs at
once, changes nothing, and a total can be taken as of any earlier run.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.times import ts_lit
from caseflow.plans.facts import FACT_CASE, FACT_SURVEY
from caseflow.sources.keyed import KeyedTable
from caseflow.sources.tables import Warehouse

# What the rows of a fact table are counted by.
LABELS = {FACT_CASE: ["category", "sub_category"], FACT_SURVEY: []}
FILE = "file"


def counts_table(wh: Warehouse, fact: str) -> KeyedTable:
    """Kept counts: ``file, row_insertion_dttm``, the labels of the fact table and ``n``."""
    return KeyedTable(wh.spark, [FILE, "row_insertion_dttm", *LABELS[fact]], wh.path(f"{fact}_counts"))


def count_new_files(wh: Warehouse, fact: str) -> tuple[int, set[str]]:
    """Count the fact files that have no kept counts yet. Returns how many there were, and
    counted files that the fact table no longer has."""
    facts, store = wh.read(fact), counts_table(wh, fact)
    files = set() if facts is None else set(facts.inputFiles())
    known = {row[0] for row in store.raw().select(FILE).distinct().collect()} if store.written() else set()
    new = sorted(files - known)
    if new:
        counts = (wh.spark.read.schema(facts.schema).parquet(*map(unquote, new))
                  .groupBy(F.input_file_name().alias(FILE), "row_insertion_dttm", *LABELS[fact]).agg(F.count("*").alias("n")))
        store.write(counts.repartition(1))  # one file, so that a stop leaves all of it or nothing
    return len(new), known - files


def stored_totals(wh: Warehouse, fact: str, as_of: dt.datetime) -> DataFrame:
    """Rows of a fact table stored up to ``as_of``, counted by its labels: the labels and ``n``."""
    _, gone = count_new_files(wh, fact)
    store = counts_table(wh, fact)
    if not store.written():
        return wh.spark.createDataFrame([], ", ".join([f"{c} string" for c in LABELS[fact]] + ["n long"]))
    kept = store.read(F.col("row_insertion_dttm") <= ts_lit(as_of))
    if gone:
        kept = kept.where(~F.col(FILE).isin(*gone))
    return kept.groupBy(*LABELS[fact]).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
