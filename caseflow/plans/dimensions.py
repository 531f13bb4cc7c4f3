"""Dimension loads: validate keys and references, stamp, append, advance the mark.

Each load accepts a row when its key is present and unique in the input and
not yet stored, and when its checked references resolve; every copy of a
repeated key is rejected. Accepted rows get ``row_insertion_dttm = as_of``.
Dimensions are small, so the flagged input is checkpointed once to keep the
rejects stable after the append changes the stored table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.times import stamp
from caseflow.operators.integrity import flag_repeated_value, flag_unique, reference_flag, split_on
from caseflow.plans.common import Tables, daily_run_time, new_warehouse
from caseflow.session import ensure_checkpoint_dir
from caseflow.sources.tables import Warehouse


@dataclass(frozen=True)
class Reference:
    """A column that must match a parent key when it is not NULL."""
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class DimensionSpec:
    source: str
    table: str
    keys: list[str]
    unique_values: list[str] = field(default_factory=list)
    references: list[Reference] = field(default_factory=list)


DIMENSIONS = {
    "priorities": DimensionSpec("priorities", "dim_priority", ["priority_key"]),
    "categories": DimensionSpec("categories", "dim_category", ["category_key", "sub_category_key"],
                                references=[Reference("priority", "priorities", "priority_key")]),
    "questions": DimensionSpec("questions", "dim_question", ["question_id"]),
    "calendar_days": DimensionSpec("calendar_days", "dim_calendar", ["calendar_date"]),
    "countries": DimensionSpec("countries", "dim_country", ["id"], unique_values=["alpha_2"]),
    "call_centers": DimensionSpec("call_centers", "dim_call_center", ["call_center_id"]),
    "employees": DimensionSpec("employees", "dim_employee", ["emp_key"],
                               references=[Reference("hire_date", "calendar_days", "calendar_date")]),
    "products": DimensionSpec("products", "dim_product", ["product_id"]),
}


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame


def load_dimension(wh: Warehouse, spec: DimensionSpec, rows: DataFrame,
                   parents: dict[str, DataFrame], as_of: dt.datetime) -> LoadResult:
    """Validate ``rows``, append the accepted ones and advance the table's mark."""
    stored = wh.read(spec.table)
    flagged = flag_unique(rows, spec.keys, stored, rule="+".join(spec.keys))
    for col in spec.unique_values:
        flagged = flag_repeated_value(flagged, col, stored)
    for ref in spec.references:
        flag = f"_bad_{ref.column}"
        flagged = reference_flag(flagged, ref.column, parents[ref.parent], ref.parent_key, flag)
        flagged = (flagged.withColumn("_reason", F.coalesce(
            F.col("_reason"), F.when(F.col(flag), F.lit(f"{ref.column} has no {ref.parent} row"))))
            .drop(flag))
    flagged = stamp(flagged, as_of)
    ensure_checkpoint_dir(wh.spark)
    flagged = flagged.checkpoint(eager=True)
    accepted, rejected = split_on(flagged)
    accepted = accepted.select(*rows.columns, "row_insertion_dttm")
    wh.append(accepted, spec.table)
    wh.advance_mark(spec.table, as_of)
    return LoadResult(accepted, rejected.withColumnRenamed("_reason", "reason"))


def run_dimension_load(spark: SparkSession, tables_dir: str, name: str, as_of=None,
                       warehouse: str | None = None) -> LoadResult:
    """Load one dimension from the source folder into a warehouse."""
    t = Tables(spark, tables_dir)
    spec = DIMENSIONS[name]
    parents = {r.parent: t[r.parent] for r in spec.references}
    wh = new_warehouse(spark, "dimensions", warehouse)
    return load_dimension(wh, spec, t[spec.source], parents, daily_run_time(as_of))


def load_priorities(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Priority dimension: key ``priority_key``; returns the accepted, stamped rows."""
    return run_dimension_load(spark, tables_dir, "priorities", as_of, warehouse).accepted


def load_categories(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Category dimension: key ``(category_key, sub_category_key)``; its priority
    key must match a priority when it is not NULL."""
    return run_dimension_load(spark, tables_dir, "categories", as_of, warehouse).accepted


def load_questions(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Survey question dimension with the score bands as text."""
    return run_dimension_load(spark, tables_dir, "questions", as_of, warehouse).accepted


def load_calendar(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Calendar dimension, one row per date."""
    return run_dimension_load(spark, tables_dir, "calendar_days", as_of, warehouse).accepted


def load_countries(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Country dimension: unique ``id`` and unique non-NULL ``alpha_2``."""
    return run_dimension_load(spark, tables_dir, "countries", as_of, warehouse).accepted


def load_call_centers(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Call centre dimension keyed by centre id (exact text)."""
    return run_dimension_load(spark, tables_dir, "call_centers", as_of, warehouse).accepted


def load_employees(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Employee dimension: key ``emp_key``; a non-NULL hire date must be a calendar date."""
    return run_dimension_load(spark, tables_dir, "employees", as_of, warehouse).accepted


def load_products(spark: SparkSession, tables_dir: str, as_of=None, warehouse=None) -> DataFrame:
    """Product dimension keyed by product id."""
    return run_dimension_load(spark, tables_dir, "products", as_of, warehouse).accepted


def category_priority_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category rows whose non-NULL priority key matches no priority."""
    t = Tables(spark, tables_dir)
    flagged = reference_flag(t["categories"], "priority", t["priorities"], "priority_key", "_bad")
    return flagged.where("_bad").select("category_key", "sub_category_key", "priority")


def employee_calendar_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose non-NULL hire date is missing from the calendar."""
    t = Tables(spark, tables_dir)
    flagged = reference_flag(t["employees"], "hire_date", t["calendar_days"], "calendar_date", "_bad")
    return flagged.where("_bad").select("emp_key", "hire_date")
