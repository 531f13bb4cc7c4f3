"""Shared pieces of the jobs: source access, default run times, result tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.times import midnight, utc
from caseflow.session import prepare, run_dir
from caseflow.sources.tables import Warehouse, read_source

# The two landing feeds: next-day files and the real-time topic.
FEEDS = ("daily", "realtime")


class Tables:
    """Lazy access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = prepare(spark)
        self.dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.dir, name)
        return self._frames[name]

    # Frequently used groups ------------------------------------------------------------
    def fact_dimensions(self) -> dict[str, DataFrame]:
        """The four dimensions a case fact row references."""
        return {k: self[k] for k in ("employees", "call_centers", "categories", "products")}


def latest_landing(*frames: DataFrame) -> dt.datetime:
    """The latest ``row_insertion_dttm`` over the given landing frames.

    Used as the default run time, so a job run with no explicit time sees
    everything landed so far.
    """
    best = None
    for f in frames:
        m = f.agg(F.max("row_insertion_dttm").alias("m")).first()["m"]
        if m is not None:
            m = utc(m)
            best = m if best is None or m > best else best
    if best is None:
        raise ValueError("no landed rows to take a run time from")
    return best


def resolve_as_of(as_of, *frames: DataFrame) -> dt.datetime:
    """An explicit run time, or the latest landing time of ``frames``."""
    return utc(as_of) if as_of is not None else latest_landing(*frames)


def daily_run_time(as_of=None) -> dt.datetime:
    """Run time of a daily dimension load: explicit, or today's UTC midnight."""
    return utc(as_of) if as_of is not None else midnight(dt.datetime.now(dt.timezone.utc))


def new_warehouse(spark: SparkSession, label: str, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or a fresh one under the shared folder."""
    return Warehouse(spark, root or run_dir(spark, label))
