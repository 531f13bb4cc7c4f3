"""Source tables and the file-based warehouse the jobs write to.

Source tables are Parquet files named ``<name>.parquet`` in one folder. The
warehouse is a folder of tables (Parquet by default, ORC for the wide table)
plus one high-water-mark table per loaded table. Marks are appended and read as
their maximum, so a mark can only move forward and a crash between the data
write and the mark write leaves the old mark in place.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.session import prepare


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table ``<tables_dir>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, fmt: str, path: str | None = None, **options) -> DataFrame:
    """Read any Spark data source by format and options (Parquet, ORC, Cassandra...)."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()


def write_table(df: DataFrame, fmt: str, path: str | None = None, mode: str = "append",
                partition_by: list[str] | None = None, **options) -> None:
    """Write to any Spark data source by format and options."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer.save(path)
    else:
        writer.save()


# Error conditions of a table that was never written, or only without rows.
NEVER_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, fmt: str, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing with rows was ever written there.

    Uses only the reader, so it works on any file system. Any other failure is
    raised: a load must not take an unreadable table for an empty one.
    """
    try:
        df = spark.read.format(fmt).load(path)
        df.schema  # resolve now, so a missing table is detected here
        return df
    except AnalysisException as error:
        if error.getCondition() in NEVER_WRITTEN:
            return None
        raise


MARK_SCHEMA = T.StructType([
    T.StructField("last_modified_date", T.DateType()),
    T.StructField("last_modified_ts", T.TimestampType()),
])


class Warehouse:
    """A folder of tables with forward-only high-water marks."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str, fmt: str = "parquet") -> DataFrame | None:
        """The stored table, or None when nothing with rows was ever written to it."""
        return read_if_written(self.spark, fmt, self.path(name))

    def append(self, df: DataFrame, name: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
        write_table(df, fmt, self.path(name), "append", partition_by, compression="zstd")

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str],
                           fmt: str = "parquet") -> None:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
        (df.write.format(fmt).mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).save(self.path(name)))

    # Whole-table replacement ----------------------------------------------------------

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace table ``name`` by ``df``, which may read the present version.

        The rows go to a new folder, and only its entry in the version list, written
        last, makes readers switch. A stop before that leaves the old version whole.
        Old versions stay on disk for readers that still use them.
        """
        version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        write_table(df, "parquet", f"{self.path(name)}/{version}", "errorifexists", partition_by)
        entry = self.spark.createDataFrame([(version,)], "version string")
        self.append(entry.coalesce(1), f"_versions/{name}")

    def published(self, name: str) -> DataFrame | None:
        """The current version of a table written by ``publish``, or None."""
        versions = self.read(f"_versions/{name}")
        if versions is None:
            return None
        return self.read(f"{name}/{versions.agg(F.max('version')).first()[0]}")

    # High-water marks -----------------------------------------------------------------

    def _mark_name(self, table: str) -> str:
        return f"_marks/{table.replace('/', '_')}"

    def read_mark(self, table: str) -> dt.datetime | None:
        """The latest landing time already processed for ``table``, or None."""
        marks = self.read(self._mark_name(table))
        if marks is None:
            return None
        return marks.agg(F.max("last_modified_ts").alias("m")).first()["m"]

    def advance_mark(self, table: str, mark: dt.datetime | None) -> None:
        """Record ``mark`` for ``table``; None (an empty delta) leaves it unchanged."""
        if mark is None:
            return
        row = self.spark.createDataFrame([(mark.date(), mark)], MARK_SCHEMA)
        self.append(row.coalesce(1), self._mark_name(table))

    def reset_mark(self, table: str) -> None:
        """Forget the mark of ``table`` (used by full rebuilds)."""
        empty = self.spark.createDataFrame([], MARK_SCHEMA)
        write_table(empty.coalesce(1), "parquet", self.path(self._mark_name(table)), "overwrite")

    def marks(self) -> DataFrame:
        """Every table's current mark: ``table, last_modified_date, last_modified_ts``."""
        try:
            allm = self.spark.read.parquet(f"{self.path('_marks')}/*")
            allm.schema
        except AnalysisException:
            return self.spark.createDataFrame([], "table string, last_modified_date date, last_modified_ts timestamp")
        table = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return (allm.select(table.alias("table"), "last_modified_ts").groupBy("table")
                .agg(F.max("last_modified_ts").alias("last_modified_ts"))
                .select("table", F.to_date("last_modified_ts").alias("last_modified_date"), "last_modified_ts"))
