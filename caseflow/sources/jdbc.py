"""A relational warehouse over JDBC: partitioned scans, appends and marks.

The driver jar of the database must be on the classpath. Scans can be split
over a numeric column so that a large table is read by many tasks instead of
one. A load appends rows and then refreshes the table's high-water mark in a
mark table of the same database, so a crash between the two leaves the old
mark and the next run reads the same delta again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.sources.tables import MARK_SCHEMA

MARK_TABLE = "load_marks"


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table, split over ``partition_column`` when bounds are given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to a table (one connection per task, batched inserts)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def read_jdbc_mark(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> dt.datetime | None:
    """The table's latest recorded mark, or None when it has none."""
    marks = read_jdbc(spark, url, MARK_TABLE, properties)
    return marks.where(F.col("table_name") == table).agg(F.max("last_modified_ts").alias("m")).first()["m"]


def refresh_jdbc_mark(spark: SparkSession, url: str, table: str, mark: dt.datetime | None,
                      properties: dict | None = None) -> None:
    """Record ``mark`` for ``table`` (an empty delta, None, records nothing)."""
    if mark is None:
        return
    row = spark.createDataFrame([(mark.date(), mark)], MARK_SCHEMA).withColumn("table_name", F.lit(table))
    append_jdbc(row, url, MARK_TABLE, properties)


def export_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                 stamp: str = "row_insertion_dttm") -> None:
    """Append ``df`` to ``table``, then refresh its mark to the latest ``stamp`` appended."""
    mark = df.agg(F.max(stamp).alias("m")).first()["m"]
    append_jdbc(df, url, table, properties)
    refresh_jdbc_mark(df.sparkSession, url, table, mark, properties)
