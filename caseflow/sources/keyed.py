"""Keyed tables where a rewrite of a key replaces the row.

A wide-column store (Cassandra) gives this natively: pass its format and
options and writes are plain appends. On files, every write is appended with a
write sequence number and reads keep the last write per key, so replays and
reruns are idempotent.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.dedupe import latest_per_key
from caseflow.sources.tables import read_if_written

SEQ = "_write_seq"
FILE_FORMATS = ("parquet", "orc")


class KeyedTable:
    def __init__(self, spark: SparkSession, keys: list[str], path: str | None = None,
                 fmt: str = "parquet", partition_by: str | None = None, **options):
        self.spark, self.keys, self.path, self.fmt, self.options = spark, keys, path, fmt, options
        self.partition_by = partition_by

    @property
    def native(self) -> bool:
        """True when the store itself replaces rows by key."""
        return self.fmt not in FILE_FORMATS

    def write(self, df: DataFrame, seq: int | None = None) -> None:
        """Append ``df``; its rows replace stored rows with the same key."""
        writer_df = df if self.native else df.withColumn(SEQ, F.lit(seq if seq is not None else time.time_ns()))
        w = writer_df.write.format(self.fmt).mode("append").options(**self.options)
        if self.partition_by:
            w = w.partitionBy(self.partition_by)
        w.save(self.path) if self.path else w.save()

    def write_changes(self, df: DataFrame, stamps: dict[str, Column]) -> None:
        """Write the rows of ``df`` (one per key) that the table does not show yet, with
        the ``stamps`` columns added, so that writing the same input again adds nothing."""
        if self.written():
            df = df.subtract(self.read().select(*df.columns))
        self.write(df.withColumns(stamps))

    def written(self) -> bool:
        """False when no row was ever written to the table."""
        return self.native or read_if_written(self.spark, self.fmt, self.path) is not None

    def raw(self) -> DataFrame:
        r = self.spark.read.format(self.fmt).options(**self.options)
        return r.load(self.path) if self.path else r.load()

    def read(self, where=None) -> DataFrame:
        """One row per key: the last one written. ``where`` is applied before choosing,
        so it reaches the scan and only matching rows are de-duplicated. It must be a
        condition on key columns, or a least landing time (later writes land later)."""
        raw = self.raw() if where is None else self.raw().where(where)
        if self.native:
            return raw
        return latest_per_key(raw, self.keys, [SEQ]).drop(SEQ)
