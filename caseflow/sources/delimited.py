"""Typed reads of tab-separated files with a header.

Fields bind by position against a declared schema; nothing is inferred. Bad
values become NULL rather than failing the read, and the corrupt-record column
(when requested) keeps the raw line for repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseflow.schemas import CASE_COLUMNS, CASE_TYPES, SURVEY_COLUMNS

# Declared layouts of the daily files: cases bind all 11 typed columns; surveys
# type case_no and q1 as integers, everything else stays text.
CASE_FILE_SCHEMA = T.StructType([T.StructField(c, CASE_TYPES[c]) for c in CASE_COLUMNS])
SURVEY_FILE_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("case_no", "q1") else
                  (T.TimestampType() if c == "survey_timestamp" else T.StringType()))
    for c in SURVEY_COLUMNS])


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, keep_bad_lines: bool = False) -> DataFrame:
    """Read tab-separated files with a header line, binding fields by position."""
    reader = (spark.read.option("sep", "\t").option("header", "true").option("mode", "PERMISSIVE")
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").option("enforceSchema", "true"))
    if keep_bad_lines:
        schema = T.StructType(schema.fields + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", "_corrupt_record")
    return reader.schema(schema).csv(path)
