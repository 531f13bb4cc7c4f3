"""Recovery of records that producers spooled but the topics lost or cut."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions import messages as M
from caseflow.operators.dedupe import latest_per_key
from caseflow.plans.common import Tables, daily_run_time, new_warehouse
from caseflow.plans.landing import CASE_REALTIME, LANDING_KEYS, SURVEY_REALTIME, land, read_landed, set_aside
from caseflow.schemas import CASE_COLUMNS, CASE_TOPIC, SURVEY_COLUMNS, SURVEY_TOPIC
from caseflow.session import run_dir

# A spool file plays the part of a topic partition, and its lines that of offsets.
SPOOL_AS_MESSAGES = {"topic": "topic", "file_name": "partition_no", "line_no": "offset_no", "line": "value"}
FEEDS = [(CASE_REALTIME, CASE_TOPIC, CASE_COLUMNS, M.parse_case_messages),
         (SURVEY_REALTIME, SURVEY_TOPIC, SURVEY_COLUMNS, M.parse_survey_messages)]


def recover_lost_records(spark: SparkSession, tables_dir: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Land spooled cases and surveys whose key the topic's records lack; return them.

    Of spooled records with one key the last by file, line and place in the line
    counts. Lines that are invalid or hold a rejected record are set aside. Records
    that the warehouse's real-time landing tables hold already are not landed again.
    """
    t = Tables(spark, tables_dir)
    run_at, wh = daily_run_time(as_of), new_warehouse(spark, "recovery", warehouse)
    lines = t["spool_lines"].select(*[F.col(c).alias(name) for c, name in SPOOL_AS_MESSAGES.items()])
    staged = run_dir(spark, "recovered")
    found = None
    for table, topic, columns, parse in FEEDS:
        key = LANDING_KEYS[table]
        spooled = latest_per_key(parse(lines, carry=[M.OBJECT_NO]), key, ["partition_no", "offset_no", M.OBJECT_NO])
        known = parse(t["topic_messages"]).select(*key).unionByName(read_landed(wh, table).select(*key))
        spooled.select(*columns).join(known, key, "left_anti").write.parquet(f"{staged}/{table}")
        lost = spark.read.parquet(f"{staged}/{table}").select(*columns)
        land(wh, table, lost, run_at)
        tagged = lost.select(F.lit(topic).alias("topic"), "*")
        found = tagged if found is None else found.unionByName(tagged, allowMissingColumns=True)
    set_aside(wh, "spool", ["topic", "partition_no", "offset_no"], M.message_rejects(lines), run_at)
    return found
