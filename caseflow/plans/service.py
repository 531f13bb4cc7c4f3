"""Service reports: resolution times, question scores and sentiment by management line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side
from caseflow.functions.scores import LABELS, sentiment, whole_number
from caseflow.functions.times import ts_lit
from caseflow.operators import cases as case_ops
from caseflow.plans.common import Tables, resolve_as_of
from caseflow.plans.facts import fact_surveys_at
from caseflow.session import ensure_checkpoint_dir

MICROS_PER_HOUR = 3_600_000_000
# The survey column that answers each question.
QUESTION_ANSWERS = {"Q1": "q1", "Q2": "q2", "Q3": "q3", "Q4": "q4", "Q5": "q5"}
_RANGE = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"


def sla_breaches_by_call_center(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cases per call centre and priority: how many, resolved, and past the service-level time.

    A case runs from its earliest creation time to its first closing, or to ``as_of``
    while open; reopening does not undo a resolution.
    """
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"])
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(run_at))
    closed = F.lower(F.trim("status")) == "closed"
    times = (landed.groupBy("case_no")
             .agg(F.min("create_timestamp").alias("started"),
                  F.min(F.when(closed, F.col("last_modified_timestamp"))).alias("resolved"))
             .where(F.col("started").isNotNull()))
    categories = t["categories"].select(F.col("category_key").alias("category"),
                                        F.col("sub_category_key").alias("sub_category"),
                                        F.col("priority").alias("priority_key"))
    hours = (F.unix_micros(F.coalesce("resolved", ts_lit(run_at))) - F.unix_micros("started")) / MICROS_PER_HOUR
    cases = (case_ops.current_state(landed).select("case_no", "call_center_id", "category", "sub_category")
             .join(times, "case_no")
             .join(small_side(categories, bound=t["categories"]), ["category", "sub_category"])
             .join(small_side(t["priorities"].select("priority_key", "sla"), bound=t["priorities"]), "priority_key")
             .withColumn("hours", hours))
    return (cases.groupBy("call_center_id", "priority_key")
            .agg(F.count(F.lit(1)).alias("total_cases"),
                 F.count("resolved").alias("resolved_cases"),
                 F.count(F.when(F.col("hours") > whole_number("sla"), 1)).alias("breached_cases"),
                 F.avg(F.when(F.col("resolved").isNotNull(), F.col("hours"))).alias("avg_resolution_hours")))


def in_response_range(answer: Column, response_range: Column) -> Column:
    """True when the answer is a whole number within a range 'a-b', or equals any other text."""
    low, high = (F.regexp_extract(response_range, _RANGE, i).try_cast("long") for i in (1, 2))
    inside = F.when(response_range.rlike(_RANGE), whole_number(answer).between(low, high))
    return F.coalesce(inside.when(response_range.isNotNull(), F.trim(answer) == response_range), F.lit(False))


def question_scorecard_by_department(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stored surveys per product department and question, by the question's response ranges.

    The department is that of the product in the case's current state, NULL without one.
    Equal answers are counted before they meet the question table.
    """
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"], t["survey_responses"])
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(run_at))
    departments = t["products"].select(F.col("product_id").alias("product_code"), "department")
    answers = F.explode(F.array(*[F.struct(F.lit(q).alias("question_id"), F.col(c).alias("answer"))
                                  for q, c in QUESTION_ANSWERS.items()]))
    counted = (fact_surveys_at(t, run_at)
               .join(case_ops.current_state(landed).select("case_no", "product_code"), "case_no", "left")
               .join(small_side(departments, bound=t["products"]), "product_code", "left")
               .select("department", answers.alias("a"))
               .groupBy("department", "a.question_id", "a.answer").agg(F.count(F.lit(1)).alias("n")))
    ranges = t["questions"].select("question_id", *[f"{label}_response_range" for label in LABELS])
    band = F.lit("unbanded")
    for label in reversed(LABELS):
        band = F.when(in_response_range(F.col("answer"), F.col(f"{label}_response_range")), label).otherwise(band)
    banded = counted.join(small_side(ranges, bound=t["questions"]), "question_id").withColumn("band", band)
    return (banded.groupBy("department", "question_id")
            .agg(*[F.sum(F.when(F.col("band") == b, F.col("n")).otherwise(0)).alias(f"{b}_count")
                   for b in (*LABELS, "unbanded")]))


def management_lines(employees: DataFrame) -> DataFrame:
    """Every ``(emp_key, manager)`` pair, direct or through managers in between.

    Each round joins the pairs with themselves, which doubles the number of steps
    covered, until a round finds no new pair; loops end the same way. Rounds are
    checkpointed, so a lost executor does not repeat the earlier ones.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    pairs = employees.where(F.col("manager").isNotNull()).select("emp_key", "manager").distinct().checkpoint()
    known, before = pairs.count(), -1
    while known > before:
        upper = pairs.select(F.col("emp_key").alias("manager"), F.col("manager").alias("above"))
        further = pairs.join(upper, "manager").select("emp_key", F.col("above").alias("manager"))
        pairs = pairs.unionByName(further).distinct().checkpoint()
        known, before = pairs.count(), known
    return pairs


def survey_sentiment_by_manager(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Team size and stored surveys by sentiment for each manager, over everyone below them.

    A survey belongs to the employee of its case's current state. Managers on a loop
    are in their own teams.
    """
    t = Tables(spark, tables_dir)
    run_at = resolve_as_of(as_of, t["case_versions"], t["survey_responses"])
    landed = t["case_versions"].where(F.col("row_insertion_dttm") <= ts_lit(run_at))
    owners = case_ops.current_state(landed).select("case_no", F.col("created_employee_key").alias("emp_key"))
    per_employee = (fact_surveys_at(t, run_at).select("case_no", sentiment().alias("sentiment"))
                    .join(owners, "case_no").groupBy("emp_key")
                    .agg(*[F.count(F.when(F.col("sentiment") == label, 1)).alias(label) for label in LABELS]))
    managers = t["employees"].select(F.col("emp_key").alias("manager"))
    return (management_lines(t["employees"]).join(managers, "manager", "left_semi")
            .join(per_employee, "emp_key", "left").groupBy(F.col("manager").alias("emp_key"))
            .agg(F.count(F.lit(1)).alias("team_size"),
                 *[F.coalesce(F.sum(label), F.lit(0)).alias(f"{label}_count")
                   for label in reversed(LABELS)]))
