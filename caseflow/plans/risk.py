"""How likely the customer of a resolved case is dissatisfied, surveyed or not."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side
from caseflow.functions.scores import sentiment
from caseflow.functions.times import ts_lit, utc
from caseflow.plans.common import Tables
from caseflow.plans.facts import load_fact_survey

VALUES = ["category", "sub_category", "communication_mode", "call_center_id", "priority", "department", "speed", "updates"]
NUMBERS = ["log_hours"]
WIDTH = 4096     # places that the values are hashed to; the model's size does not grow with the data
EFFECT = 0.15    # a value's usual effect on the log-odds; values seen in few surveys stay near none


def resolved_cases(landed: DataFrame) -> DataFrame:
    """Each case with a closed version once: ``case_no, resolved_at``, what its last version up
    to then says, the hours it took and the number of its versions by then.

    A case is resolved at the earliest change that closes it. Repeated rows change nothing,
    and of versions with one change time the greatest counts.
    """
    closed = F.lower(F.trim("status")) == "closed"
    first = (landed.where(closed).groupBy("case_no").agg(F.min("last_modified_timestamp").alias("resolved_at")))
    said = F.struct("last_modified_timestamp", "category", "sub_category", "communication_mode", "call_center_id", "product_code")
    hours = (F.unix_timestamp("resolved_at") - F.unix_timestamp("created")) / 3600
    return (landed.join(first, "case_no").where(F.col("last_modified_timestamp") <= F.col("resolved_at"))
            .groupBy("case_no", "resolved_at", "last_modified_timestamp")
            .agg(F.max(said).alias("said"), F.min("create_timestamp").alias("created"))
            .groupBy("case_no", "resolved_at")
            .agg(F.max("said").alias("said"), F.min("created").alias("created"), F.count("*").alias("versions"))
            .select("case_no", "resolved_at", "said.*", F.greatest(hours, F.lit(0.0)).alias("hours"), "versions"))


def _features(cases: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``cases`` with the column ``features``; unknown and missing values have none of their own."""
    priorities = dims["categories"].groupBy(F.col("sub_category_key").alias("sub_category")).agg(F.min("priority").alias("priority"))
    departments = dims["products"].groupBy(F.col("product_id").alias("product_code")).agg(F.min("department").alias("department"))
    log_hours = F.log1p(F.coalesce("hours", F.lit(0.0)))
    known = (cases.join(small_side(priorities, bound=dims["categories"]), "sub_category", "left")
             .join(small_side(departments, bound=dims["products"]), "product_code", "left")
             .withColumns({"log_hours": log_hours, "updates": F.least("versions", F.lit(5)).cast("string"),
                           "speed": F.when(F.col("hours").isNull(), "unknown").otherwise(F.floor(2 * log_hours).cast("string")),
                           "call_center_id": F.upper(F.trim("call_center_id"))}))
    return FeatureHasher(inputCols=VALUES + NUMBERS, outputCol="features", numFeatures=WIDTH).transform(known)


def estimate_risk(landed: DataFrame, surveys: DataFrame, dims: dict[str, DataFrame], split: dt.datetime) -> DataFrame:
    """``case_no, resolved_at, risk`` of every case resolved after ``split``.

    ``surveys`` are those stored by then, one a case. A logistic regression learns from them and
    from the versions landed by then. Unless both kinds of answers are known, every
    risk is the share of negative ones, or 0 without any survey.
    """
    known = resolved_cases(landed.where(F.col("row_insertion_dttm") <= ts_lit(split)))
    answers = surveys.select("case_no", (sentiment() == "negative").cast("double").alias("label"))
    learnt = _features(known.join(answers, "case_no"), dims).select("features", "label")
    asked = _features(resolved_cases(landed).where(F.col("resolved_at") > ts_lit(split)), dims)
    seen = learnt.agg(F.avg("label").alias("share"), F.count("*").alias("rows")).first()
    share = seen["share"] or 0.0
    if share in (0.0, 1.0):
        return asked.select("case_no", "resolved_at", F.lit(share).alias("risk"))
    model = LogisticRegression(regParam=1 / (EFFECT ** 2 * seen["rows"]), standardization=False, maxIter=50).fit(learnt)
    return model.transform(asked).select("case_no", "resolved_at", vector_to_array("probability")[1].alias("risk"))


def dissatisfaction_risk(spark: SparkSession, tables_dir: str, split="2024-03-01") -> DataFrame:
    """The probability that each case resolved after ``split`` would get a negative survey, so
    that staff can call customers who answer none."""
    t = Tables(spark, tables_dir)
    return estimate_risk(t["case_versions"], load_fact_survey(spark, tables_dir, as_of=split), t.fact_dimensions(), utc(split))
