"""Choosing which survey responses a case keeps.

Per case: the earliest responses (ties kept), then those holding the case's top
answer on q1, q2, q3 and q5 at once, then only cases with no stored survey.
Each step is a grouped aggregate joined back on ``case_no`` rather than a
window, so a case with a huge number of responses is pre-aggregated on the map
side and its join partition can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.scores import whole_number
from caseflow.operators.dedupe import latest_per_key
from caseflow.schemas import SCORED_ANSWERS

GROUP = "case_no"


def _answer_value(compare: str):
    """How answers compare: as text or as whole numbers."""
    if compare not in ("text", "numeric"):
        raise ValueError("compare must be 'text' or 'numeric'")
    return F.col if compare == "text" else whole_number


def earliest_surveys(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Rows whose ``survey_timestamp`` equals the smallest of their case.

    NULL times are never kept; ``group`` adds columns to the case key (for
    example a run id when many loads are evaluated at once).
    """
    keys = [GROUP] + (group or [])
    firsts = (df.where(F.col("survey_timestamp").isNotNull()).groupBy(*keys)
              .agg(F.min("survey_timestamp").alias("_first")))
    joined = df.join(firsts, keys, "inner")
    return joined.where(F.col("survey_timestamp") == F.col("_first")).drop("_first").select(*df.columns)


def best_surveys(df: DataFrame, compare: str = "text", group: list[str] | None = None) -> DataFrame:
    """Rows holding their case's greatest q1, q2, q3 and q5 all at once.

    ``compare="text"`` compares answers as text by code point ('9' beats '10');
    ``compare="numeric"`` compares their whole-number values ('10' beats '9').
    A row with any of the four missing is never kept; if the maxima sit on
    different rows the case keeps nothing; exact ties all stay; q4 plays no part.
    """
    keys = [GROUP] + (group or [])
    value = _answer_value(compare)
    scored = df.select("*", *[value(q).alias(f"_v{q}") for q in SCORED_ANSWERS])
    tops = scored.groupBy(*keys).agg(*[F.max(f"_v{q}").alias(f"_m{q}") for q in SCORED_ANSWERS])
    joined = scored.join(tops, keys, "inner")
    keep = F.lit(True)
    for q in SCORED_ANSWERS:
        keep = keep & F.col(f"_v{q}").isNotNull() & (F.col(f"_v{q}") == F.col(f"_m{q}"))
    return joined.where(keep).select(*df.columns)


def latest_per_feed(landed: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per feed, one row per ``(survey_id, case_no)``: the latest landed."""
    return latest_per_key(landed, ["feed", "survey_id", "case_no"] + (group or []))


def select_surveys(landed: DataFrame, group: list[str] | None = None, compare: str = "text") -> DataFrame:
    """The responses a load keeps from landed rows of both feeds.

    Per feed the latest landing of each response, both feeds together (a
    response present in both stays twice), then earliest and best (by text
    unless ``compare="numeric"``). The top answers are taken per case and survey
    time first, so that finding a case's earliest time also finds its top answers
    and one join back is enough.
    """
    keys = [GROUP] + (group or [])
    value = _answer_value(compare)
    latest = latest_per_feed(landed, group).where(F.col("survey_timestamp").isNotNull())
    scored = latest.select("*", *[value(q).alias(f"_v{q}") for q in SCORED_ANSWERS])
    tops = scored.groupBy(*keys, "survey_timestamp").agg(*[F.max(f"_v{q}").alias(f"_m{q}") for q in SCORED_ANSWERS])
    first = tops.groupBy(*keys).agg(F.min(F.struct(F.col("survey_timestamp").alias("at"),
                                                   *[f"_m{q}" for q in SCORED_ANSWERS])).alias("_first"))
    keep = F.col("survey_timestamp") == F.col("_first.at")
    for q in SCORED_ANSWERS:
        keep = keep & (F.col(f"_v{q}") == F.col(f"_first._m{q}"))
    return scored.join(first, keys, "inner").where(keep).select(*latest.columns)


def new_surveys(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Candidates of cases that hold no stored survey; the first stored wins."""
    if stored is None:
        return candidates
    return candidates.join(stored.select(GROUP).distinct(), GROUP, "left_anti")
