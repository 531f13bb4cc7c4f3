"""Case and survey KPI rows.

A KPI row combines an all-time total, all-time or period breakdowns packed as
sorted ``label<sep>n`` lists, and the run time ``ts``. The breakdowns are first
counted per label (partial aggregation, tiny shuffle), then tagged, unioned and
folded into the single row with one global aggregate; no cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side
from caseflow.functions.packing import count_label, packed
from caseflow.functions.scores import sentiment
from caseflow.functions.times import in_window, period_start, ts_lit


def priority_lookup(categories: DataFrame, priorities: DataFrame) -> DataFrame:
    """``(category_key, sub_category_key, priority, severity)`` for every category
    whose priority key matches a priority exactly; others give nothing."""
    cat = categories.select("category_key", "sub_category_key", F.col("priority").alias("_pk"))
    pri = priorities.select(F.col("priority_key").alias("_pk"), "priority", "severity")
    return cat.join(small_side(pri, bound=priorities), "_pk", "inner").drop("_pk")



def with_priority(versions: DataFrame, lookup: DataFrame, how: str = "inner",
                  bound: DataFrame | None = None) -> DataFrame:
    """Attach ``priority`` and ``severity`` through category and sub-category.

    ``bound`` (typically the category table) proves the lookup's size without
    evaluating the lookup join itself.
    """
    lk = small_side(lookup.select(F.col("category_key").alias("_ck"),
                                  F.col("sub_category_key").alias("_sk"),
                                  "priority", "severity", F.lit(True).alias("_matched")), bound=bound)
    return (versions.join(lk, (versions["category"] == lk["_ck"])
                          & (versions["sub_category"] == lk["_sk"]), how)
            .drop("_ck", "_sk"))


def counts_by(df: DataFrame, labels: list[str], name: str) -> DataFrame:
    """Rows per label combination (NULL labels form their own groups)."""
    return df.groupBy(*labels).agg(F.count(F.lit(1)).alias(name))


def _labelled(counts: DataFrame, label: str, separator: str) -> DataFrame:
    """Counts ``n`` with their packed ``item``."""
    return counts.select(count_label([F.col(label)], F.col("n"), [separator]).alias("item"), "n")


def _fold(parts: list[tuple[str, DataFrame]], total_name: str, list_names: dict[str, str],
          as_of: dt.datetime) -> DataFrame:
    """Union tagged ``(kind, item, n)`` parts into one KPI row."""
    tagged = None
    for kind, part in parts:
        t = part.select(F.lit(kind).alias("kind"), "item", "n")
        tagged = t if tagged is None else tagged.unionByName(t)
    aggs = [F.coalesce(F.sum(F.when(F.col("kind") == "total", F.col("n"))), F.lit(0))
            .cast("long").alias(total_name)]
    for kind, col_name in list_names.items():
        aggs.append(packed(F.when(F.col("kind") == kind, F.col("item"))).alias(col_name))
    return tagged.agg(*aggs).withColumn("ts", ts_lit(as_of))


def case_kpi_row(versions: DataFrame, lookup: DataFrame, as_of: dt.datetime,
                 period: str, lookup_bound: DataFrame | None = None, totals: DataFrame | None = None) -> DataFrame:
    """``all_cases, priority_wise_case_count, case_by_status, ts``.

    ``versions`` are fact versions with their time ``t``. Totals and priority
    counts are all-time; status counts cover ``period_start < t <= as_of``. With
    ``totals``, all-time counts ``n`` by category and sub-category, ``versions``
    need only hold those of the period.
    """
    lo = period_start(period, as_of)
    if totals is not None:
        counted = with_priority(totals, lookup, "left", lookup_bound).groupBy("priority").agg(F.sum("n").alias("n"))
        recent = counts_by(versions.where(in_window("t", lo, as_of)), ["status"], "n")
        return _fold([("total", counted.select(F.lit(None).cast("string").alias("item"), "n")),
                      ("priority", _labelled(counted.where(F.col("priority").isNotNull()), "priority", ",")),
                      ("status", _labelled(recent, "status", ":"))],
                     "all_cases", {"priority": "priority_wise_case_count", "status": "case_by_status"}, as_of)
    base = (with_priority(versions.select("category", "sub_category", "status", "t"), lookup, "left",
                          lookup_bound)
            .select("priority", "status", in_window("t", lo, as_of).alias("_in")))
    # The three branches below share one shuffle (the exchange is reused).
    grouped = counts_by(base, ["priority", "status", "_in"], "n")
    total = grouped.select(F.lit(None).cast("string").alias("item"), "n")
    by_priority = (grouped.where(F.col("priority").isNotNull()).groupBy("priority")
                   .agg(F.sum("n").alias("n"))
                   .select(count_label([F.col("priority")], F.col("n"), [","]).alias("item"), "n"))
    by_status = (grouped.where(F.col("_in")).groupBy("status").agg(F.sum("n").alias("n"))
                 .select(count_label([F.col("status")], F.col("n"), [":"]).alias("item"), "n"))
    return _fold([("total", total), ("priority", by_priority), ("status", by_status)],
                 "all_cases", {"priority": "priority_wise_case_count", "status": "case_by_status"},
                 as_of)


def survey_kpi_row(surveys: DataFrame, as_of: dt.datetime, period: str, totals: DataFrame | None = None) -> DataFrame:
    """``total_survey, survey_resp_type_count, ts``.

    ``surveys`` are fact surveys with their time ``t``; the total counts every
    row, sentiments cover ``period_start < t <= as_of``. With ``totals``, the
    all-time count ``n``, ``surveys`` need only hold those of the period.
    """
    lo = period_start(period, as_of)
    if totals is not None:
        recent = counts_by(surveys.where(in_window("t", lo, as_of)).select(sentiment().alias("sentiment")), ["sentiment"], "n")
        return _fold([("total", totals.select(F.lit(None).cast("string").alias("item"), "n")),
                      ("sentiment", _labelled(recent, "sentiment", ":"))],
                     "total_survey", {"sentiment": "survey_resp_type_count"}, as_of)
    base = surveys.select(sentiment().alias("sentiment"), in_window("t", lo, as_of).alias("_in"))
    grouped = counts_by(base, ["sentiment", "_in"], "n")
    total = grouped.select(F.lit(None).cast("string").alias("item"), "n")
    by_sentiment = (grouped.where(F.col("_in")).groupBy("sentiment").agg(F.sum("n").alias("n"))
                    .select(count_label([F.col("sentiment")], F.col("n"), [":"]).alias("item"), "n"))
    return _fold([("total", total), ("sentiment", by_sentiment)], "total_survey",
                 {"sentiment": "survey_resp_type_count"}, as_of)
