"""Pack grouped counts into the sorted ``label<sep>n`` lists the KPI tables store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_label(labels: list[Column], count: Column, seps: list[str]) -> Column:
    """``label1 seps[0] label2 ... seps[-1] n``; NULL when any label is NULL."""
    parts: list[Column] = []
    for label, sep in zip(labels, seps):
        parts += [label, F.lit(sep)]
    return F.concat(*parts, count.cast("string"))


def packed(item: Column) -> Column:
    """Aggregate: the non-NULL items, sorted by code point; [] when there are none."""
    return F.sort_array(F.collect_list(item))


def pack_counts(df: DataFrame, labels: list[str], seps: list[str], name: str) -> DataFrame:
    """One row with column ``name``: the rows of ``df`` counted per label
    combination and packed as sorted ``label<sep>...n`` texts; NULL labels
    vanish and no rows give ``[]``."""
    counted = df.groupBy(*labels).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(packed(count_label([F.col(c) for c in labels], F.col("_n"), seps)).alias(name))
