"""Key and reference checks that a relational warehouse would enforce on insert.

The file-based warehouse has no constraints, so loads check them explicitly
and return the failing rows instead of failing the whole load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.joins import small_side


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct non-NULL keys that occur more than once in ``df``."""
    return (df.where(_all_not_null(keys)).groupBy(*keys).count()
            .where(F.col("count") > 1).select(*keys))


def flag_unique(df: DataFrame, keys: list[str], existing: DataFrame | None = None,
                rule: str = "key") -> DataFrame:
    """Add ``_reason``: why the row breaks uniqueness of ``keys``, or NULL.

    NULL key parts, keys repeated in the input (every copy) and keys already in
    ``existing`` are all rejected.
    """
    dup = repeated_keys(df, keys).withColumn("_dup", F.lit(True))
    out = df.join(small_side(dup, bound=df), keys, "left")
    reason = (F.when(~_all_not_null(keys), F.lit(f"{rule} is NULL"))
               .when(F.col("_dup").isNotNull(), F.lit(f"{rule} repeated")))
    if existing is not None:
        stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
        out = out.join(small_side(stored, bound=existing), keys, "left")
        reason = reason.when(F.col("_stored").isNotNull(), F.lit(f"{rule} already stored"))
    out = out.withColumn("_r", reason)
    prior = F.col("_reason") if "_reason" in df.columns else F.lit(None).cast("string")
    return (out.withColumn("_reason", F.coalesce(prior, F.col("_r")))
            .drop("_dup", "_stored", "_r"))


def flag_repeated_value(df: DataFrame, column: str, existing: DataFrame | None = None) -> DataFrame:
    """Add to ``_reason`` when a non-NULL ``column`` value repeats or is already stored.

    Unlike a key, a NULL value is allowed here.
    """
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .where(F.col("count") > 1).select(column, F.lit(True).alias("_dupv")))
    out = df.join(small_side(dup, bound=df), column, "left")
    reason = F.when(F.col("_dupv").isNotNull(), F.lit(f"{column} repeated"))
    if existing is not None:
        stored = (existing.select(column).where(F.col(column).isNotNull()).distinct()
                  .withColumn("_storedv", F.lit(True)))
        out = out.join(small_side(stored, bound=existing), column, "left")
        reason = reason.when(F.col("_storedv").isNotNull(), F.lit(f"{column} already stored"))
    else:
        out = out.withColumn("_storedv", F.lit(None))
    prior = F.col("_reason") if "_reason" in df.columns else F.lit(None).cast("string")
    return (out.withColumn("_reason", F.coalesce(prior, reason))
            .drop("_dupv", "_storedv").select(*df.columns, *([] if "_reason" in df.columns else ["_reason"])))


def reference_flag(df: DataFrame, column: str, parent: DataFrame, parent_key: str,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` is not NULL and equals no ``parent_key``.

    The parent's distinct keys are broadcast when their count is proven small,
    otherwise the check is a shuffle join sized by adaptive execution.
    """
    keys = (parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())
            .distinct().withColumn("_hit", F.lit(True)))
    joined = df.join(small_side(keys, bound=parent), df[column] == F.col("_pk"), "left")
    return (joined.withColumn(flag, F.col(column).isNotNull() & F.col("_hit").isNull())
            .drop("_pk", "_hit"))


def split_on(df: DataFrame, reason: str = "_reason") -> tuple[DataFrame, DataFrame]:
    """(accepted rows without the reason column, rejected rows with it)."""
    return df.where(F.col(reason).isNull()).drop(reason), df.where(F.col(reason).isNotNull())
