"""One row per key: the keyed-store view of an append-only table.

These are aggregations, not windows: ``max``/``min`` of a struct is computed
partially on the map side, so a key that holds a large share of the rows is
collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[Column | str], largest: bool) -> DataFrame:
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # A column that orders the rows is carried once, outside the rest of the row.
    ordering = {c: f"_best._o{i}" for i, c in enumerate(order) if isinstance(c, str) and c not in keys}
    rest = [c for c in df.columns if c not in keys and c not in ordering]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *([F.struct(*rest).alias("_row")] if rest else []))
    agg = F.max(packed) if largest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_best"))
            .select(*keys, *[F.col(at).alias(c) for c, at in ordering.items() if c in df.columns],
                    *(["_best._row.*"] if rest else []))
            .select(*df.columns))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (last write wins).

    ``order`` defaults to ``row_insertion_dttm``; remaining ties are broken by
    the other columns, so the result is deterministic.
    """
    return _pick(df, keys, order or ["row_insertion_dttm"], largest=True)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[Column | str] | None = None) -> DataFrame:
    """The row with the smallest ``order`` per key (first write wins)."""
    return _pick(df, keys, order or ["row_insertion_dttm"], largest=False)


def high_water_mark(df: DataFrame, column: str = "row_insertion_dttm") -> DataFrame:
    """One row: the latest ``column`` value and its UTC date (NULLs when empty)."""
    return (df.agg(F.max(column).alias("last_modified_ts"))
            .select(F.to_date("last_modified_ts").alias("last_modified_date"), "last_modified_ts"))
