"""Join helpers: size-checked broadcasts and null-safe key conditions."""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is ever shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


# Size proofs already made, per DataFrame object (dropped with the object), so a
# dimension read once per run is counted once however many joins use it.
_PROOFS: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()
_SMALL: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows . Every task sends one
    number only, so the count stays cheap however large ``df`` is."""
    known = _PROOFS.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.count() <= max_rows
    return known[max_rows]


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count.

    ``bound`` is a frame with at least as many rows as ``df`` (for example the
    dimension table a key set was taken from); checking it instead avoids
    evaluating ``df`` itself. Above the limit the frame is returned unchanged
    and the join stays a shuffle join, which adaptive execution may still
    convert at run time from measured sizes.
    """
    if not has_at_most(bound if bound is not None else df, max_rows):
        return df
    small = F.broadcast(df)
    _SMALL.add(small)
    return small


def is_small_side(df: DataFrame) -> bool:
    """True when ``small_side`` has marked ``df`` for broadcast, so that joining it shuffles nothing."""
    return df in _SMALL


# Largest set of single-column keys shipped whole to every task (a few tens of MB).
KEY_BROADCAST_LIMIT = 2_000_000


def restrict_to_keys(big: DataFrame, keys: DataFrame, column: str,
                     max_keys: int = KEY_BROADCAST_LIMIT) -> DataFrame:
    """Rows of ``big`` whose ``column`` occurs in ``keys`` (a one-column frame),
    filtered map-side with a broadcast semi-join when the distinct keys are
    proven few; otherwise ``big`` unchanged (the later join matches anyway).

    Used so that a small nightly delta does not shuffle a whole history table.
    """
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    if has_at_most(distinct, max_keys):
        return big.join(F.broadcast(distinct), column, "left_semi")
    return big


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching equal keys, NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
