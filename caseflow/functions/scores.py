"""Survey answer bands and the overall sentiment vote, as Column expressions.

Everything here is a built-in expression, so it runs inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score bands per question as (negative, neutral, positive) inclusive ranges.
# Q1 and Q3: 1-4 negative, 5-7 neutral, 8-10 positive.
# Q2 and Q5: 1-5 negative, 6-8 neutral, 9-10 positive.
SCORE_BANDS = {
    "q1": ((1, 4), (5, 7), (8, 10)),
    "q2": ((1, 5), (6, 8), (9, 10)),
    "q3": ((1, 4), (5, 7), (8, 10)),
    "q5": ((1, 5), (6, 8), (9, 10)),
}

# Q4 is a yes/no answer: exactly this text is negative, anything else positive.
NEGATIVE_YES_NO = "N"

LABELS = ("negative", "neutral", "positive")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(answer: Column | str) -> Column:
    """The answer as an integer: its text without surrounding spaces, read as a
    whole decimal number; NULL for anything else ('', '7.5', 'NA', NULL)."""
    text = F.trim(_col(answer))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def score_band(answer: Column | str, bands) -> Column:
    """'negative', 'neutral' or 'positive' by the question's ranges; '' otherwise."""
    n = whole_number(answer)
    (neg_lo, neg_hi), (neu_lo, neu_hi), (pos_lo, pos_hi) = bands
    return (F.when(n.between(neg_lo, neg_hi), "negative")
             .when(n.between(neu_lo, neu_hi), "neutral")
             .when(n.between(pos_lo, pos_hi), "positive")
             .otherwise(""))


def yes_no_band(answer: Column | str) -> Column:
    """Q4: exactly 'N' is negative; everything else, NULL included, is positive."""
    a = _col(answer)
    return F.when(a.eqNullSafe(F.lit(NEGATIVE_YES_NO)), "negative").otherwise("positive")


def answer_bands(bands: dict | None = None) -> dict[str, Column]:
    """The five band columns ``band_q1`` .. ``band_q5``."""
    b = bands or SCORE_BANDS
    return {
        "band_q1": score_band("q1", b["q1"]),
        "band_q2": score_band("q2", b["q2"]),
        "band_q3": score_band("q3", b["q3"]),
        "band_q4": yes_no_band("q4"),
        "band_q5": score_band("q5", b["q5"]),
    }


def consensus(labels: list[Column]) -> Column:
    """Overall sentiment by vote; labels match ignoring case and '' abstains.

    positive when p > n and p >= u; negative when n > p and n >= u; otherwise
    neutral (so two positive, two negative and one neutral is neutral).
    """
    lowered = [F.lower(F.coalesce(c, F.lit(""))) for c in labels]

    def votes(label: str) -> Column:
        total = F.lit(0)
        for c in lowered:
            total = total + F.when(c == label, 1).otherwise(0)
        return total

    p, n, u = votes("positive"), votes("negative"), votes("neutral")
    return (F.when((p > n) & (p >= u), "positive")
             .when((n > p) & (n >= u), "negative")
             .otherwise("neutral"))


def sentiment(bands: dict | None = None) -> Column:
    """Overall sentiment of a survey row with columns q1..q5."""
    cols = answer_bands(bands)
    return consensus([cols[k] for k in ("band_q1", "band_q2", "band_q3", "band_q4", "band_q5")])
