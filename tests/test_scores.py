"""Answer bands and the sentiment vote, against a plain-Python statement of the rules."""

import itertools

from pyspark.sql import functions as F

from caseflow.functions.scores import answer_bands, sentiment

RANGES = {"q1": (4, 7), "q2": (5, 8), "q3": (4, 7), "q5": (5, 8)}


def band(q, text):
    if q == "q4":
        return "negative" if text == "N" else "positive"
    try:
        s = text.strip() if text is not None else None
        n = int(s) if s is not None and s.lstrip("+-").isdigit() else None
    except ValueError:
        n = None
    neg, neu = RANGES[q]
    if n is None or n < 1 or n > 10:
        return ""
    return "negative" if n <= neg else "neutral" if n <= neu else "positive"


def vote(bands):
    p, n, u = (sum(b == lab for b in bands) for lab in ("positive", "negative", "neutral"))
    if p > n and p >= u:
        return "positive"
    if n > p and n >= u:
        return "negative"
    return "neutral"


def expected(row):
    return vote([band(q, v) for q, v in zip(("q1", "q2", "q3", "q4", "q5"), row)])


def test_every_valid_answer_combination(spark):
    rows = [(str(a), str(b), str(c), d, str(e))
            for a, b, c, e in itertools.product(range(1, 11), repeat=4) for d in ("Y", "N")]
    assert len(rows) == 20_000
    df = spark.createDataFrame(rows, "q1 string, q2 string, q3 string, q4 string, q5 string")
    got = {tuple(r[:5]): r[5] for r in df.select("*", sentiment().alias("s")).collect()}
    assert all(got[r] == expected(r) for r in rows)


def test_edge_cases(spark):
    cases = [
        (("8", "9", "8", "Y", "9"), "positive"),
        (("4", "5", "4", "N", "5"), "negative"),
        (("5", "6", "7", "Y", "8"), "neutral"),
        (("8", "6", "5", "Y", "1"), "positive"),
        (("1", "6", "5", "N", "9"), "negative"),
        (("8", "1", "1", "Y", "6"), "neutral"),
        (("0", "11", "0", "n", "0"), "positive"),
        ((None, "1", "1", "Y", "6"), "negative"),
        ((" 7", "7.5", "NA", None, ""), "positive"),
        (("10", "10", "10", " N", "10"), "positive"),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "q1 string, q2 string, q3 string, q4 string, q5 string")
    got = [r["s"] for r in df.select(sentiment().alias("s")).collect()]
    assert got == [want for _, want in cases]
    assert got == [expected(c) for c, _ in cases]


def test_bands_of_odd_answers(spark):
    rows = [(" 7", "7.5", "", "n", "+9"), ("0", "NA", None, None, "10 ")]
    df = spark.createDataFrame(rows, "q1 string, q2 string, q3 string, q4 string, q5 string")
    got = [tuple(r) for r in df.select(*[c.alias(k) for k, c in answer_bands().items()]).collect()]
    assert got == [("neutral", "", "", "positive", "positive"), ("", "", "", "positive", "positive")]


def test_sentiment_stays_in_the_jvm(spark):
    df = spark.range(3).select(F.lit("5").alias("q1"), F.lit("5").alias("q2"), F.lit("5").alias("q3"),
                               F.lit("Y").alias("q4"), F.lit("5").alias("q5"))
    plan = df.select(sentiment())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_pack_counts_sorts_and_drops_null_labels(spark):
    from caseflow.functions.packing import pack_counts
    df = spark.createDataFrame([("Open",), ("Closed",), ("Open",), (None,), (" Open",)], "status string")
    assert pack_counts(df, ["status"], [":"], "s").first()["s"] == [" Open:1", "Closed:1", "Open:2"]
    assert pack_counts(df.limit(0), ["status"], [":"], "s").first()["s"] == []
