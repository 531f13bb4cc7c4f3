"""The survey rules called from SQL against the same rules as column expressions (made-up answers)."""

import itertools

from caseflow.functions.scores import answer_bands, sentiment
from caseflow.functions.sql import QUESTIONS, register_functions

ANSWERS = [None, "", " 7 ", "0", "1", "4", "5", "6", "8", "9", "10", "11", "7.5", "+9", "99999999999999999999", "NA"]


def test_sql_functions_agree_with_the_column_rules(spark):
    register_functions(spark)
    register_functions(spark)  # again, as each report may do
    rows = [(a, b, c, d, c) for a, b, c in itertools.product(ANSWERS, ANSWERS, ANSWERS[::3]) for d in ("N", "Y", None, "n")]
    answers = spark.createDataFrame(rows, ", ".join(f"{q} string" for q in QUESTIONS))
    answers.createOrReplaceTempView("answers")
    bands = ", ".join(f"answer_band('{q}', {q})" for q in QUESTIONS)
    found = spark.sql(f"SELECT {bands}, survey_sentiment(q1, q2, q3, q4, q5) FROM answers")
    want = answers.select(*answer_bands().values(), sentiment())
    assert found.collect() == want.collect()
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert spark.sql("SELECT answer_band('q9', '1')").first()[0] is None
