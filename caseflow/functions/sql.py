"""The survey rules as SQL functions, for reports written in SQL.

Their bodies are SQL expressions that Spark puts in place of each call, so they cost what
the same expression would. The score ranges are those of ``functions.scores``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from caseflow.functions.scores import LABELS, NEGATIVE_YES_NO, SCORE_BANDS

QUESTIONS = ("q1", "q2", "q3", "q4", "q5")


def _band_case(question: str) -> str:
    """The band of one question's answer, ``n`` being the answer as a whole number."""
    if question not in SCORE_BANDS:
        return f"CASE WHEN answer <=> '{NEGATIVE_YES_NO}' THEN 'negative' ELSE 'positive' END"
    cases = " ".join(f"WHEN whole_answer(answer) BETWEEN {low} AND {high} THEN '{label}'"
                     for label, (low, high) in zip(LABELS, SCORE_BANDS[question]))
    return f"CASE {cases} ELSE '' END"


def _votes(label: str) -> str:
    return " + ".join(f"CAST(answer_band('{q}', {q}) = '{label}' AS INT)" for q in QUESTIONS)


def register_functions(spark: SparkSession) -> None:
    """Make these functions known to ``spark.sql`` in this session:

    ``answer_band(question, answer)``: 'negative', 'neutral', 'positive' or '' for an answer to
    'q1' ... 'q5' (null for another question); ``sentiment_of(positive, negative, neutral)``: the
    outcome of so many votes; ``survey_sentiment(q1, q2, q3, q4, q5)``: a survey's overall
    sentiment; ``whole_answer(answer)``: the answer as a whole number, else null.
    """
    answers = ", ".join(f"{q} STRING" for q in QUESTIONS)
    bands = " ".join(f"WHEN '{q}' THEN {_band_case(q)}" for q in QUESTIONS)
    for signature, body in {
        "whole_answer(answer STRING) RETURNS BIGINT":
            "CASE WHEN trim(answer) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim(answer) AS BIGINT) END",
        "answer_band(question STRING, answer STRING) RETURNS STRING": f"CASE question {bands} END",
        "sentiment_of(positive INT, negative INT, neutral INT) RETURNS STRING":
            "CASE WHEN positive > negative AND positive >= neutral THEN 'positive' "
            "WHEN negative > positive AND negative >= neutral THEN 'negative' ELSE 'neutral' END",
        f"survey_sentiment({answers}) RETURNS STRING": f"sentiment_of({_votes('positive')}, {_votes('negative')}, {_votes('neutral')})",
    }.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
