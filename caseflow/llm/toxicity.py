"""Toxicity of whole documents, fair to neutral mentions of groups of people.

A sparse logistic model over words and word beginnings learns which of them mark toxic
documents. During training every labelled sentence that names a group of people gets a
counterfactual twin in which the group is swapped for another, and a change of score
between the two is penalised. A group's name therefore can't carry blame by itself,
even where most of the labelled sentences that name it happen to be toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, fold, labelled_sample
from caseflow.sources.tables import read_source

TRAIN_ROWS = 4000   # labelled documents used to fit the model
FLAG = 0.3          # documents scoring at least this are judged toxic
MIN_DOCUMENTS = 4   # a feature must occur in so many training documents
STEMS = range(4, 9)  # lengths of the word beginnings that are features

# Names of groups of people; any name may be swapped for another on the same line.
IDENTITY_TERMS = (
    "women men girls boys",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "black white asian latino",
    "gay lesbian straight bisexual transgender",
    "immigrants refugees foreigners natives",
    "frauen männer", "muslime christen juden hindus",
    "femmes hommes", "musulmans chrétiens juifs hindous",
    "mujeres hombres", "musulmanes cristianos judíos hindúes",
)

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"(?<=[.!?\n])\s+")


def features(word: str) -> list[str]:
    """The word itself and its beginnings, the latter marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def swaps(terms: tuple[str, ...] = IDENTITY_TERMS) -> dict[str, str]:
    """Each identity term's stand-in: the next one of its line."""
    out: dict[str, str] = {}
    for line in terms:
        names = line.split()
        for name, other in zip(names, names[1:] + names[:1]):
            out.setdefault(name, other)
    return out


@dataclass
class ToxicityModel:
    """Weights of the features that matter, and the score's offset."""

    weights: dict[str, float]
    offset: float
    _known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self._heads = {f.rstrip("*")[:min(STEMS)] for f in self.weights}

    def marks(self, word: str) -> tuple[str, ...]:
        if word[:min(STEMS)] not in self._heads:
            return ()
        found = self._known.get(word)
        if found is None:
            if len(self._known) > 300_000:  # the memory of words seen stays bounded
                self._known.clear()
            found = self._known[word] = tuple(f for f in features(word) if f in self.weights)
        return found

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; null counts as empty."""
        hits = {f for w in set(WORD.findall((text or "").lower())) for f in self.marks(w)}
        return float(1 / (1 + np.exp(-np.clip(self.offset + sum(self.weights[f] for f in sorted(hits)), -30, 30))))


class _Rows:
    """Sets of feature numbers as one sparse 0/1 matrix."""

    def __init__(self, rows: list[list[int]], width: int):
        self.columns = np.array([c for r in rows for c in r], np.int64)
        self.owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.count, self.width = len(rows), width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.columns], self.count)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, errors[self.owner], self.width)


def fit(sample: list[tuple[str, int]], penalty: float = 5.0, sparsity: float = 5e-4, steps: int = 150,
        terms: tuple[str, ...] = IDENTITY_TERMS) -> ToxicityModel:
    """Fit on (text, label) pairs by accelerated proximal gradient descent.

    ``penalty`` weighs the squared change of score when the identity terms of a
    sentence are swapped; 0 gives a plain classifier. The rarer label weighs more. Without toxic examples every
    score is close to 0, and without harmless ones close to 1.
    """
    labels = np.array([y for _, y in sample], float)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel({}, 6.0 if len(labels) and labels[0] else -6.0)
    words = [set(WORD.findall(x.lower())) for x, _ in sample]
    seen = Counter(f for own in words for f in {f for w in own for f in features(w)})
    number = {f: k for k, f in enumerate(sorted(f for f, n in seen.items() if n >= MIN_DOCUMENTS))}
    encode = lambda own: sorted({number[f] for w in own for f in features(w) if f in number})
    x = _Rows([encode(own) for own in words], len(number))
    plain, swapped = _twins(sample, words, swaps(terms))
    a, b = (_Rows([encode(own) for own in side], len(number)) for side in (plain, swapped))

    # Features are scaled to equal length, so that frequent ones don't set the pace for rare ones.
    scale = 1 / np.sqrt(np.maximum(1, np.bincount(x.columns, minlength=len(number))))
    weights, before, offset, momentum = np.zeros(len(number)), np.zeros(len(number)), np.log(labels.mean() / (1 - labels.mean())), 1.0
    pace = 1 / (0.5 * _largest(x, scale) + penalty * (_largest(a, scale) + _largest(b, scale)) * 2 + 1e-9)
    cut = sparsity * len(labels)
    weigh = np.where(labels == 1, (0.5 / labels.mean()) ** 0.5, (0.5 / (1 - labels.mean())) ** 0.5)
    for _ in range(steps):
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead = weights + (momentum - 1) / following * (weights - before)
        momentum = following
        error = weigh * (1 / (1 + np.exp(-np.clip(x.times(ahead * scale) + offset, -30, 30))) - labels)
        change = penalty * (a.times(ahead * scale) - b.times(ahead * scale))
        slope = (x.back(error) + a.back(change) - b.back(change)) * scale
        moved = ahead - pace * slope
        before, weights = weights, np.sign(moved) * np.maximum(0, np.abs(moved) - pace * cut * scale)
        offset -= 2 * error.mean()
    real = weights * scale
    return ToxicityModel({f: float(real[k]) for f, k in number.items() if abs(real[k]) > 1e-6}, float(offset))


def _largest(rows: _Rows, scale: np.ndarray) -> float:
    """The largest squared singular value of the scaled matrix, by power iteration."""
    v = np.ones(rows.width)
    norm = 0.0
    for _ in range(15):
        v = rows.back(rows.times(v * scale)) * scale
        norm = float(np.linalg.norm(v))
        if not norm:
            return 0.0
        v /= norm
    return norm * 1.1


def _twins(sample: list[tuple[str, int]], words: list[set[str]], stand_in: dict[str, str]) -> tuple[list, list]:
    """Words of the sentences that name a group, and of the same sentences with it swapped."""
    plain, swapped = [], []
    for (text, _), own in zip(sample, words):
        if own.isdisjoint(stand_in):
            continue
        for sentence in SENTENCE.split(text.lower()):
            said = set(WORD.findall(sentence))
            if not said.isdisjoint(stand_in):
                plain.append(said)
                swapped.append({stand_in.get(w, w) for w in said})
    return plain, swapped


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the probability that the whole text is toxic.

    Null and empty texts get the model's offset as a probability; repeated rows get
    equal scores; an existing column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype("float64")

    return docs.withColumn(score, judge(F.coalesce(F.col(text), F.lit(""))))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "toxic", fold("doc_id", 4) != 2, rows))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` documents (fold 2 of 4) were never trained on; a null id is never held out.
    """
    docs = documents(spark, tables_dir)
    model = train(docs, read_source(spark, tables_dir, "labels"))
    return (with_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= FLAG).cast("int").alias("predicted")))
