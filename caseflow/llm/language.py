"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the product
(binding) of its letters' vectors, each first rotated by the letter's place; a text's
vector is the sum (bundling) of its n-grams' vectors. A language's prototype bundles its
training texts, and a document gets the language whose prototype has the largest cosine
with the document's vector.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, fold, unused

DIMENSIONS = 1024
SYMBOLS = 128        # a-z and the accented Latin letters have their own, other letters share the rest
SLAB = 1 << 20       # code points bundled at a time
UNKNOWN = "und"
SCALE = 1 << 20      # unit vectors are summed as whole numbers, so that sums don't depend on their order


@functools.cache
def _symbols() -> np.ndarray:
    """The symbol of each code point; 0 for what is no letter."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            table[point] = (low - 96 if 97 <= low <= 122 else low - 0xDF + 27 if 0xDF <= low <= 0xFF
                            else 60 + low % (SYMBOLS - 60))
    return table


@functools.cache
def _letters(dimensions: int) -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))


def profiles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """The vector of each text, scaled to length 1; zero for a text without letters."""
    total = np.zeros((len(texts), dimensions), np.float32)
    held: list[tuple[int, str]] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), SLAB):  # pieces of a long text are bundled one by one
            held.append((row, text[max(0, at - 2): at + SLAB]))
            size += len(held[-1][1])
            if size >= SLAB:
                _bundle(held, total)
                held, size = [], 0
    if held:
        _bundle(held, total)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return np.divide(total, length, out=total, where=length > 0)


def _bundle(held: list[tuple[int, str]], total: np.ndarray) -> None:
    """Add the vectors of all trigrams whose middle is a letter to their texts' vectors."""
    points = np.frombuffer("".join(f"\n{t}\n" for _, t in held).encode("utf-32-le", "surrogatepass"), np.uint32)
    s = _symbols()[points].astype(np.int32)
    owner = np.repeat(np.arange(len(held)), [len(t) + 2 for _, t in held])[1:-1]
    code = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
    middle = s[1:-1] > 0
    code, owner = code[middle], owner[middle]
    if not len(code):
        return
    present = np.flatnonzero(np.bincount(code, minlength=SYMBOLS ** 3))
    place = np.zeros(SYMBOLS ** 3, np.int32)
    place[present] = np.arange(len(present))
    letters = _letters(total.shape[1])
    rows = np.array([r for r, _ in held])
    block = max(1, (1 << 23) // len(present))
    for first in range(0, len(held), block):
        low, high = np.searchsorted(owner, [first, min(first + block, len(held))])
        n = min(block, len(held) - first)
        counts = np.bincount((owner[low:high] - first) * len(present) + place[code[low:high]],
                             minlength=n * len(present)).reshape(n, -1).astype(np.float32)
        for k in range(0, len(present), 8192):
            g = present[k: k + 8192]
            bound = (np.roll(letters, 2, axis=1)[g // SYMBOLS ** 2] * np.roll(letters, 1, axis=1)[g // SYMBOLS % SYMBOLS]
                     * letters[g % SYMBOLS])
            np.add.at(total, rows[first: first + n], counts[:, k: k + 8192] @ bound.astype(np.float32))


def learn(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A prototype per language from all rows of ``docs`` (``text, lang``) that have both.

    Each task bundles its own texts, and Spark adds up the tasks' vectors by language
    and dimension; only the finished prototypes reach the driver.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = np.rint(profiles(batch["text"].tolist(), dimensions) * SCALE).astype(np.int64)
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[rows].sum(axis=0)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(dimensions), "value": vector})

    sums = (docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
            .mapInPandas(bundle, "lang string, place int, value long")
            .groupBy("lang", "place").agg(F.sum(F.col("value").cast("double")).alias("value")))
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["lang"], np.zeros(dimensions))[row["place"]] = row["value"]
    return {k: v / np.linalg.norm(v) for k, v in sorted(found.items()) if v.any()}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the cosine with that language, at least 0).

    A null text or one without a letter gets ``und`` and 0, as does every text when no
    language was learned. Equal cosines go to the first language by name.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    size = len(next(iter(prototypes.values()), np.zeros(DIMENSIONS)))
    shared = docs.sparkSession.sparkContext.broadcast(
        np.array([*prototypes.values()], np.float32).reshape(len(prototypes), size))

    @F.pandas_udf("lang string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            vectors = profiles(texts.tolist(), size)
            known = vectors.any(axis=1) & (len(shared.value) > 0)
            cosines = np.hstack([vectors @ shared.value.T, np.full((len(vectors), 1), -2, np.float32)])
            best = np.where(known, cosines.argmax(axis=1), len(names) - 1)
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype("float64")
            yield pd.DataFrame({"lang": names[best], "score": score})

    found = unused("found", docs)
    return (docs.withColumn(found, judge(F.col(text)))
            .withColumns({"lang_pred": F.col(f"{found}.lang"), "score": F.col(f"{found}.score")}).drop(found))


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language: ``doc_id, held_out, lang_pred, score``.

    Prototypes are learned from the documents outside fold 1 of 3, the held-out fold;
    a null id is never held out and never learned from.
    """
    docs = documents(spark, tables_dir)
    prototypes = learn(docs.where(fold("doc_id", 3) != 1))
    return (with_language(docs.select("doc_id", "text"), prototypes)
            .select("doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score"))
