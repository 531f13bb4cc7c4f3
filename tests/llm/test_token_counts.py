"""Token counts at every prefix against the tokenizer library, on made-up texts with odd letters."""

import os
import random

import pytest
from pyspark.sql import functions as F

from caseflow.llm import token_counts

SCHEMA = "doc_id long, text string, counts string, k int, n_bytes string"  # names that the operator uses inside
PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
ODD = ["don't", "I'll", "<|endoftext|>", "<|endof", "İstanbul", "ΣΑΣ", "éà", "é", "  \n", "'re'", "!!'s", "̸x",
       "日本語", "😂😂😂", "aaaaaaaaa", "internationalization", "1234", "</w>", "....", " ", " ", "\x1f", "the"]


@pytest.fixture(scope="module")
def definition():
    return token_counts.read_definition(PATH)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_every_prefix_counts_as_if_encoded_alone(definition, library):
    counter, rng = token_counts.PrefixCounter(definition), random.Random(3)
    texts = ["".join(rng.choices(ODD, k=rng.randint(1, 6))) for _ in range(400)]
    texts += ["".join(rng.choices("abcdeéinth' .!<|>Σ", k=20)) for _ in range(200)]
    for text, counts in zip(texts, counter.counts(texts)):
        read = counter.composed(text)
        assert counts.tolist() == [library(read[:k + 1]) for k in range(len(read))], text


def test_counts_of_a_table(spark, definition, library):
    texts = [None, "", "a b", "a b", "word " * 3000, "It's <|startoftext|> here"]
    rows = [(i, t, "c", 7, "n") for i, t in zip([0, 1, 2, 2, None, 5], texts)]
    found = token_counts.prefix_counts(spark.createDataFrame(rows, SCHEMA), definition)
    totals = found.select("doc_id", "n_bytes", token_counts.token_total(F.col("counts")).alias("n")).collect()
    want = [(r[0], len((r[1] or "").encode()), library(r[1] or "")) for r in rows]
    assert sorted(map(tuple, totals), key=str) == sorted(want, key=str)
    assert token_counts.prefix_counts(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_cut_to_a_budget(spark, definition, library):
    texts = [None, "", "one two three four", "internationalization", "İİ ok <|endoftext|> more"]
    docs = spark.createDataFrame([(i, t, "c", 7, "n") for i, t in enumerate(texts)], SCHEMA)
    lengths = {r[0]: r[1] for r in token_counts.prefix_counts(docs, definition)
               .select("doc_id", token_counts.fitting_length(F.col("counts"), 2)).collect()}
    for key, kept, n in token_counts.truncated(docs, definition, 2).collect():
        text = texts[key] or ""
        best = max((k for k in range(len(text) + 1) if library(text[:k]) <= 2), default=0)
        assert (kept, n, lengths[key]) == (text[:best], library(text[:best]), best)
