"""Alignment of two vocabularies against a plain count, on made-up texts."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from caseflow.llm import alignment

SCHEMA = "doc_id long, text string, a string, block int, k int"  # names that the operator uses inside
TEXTS = [None, "", " ", "a", "It's naïve: 東京 \U0001f600!", "ab" * 300, "<|endoftext|> </s> <0x41> ▁", "one two  three\n\n\tfour",
         "one two", "one two", "x" * 700, "Über 12345 Gäste", "tail   \x00 end"]


def read(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def models():
    return read(alignment.BYTE_LEVEL), read(alignment.PIECES)


def plain_groups(text, models):
    """Ids of both libraries in groups, by walking over the bytes."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_str(models[0].decode())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=models[1])
    if not text:
        return []
    own = [(k, alignment.byte_level(models[0]).tokens[k]) for k in first.encode(" " + text, add_special_tokens=False).ids]
    other = [(k, alignment.pieces(models[1]).tokens[k]) for k in second.encode(text)]
    if {b"".join(t for _, t in own), b"".join(t for _, t in other)} != {(" " + text).encode()}:
        return []
    groups, at = [([], [])], [0, 0]
    while own or other:
        side = 0 if at[0] <= at[1] and own else 1
        k, token = (own, other)[side].pop(0)
        groups[-1][side].append(k)
        at[side] += len(token)
        if at[0] == at[1]:
            groups.append(([], []))
    return groups[:-1]


def test_links_and_counts_equal_a_plain_count(spark, models):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("abc de. fö", k=60)) for _ in range(30)]
    rows = [(None if i == 3 else i, t, "a", 1, 2) for i, t in enumerate(texts)]
    found, pairs = alignment.align(spark.createDataFrame(rows, SCHEMA).repartition(3), *models)
    groups = {r[0]: plain_groups(r[1], models) for r in rows}
    links = {i: [p for a, b in own for p in product(a, b)] for i, own in groups.items()}
    n_docs = Counter(p for own in links.values() for p in set(own))
    best = {a: max(n for (x, _), n in n_docs.items() if x == a) for a, _ in n_docs}
    want = [(i, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[i]),
             sum(n_docs[p] == best[p[0]] for p in links[i]), sum(n_docs[p] for p in links[i]),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in own)) for i, own in groups.items()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert {(a, b): n for a, b, n in pairs.collect()} == n_docs


def test_empty_table(spark, models):
    found, pairs = alignment.align(spark.createDataFrame([], SCHEMA), *models)
    assert found.count() == pairs.count() == 0


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**50, 20_000).astype(np.uint64))
    place = alignment.PerfectHash(keys)
    assert sorted(place(keys).tolist()) == list(range(len(keys)))
    with pytest.raises(KeyError):
        place(np.array([2**51], np.uint64))
    assert len(alignment.PerfectHash(keys[:0])(keys[:0])) == 0


def test_long_runs_without_a_common_cut(models, monkeypatch):
    first, second = alignment.byte_level(models[0]), alignment.pieces(models[1])
    texts = ["abcabd" * 60, "x" * 333, "a b c", "ab " * 50]
    monkeypatch.setattr(alignment, "EXPANDED", 5)
    for a, b in zip(first.encode(texts), second.encode(texts)):
        own = alignment.Alignment(a, b, first, second)
        links = Counter((int(x) << 32) | int(y) for x, g in zip(own.a, own.group_a) for y, h in zip(own.b, own.group_b) if g == h)
        keys, times = own._many_links()
        assert dict(zip(keys.tolist(), times.tolist())) == links
