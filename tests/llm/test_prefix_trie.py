"""The prefix tree against a plain walk over all beginnings, on made-up turns."""

import hashlib
import random
import re

import pytest

from caseflow.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, place string, depth int"  # names that the operator uses inside


def plain_nodes(turns, ids=()):
    talks = {c: [] for c in ids}
    for c, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(c, []).append((role or "", text or ""))
    talks = {c: tuple(t) for c, t in talks.items()}
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(c)
    children = {node: [o for o in members if len(o) == len(node) + 1 and o[:-1] == node] for node in members}
    out = []
    for node, own in members.items():
        below = [o for o in members if o[:len(node)] == node]
        ends = ",".join(map(str, sorted(c for c in own if len(talks[c]) == len(node))))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children[node]),
                    sum(not children[o] for o in below),
                    sum((len(members[o]) - 1) * len(re.findall(prefix_trie.WORD, o[-1][1])) for o in below if o),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, turns, ids=None, parts=3):
    rows = spark.createDataFrame([(*r, "p", 1) for r in turns], SCHEMA).repartition(parts)
    more = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_nodes(rows, more).collect()), key=str)


def talks(rng, n, lengths, words):
    """Made-up conversations that often begin alike."""
    made, turns = [], []
    for c in range(n):
        start = rng.choice(made)[:rng.randint(0, 12)] if made and rng.random() < 0.8 else []
        made.append(start + [("user", rng.choice(words)) for _ in range(rng.choice(lengths))])
        turns += [(c, t, *turn) for t, turn in enumerate(made[-1])]
    return turns


def test_nodes_equal_a_plain_walk(spark):
    turns = talks(random.Random(4), 120, [0, 1, 2, 9], ["a b", "", "é  x\ty", "ok"])
    turns += [(500, None, None, None), (500, 1, "user", "a b"), (None, 1, "user", "lost"), (501, None, "", "")]
    assert found(spark, turns, ids=[3, 700, 701, None]) == plain_nodes(turns, ids=[3, 700, 701])


def test_a_conversation_longer_than_a_batch(spark):
    turns = [(c, t, "user", f"w{t % 7 if t < 90 or c != 2 else t}") for c in (1, 2, 3) for t in range(95 - c)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        assert found(spark, turns, parts=1) == plain_nodes(turns)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_conversations_count_once_wherever_batches_end(spark):
    turns = talks(random.Random(6), 60, [0, 1, 2, 3], ["a b", "ok"])
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert found(spark, turns, ids=[*range(62), 61, 61, 61]) == plain_nodes(turns, ids=range(62))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def test_no_conversations(spark):
    assert found(spark, []) == []


def test_exit_nodes_after_any_order_of_insertion():
    rng = random.Random(8)
    paths = [[b"", *(bytes(own[:k + 1]) for k in range(len(own)))] for own in
             ([rng.choice(b"ab") for _ in range(rng.randint(0, 9))] for _ in range(300))]
    trie = prefix_trie.ZFastTrie(b"")
    for k, path in enumerate(paths):
        trie.insert(path, [0] * len(path), 1, k)
    want = {p: sum(p in o for o in paths) for path in paths for p in path[1:]}
    rows = {row[0]: row for row in trie.expanded(0) if row[2]}
    assert {p: row[3] for p, row in rows.items()} == want
    assert len(trie.handles) == len(trie.nodes) - 1


@pytest.mark.parametrize("low, high, want", [(0, 1, 1), (0, 9, 8), (4, 7, 6), (5, 6, 6), (8, 11, 10), (7, 9, 8)])
def test_fattest_number(low, high, want):
    assert prefix_trie.fattest(low, high) == want
