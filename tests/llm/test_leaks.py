"""Benchmark passages of any length, on made-up texts, against a plain edit-distance table."""

import random

import pytest

from caseflow.llm import decontamination


def prose(rng, size):
    out = ""
    while len(out) < size:
        out += "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) + " "
    return out[:size - 1] + "z"


def edited(rng, text, count, stretch):
    """The text with ``count`` letters replaced, removed or added within its first ``stretch``."""
    out = list(text)
    for k in rng.sample(range(1, stretch), count):
        out[k] = rng.choice(["Z", "", out[k] + "q"])
    return "".join(out)


def distance(a, b):
    """The least edit distance between ``a`` and a prefix of ``b``, by the whole table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_distance_equals_the_whole_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        found, size = decontamination.prefix_distance(a.encode(), b.encode())
        assert found == distance(a, b) == distance(a, b[:size])
        anywhere = decontamination.prefix_distance(a.encode(), b.encode(), anywhere=True)[0]
        assert anywhere == min(distance(a, b[k:]) for k in range(len(b)))


@pytest.mark.parametrize("size", [100, 400, 1500, 4000])
@pytest.mark.parametrize("place", ["start", "everywhere"])
def test_edited_copies_are_found_wherever_the_edits_lie(size, place):
    rng = random.Random(size)
    items = [prose(rng, size) for _ in range(40 if size < 1000 else 12)]
    index = decontamination.Index([(k, item.encode()) for k, item in enumerate(items)])
    count = int(size * 0.04)
    copies = [edited(rng, item, count, min(size, 4 * count if place == "start" else size)) for item in items]
    found = decontamination.leaks([f"{prose(rng, 300)} {copy} {prose(rng, 300)}" for copy in copies], index)
    hits = [[x for x in row if x["item_id"] == k] for k, row in enumerate(found)]
    assert sum(map(len, hits)) >= 0.9 * len(items) and sum(map(len, found)) == sum(map(len, hits))
    assert all(x["edits"] <= count for row in hits for x in row)


def test_a_result_does_not_depend_on_other_texts():
    rng = random.Random(3)
    items = [prose(rng, rng.choice([60, 120, 700])) for _ in range(30)]
    index = decontamination.Index([(k, item.encode()) for k, item in enumerate(items)])
    texts = []
    for item in items:
        copy = edited(rng, item, int(len(item) * 0.04), len(item) - 1)
        texts += [f"{prose(rng, 40)} {copy}", rng.choice(["bar and so on", "bank", "", item[30:], " - "]), copy[:len(copy) // 2]]
    alone = [decontamination.leaks([t], index)[0] for t in texts]
    assert decontamination.leaks(texts, index) == alone
    assert sum(bool(x) for x in alone[::3]) >= 27 and not any(alone[2::3])


def test_short_items_are_found_as_whole_words():
    index = decontamination.Index([(1, b"Ab cd!"), (2, "東京".encode()), (3, b" ... "), (4, b"")])
    texts = ["so ab  CD.", "ab cde", "xab cd", "in 東京都", "ab", "..."]
    found = decontamination.leaks(texts, index)
    assert [[(x["item_id"], t[x["start"]:x["end"]]) for x in row] for t, row in zip(texts, found)] == [
        [(1, "ab  CD")], [], [], [(2, "東京")], [], []]


def test_equal_items_and_columns_of_the_same_name(spark):
    rng = random.Random(4)
    passage = prose(rng, 90)
    docs = spark.createDataFrame([(1, passage, "kept"), (2, None, "kept"), (3, "", "kept")], "doc_id long, text string, leaks string")
    items = spark.createDataFrame([(7, passage), (5, passage), (None, passage), (6, None)], "item_id long, text string")
    assert [x["item_id"] for r in decontamination.with_leaks(docs, items).collect() for x in r["leaks"]] == [5]
    clean = decontamination.without_leaks(docs, items)
    assert clean.columns == docs.columns and sorted((r["doc_id"], r["leaks"]) for r in clean.collect()) == [(2, "kept"), (3, "kept")]
