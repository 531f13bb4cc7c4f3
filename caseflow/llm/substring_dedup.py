"""Removing long byte strings that a corpus has already had, by sorting suffixes.

Sorting every suffix of a large corpus is out of reach, and only suffixes whose first 100
bytes occur twice matter. So the work is narrowed first. Every window of 100 bytes has an
anchor, a short string in it chosen by its bytes alone, so that copies have the same anchor
and a window whose anchor occurs once can't repeat. Neighbouring windows with one anchor
form a stretch. Inside a copied passage whole stretches are equal; their digests show that,
and all but the first are repeats. Only where an anchor has different stretches, as at the
ends of a copy, is the text of one of each kind brought together and are the suffixes in it
sorted: to a shallow depth by multikey quicksort, and where they still agree by blind tries,
which look at nothing but the bytes in which suffixes part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents
from caseflow.session import ensure_checkpoint_dir

LENGTH = 100              # bytes of a repeated string
GRAM = 32                 # bytes hashed at an anchor
REACH = LENGTH - GRAM     # furthest an anchor lies behind the start of its window
BLOCK = 2_000_000         # bytes of text handled together
SLAB = 1 << 18            # windows whose anchors are found together
SHALLOW = 2               # words of eight bytes compared by the quicksort
COMMON = 50_000           # different stretches of an anchor before its windows are spread
ONCE, REPEATED, COMPARED, SPREAD = range(4)  # what becomes of a stretch


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of 100 bytes the place and the hash of its anchor, the n-gram with
    the lowest hash. Equal windows have equal anchors at equal distances."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - LENGTH + 1, SLAB):
        h = (data[at: at + SLAB + LENGTH - 1].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        width = 1
        while width < GRAM:
            h = h[:-width] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width) + h[width:]
            h ^= h >> np.uint64(29)
            width *= 2
        h *= np.uint64(0xD6E8FEB86659FD93)
        # The lowest hash of each window: minima over spans that double and at last overlap.
        # The distance from the span's start fills the lowest bits, so the first of equal ones wins.
        low, span = (h & ~np.uint64(127)), 1
        while span < REACH + 1:
            step = min(span, REACH + 1 - span)
            low = np.minimum(low[:-step], low[step:] + np.uint64(step))
            span += step
        places.append(at + np.arange(len(low)) + (low & np.uint64(127)).astype(np.int64))
        hashes.append(low >> np.uint64(7))
    return np.concatenate(places), np.concatenate(hashes)


def first_places(texts: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix the least ``order`` among those that share its first 100 bytes.

    ``texts`` holds at least 100 bytes from each of ``starts`` on. The quicksort parts the
    suffixes by their first words. Each remaining group is a node of a blind trie: the first
    word in which any member differs from the first one parts it, words before it are skipped,
    and a group without such a word shares all 100 bytes.
    """
    eight = texts.astype(np.uint64)  # at each place the eight bytes from there on, as one number
    for width in (1, 2, 4):
        eight = eight[:-width] << np.uint64(8 * width) | eight[width:]
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    out, left, group = order.copy(), np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in offsets[:SHALLOW]:
        left, group = _parted(left, group, eight[starts[left] + at])
    while len(left):
        head = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(head, len(left)))
        leader, own = starts[np.repeat(left[head], sizes)], starts[left]
        parting = np.full(len(head), len(offsets))
        for depth in range(len(offsets) - 1, SHALLOW - 1, -1):
            differs = eight[own + offsets[depth]] != eight[leader + offsets[depth]]
            parting[np.logical_or.reduceat(differs, head)] = depth
        alike = np.repeat(parting == len(offsets), sizes)
        out[left[alike]] = np.repeat(np.minimum.reduceat(order[left], head), sizes)[alike]
        left, group = left[~alike], group[~alike]
        if len(left):
            at = np.array([*offsets, 0])[np.repeat(parting, sizes)[~alike]]
            left, group = _parted(left, group, eight[starts[left] + at])
    return out


def _parted(left: np.ndarray, group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Part each group by ``word``; suffixes that are alone then are leaves and left out."""
    by = np.lexsort((word, group)) if group.any() else np.argsort(word, kind="stable")
    left, group, word = left[by], group[by], word[by]
    new = np.append(True, (group[1:] != group[:-1]) | (word[1:] != word[:-1]))[:len(left)]
    shared = ~(new & np.append(new[1:], True)[:len(left)])
    return left[shared], np.cumsum(new)[shared]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts packed into blocks: one row with the ids, the lengths and the compressed bytes."""
    import zstandard

    ids, data, size, count = [], [], 0, 0

    def packed() -> pd.DataFrame:
        return pd.DataFrame({"block": [(TaskContext.get().partitionId() << 24) + count], "ids": [ids],
                             "lengths": [[len(d) for d in data]], "data": [zstandard.compress(b"".join(data), 3)]})

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
            ids.append(None if doc_id is pd.NA else int(doc_id))
            data.append(text.encode())
            size += len(data[-1])
            if size >= BLOCK:
                yield packed()
                ids, data, size, count = [], [], 0, count + 1
    if ids:
        yield packed()


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's bytes, its texts' ids (null ones last of all) and where each text ends."""
    import zstandard

    row = rows.iloc[0]
    ends = np.cumsum(np.asarray(row["lengths"], np.int64))
    ids = np.array([np.iinfo(np.int64).max if i is None or i != i else int(i) for i in row["ids"]], np.int64)
    return np.frombuffer(zstandard.decompress(row["data"]) if ends[-1] else b"", np.uint8), ids, ends


def _windows(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, with their anchors' places and hashes."""
    place, h = anchors(data)
    starts = np.arange(len(place))
    inside = starts + LENGTH <= np.repeat(ends, np.diff(ends, prepend=0))[:len(starts)]
    return starts[inside], place[inside], h[inside]


def _stretches(data: np.ndarray, ids: np.ndarray, ends: np.ndarray, parts: int) -> pd.DataFrame:
    """Runs of windows with one anchor, by the part of the anchor, then by text id and place."""
    starts, place, h = _windows(data, ends)
    at = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1))[:len(starts)])
    found = pd.DataFrame({"part": (h[at] % np.uint64(parts)).astype(np.int64), "anchor": h[at] // np.uint64(parts),
                          "id": ids[np.searchsorted(ends, starts[at], side="right")],
                          "begin": starts[at], "count": np.diff(np.append(at, len(starts)))})
    return found.iloc[np.lexsort((found["begin"], found["id"], found["part"]))]


def _changes(*keys: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    return np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))[:len(keys[0])]


def _listed(parts: int):
    """Each block's stretches, one row for every part of the hash range: which ones the block
    had before, and of the others the anchor with a digest of the text, and the text's id."""
    import zstandard

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(len(batch)):
                data, ids, ends = _opened(batch.iloc[k: k + 1])
                found, text, out = _stretches(data, ids, ends, parts), data.tobytes(), []
                begin = found["begin"].to_numpy()
                end = begin + found["count"].to_numpy() + LENGTH - 1
                digest = np.frombuffer(b"".join([blake2b(text[i:j], digest_size=12).digest()
                                                 for i, j in zip(begin.tolist(), end.tolist())]), np.uint32).reshape(-1, 3)
                high = found["anchor"].to_numpy() << np.uint64(32) | digest[:, 0]
                low = digest[:, 1].astype(np.uint64) << np.uint64(32) | digest[:, 2]
                part, owner = found["part"].to_numpy(), found["id"].to_numpy()
                order = np.lexsort((low, high, part))
                again = np.zeros(len(found), bool)
                again[order[~_changes(part[order], high[order], low[order])]] = True
                edges = np.append(np.flatnonzero(_changes(part)), len(part))
                for i, j in zip(edges[:-1], edges[1:]):
                    new = i + np.flatnonzero(~again[i:j])
                    # Ids ascend, so their differences are small; their bytes are stored by weight.
                    steps = np.diff(owner[new], prepend=0).view(np.uint8).reshape(-1, 8).T
                    body = np.int64(j - i).tobytes() + again[i:j].tobytes() + steps.tobytes() + high[new].tobytes() + low[new].tobytes()
                    out.append((int(part[i]), batch["block"].iloc[k], zstandard.compress(body, 3)))
                yield pd.DataFrame(out, columns=["part", "block", "data"])

    return listed


def _sorted_out(common: int):
    """What becomes of every stretch in one part: it occurs once, or an equal one came before,
    or it has to be compared with others around its anchor, as a whole or window by window."""
    import zstandard

    def sorted_out(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        again, ids, high, low = [], [], [], []
        for data in rows["data"]:
            data = zstandard.decompress(data)
            size = int(np.frombuffer(data, np.int64, 1)[0])
            again.append(np.frombuffer(data, bool, size, 8))
            n = size - int(again[-1].sum())
            steps = np.frombuffer(data, np.uint8, 8 * n, 8 + size).reshape(8, n).T
            ids.append(np.cumsum(np.ascontiguousarray(steps).view(np.int64).ravel()))
            high.append(np.frombuffer(data, np.uint64, n, 8 + size + 8 * n))
            low.append(np.frombuffer(data, np.uint64, n, 8 + size + 16 * n))
        sizes = [len(a) for a in again]
        again, ids, high, low = map(np.concatenate, (again, ids, high, low))
        order = np.lexsort((ids, low, high))  # equal ids stay in the order of blocks and places
        high, low = high[order], low[order]
        first, anchor = _changes(high, low), _changes(high >> np.uint64(32))
        kinds = np.add.reduceat(first, np.flatnonzero(anchor), dtype=np.int64)[np.cumsum(anchor) - 1]
        fate = np.empty(len(order), np.uint8)
        fate[order] = np.select([~first, kinds == 1, kinds < common], [REPEATED, ONCE, COMPARED], SPREAD)
        fates = np.full(len(again), REPEATED, np.uint8)
        fates[~again] = fate
        return pd.DataFrame({"block": rows["block"], "part": rows["part"],
                             "data": [f.tobytes() for f in np.split(fates, np.cumsum(sizes)[:-1])]})

    return sorted_out


def _surroundings(parts: int):
    """The stretches of a block that have to be compared, sent to the part of their anchor,
    and the spans already known to repeat.

    Windows of an anchor with very many stretches go to the part of their own first bytes
    instead, and only the first of equal ones in the block goes.
    """
    import zstandard

    def surroundings(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        data, ids, ends = _opened(texts)
        block, out = texts["block"].iloc[0], []
        found = _stretches(data, ids, ends, parts)
        fate = np.frombuffer(b"".join(answers.sort_values("part")["data"]), np.uint8)
        part, begin, count = (found[c].to_numpy() for c in ("part", "begin", "count"))
        known = _spans(begin[fate == REPEATED], count[fate == REPEATED])
        spread = fate == SPREAD
        if spread.any():
            size = count[spread]
            single = np.repeat(begin[spread] - np.cumsum(size) + size, size) + np.arange(size.sum())
            rank = np.lexsort((single, ids[np.searchsorted(ends, single, side="right")])).argsort()
            alone = first_places(data, single, rank) == rank
            known = np.append(known, _spans(single[~alone], np.ones(np.count_nonzero(~alone), np.int64)), axis=1)
            single = single[alone]
            own = np.zeros(len(single), np.uint64)
            for k in range(0, 16):
                own = own * np.uint64(0x9E3779B97F4A7C15) + data[single + k * 6]
            own ^= own >> np.uint64(31)
        else:
            single, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        whole = fate == COMPARED
        part = np.append(part[whole], (own % np.uint64(parts)).astype(np.int64))
        begin, count = np.append(begin[whole], single), np.append(count[whole], np.ones(len(single), np.int64))
        if known.size and not len(part):  # the known spans still need a row
            part, begin, count = np.array([block % parts]), np.zeros(1, np.int64), np.zeros(1, np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.append(np.flatnonzero(_changes(part[order])), len(part))
        for i, j in zip(edges[:-1], edges[1:]):
            b, n = begin[order[i:j]], count[order[i:j]]
            b, n = b[n > 0], n[n > 0]
            body = [np.array([len(b), known.shape[1]], np.int64), ids[np.searchsorted(ends, b, side="right")], b, n, known]
            text = [data[i: i + c + LENGTH - 1] for i, c in zip(b.tolist(), n.tolist())]
            out.append((block, int(part[order[i]]), zstandard.compress(b"".join(a.tobytes() for a in body + text), 3)))
            known = known[:, :0]
        return pd.DataFrame(out, columns=["block", "part", "data"])

    return surroundings


def _spans(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Starts and ends of the bytes that runs of windows cover; runs that follow each other are one."""
    order = np.argsort(begin)
    begin, end = begin[order], (begin + count)[order]
    first = np.append(True, begin[1:] != end[:-1])[:len(begin)]
    return np.array([begin[first], end[np.append(first[1:], True)[:len(begin)]] + LENGTH - 1])


def _judged(rows: pd.DataFrame) -> pd.DataFrame:
    """Sort the suffixes of one part; tell each block which of its windows came before."""
    import zstandard

    ids, begins, counts, texts, known, blocks = [], [], [], [], [], []
    for number, data in enumerate(rows["data"]):
        data = zstandard.decompress(data)
        n, m = np.frombuffer(data, np.int64, 2)
        numbers = np.frombuffer(data, np.int64, 3 * n + 2 * m, 16)
        ids.append(numbers[:n]); begins.append(numbers[n: 2 * n]); counts.append(numbers[2 * n: 3 * n])
        known.append(numbers[3 * n:].reshape(2, m))
        texts.append(data[16 + 8 * (3 * n + 2 * m):])
        blocks.append(np.full(n, number))
    ids, begin, count, block = map(np.concatenate, (ids, begins, counts, blocks))
    names = rows["block"].to_numpy()
    rank = np.empty(len(ids), np.int64)
    rank[np.lexsort((begin, names[block], ids))] = np.arange(len(ids))
    inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    size = count + LENGTH - 1
    starts = np.repeat(np.cumsum(size) - size, count) + inner
    order = np.repeat(rank * 128, count) + inner
    repeats = first_places(np.frombuffer(b"".join(texts), np.uint8), starts, order) < order
    where, owner = (np.repeat(begin, count) + inner)[repeats], np.repeat(block, count)[repeats]
    edges = np.searchsorted(owner, np.arange(len(names) + 1))
    out = []
    for k in range(len(names)):
        own = where[edges[k]: edges[k + 1]]
        out.append(np.append(_spans(own, np.ones(len(own), np.int64)), known[k], axis=1).tobytes())
    return pd.DataFrame({"block": names, "data": out})


def _reduced(texts: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
    """Each text of a block without the bytes that repeat."""
    data, _, ends = _opened(texts)
    change = np.zeros(len(data) + 1, np.int64)
    for d in marks["data"]:
        spans = np.frombuffer(d, np.int64)
        np.add.at(change, spans[:len(spans) // 2], 1)
        np.add.at(change, spans[len(spans) // 2:], -1)
    removed = np.cumsum(change)[:-1] > 0
    out = []
    for doc_id, start, end in zip(texts["ids"].iloc[0], np.append(0, ends[:-1]).tolist(), ends.tolist()):
        gone = removed[start:end]
        out.append((None if doc_id is None or doc_id != doc_id else int(doc_id), end - start, int(gone.sum()),
                    int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()), data[start:end][~gone].tobytes()))
    return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every text of ``docs`` (``doc_id, text``) without the bytes covered by a 100-byte
    string that also starts earlier: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    Earlier means in a document with a smaller doc_id, or before in the same text; rows with
    one doc_id, and those without any, which come last, are ordered as they are stored. Matches don't cross texts, may
    overlap, and are judged on the whole input. A null text is empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .mapInPandas(_blocks, "block long, ids array<long>, lengths array<long>, data binary").checkpoint())
    fates = (blocks.mapInPandas(_listed(parts), "part long, block long, data binary")
             .groupBy("part").applyInPandas(_sorted_out(COMMON), "block long, part long, data binary"))
    marks = (blocks.groupBy("block").cogroup(fates.groupBy("block"))
             .applyInPandas(_surroundings(parts), "block long, part long, data binary")
             .groupBy("part").applyInPandas(_judged, "block long, data binary"))
    return (blocks.groupBy("block").cogroup(marks.groupBy("block"))
            .applyInPandas(_reduced, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return (without_repeats(documents(spark, tables_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
