"""Benchmark passages in a corpus, found even when a few characters were changed.

Every word of a document may start a copy of a benchmark item, and every character in
scripts that put no blanks between words. Where a window as long as
the item has enough of the benchmark's character n-grams, it is embedded by random walks
that repeat or skip characters (CGK), which turn a few edits into a few differing places.
Places sampled from several such walks are then compared with those of the items, and each
pair that agrees in one sample is verified by its exact edit distance.

A long item is searched for by its sections: wherever its edits lie, some section has no more
than its share of them, and the whole item is aligned around each section that is found.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, unused
from caseflow.sources.tables import read_source

EDITS = 0.05          # edits per byte of an item that still make a copy
GRAM = 10             # bytes of an n-gram; shorter items count where they stand unchanged as whole words
SECTION = 512         # longer items are searched for by sections of about this many bytes
WALKS = 24            # a copy with the most edits agrees in one of so many samples with 99 % or more
SAMPLED = 6           # places compared in each walk
ITEM_BYTES = 1 << 22  # items handed to every task at once; more are searched for in turns
SLAB = 1 << 18        # bytes searched at a time

# ASCII letters in lower case, digits and all bytes of other characters; the rest is blank.
# Of the other characters, folded() blanks those in BLANK.
FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)], np.uint8)


# Punctuation, spaces, symbols and format characters; what lies above are letters.
BLANK = np.array([c >= 128 and unicodedata.category(chr(c))[0] in "PZSC" and unicodedata.category(chr(c)) not in ("Cn", "Co", "Cs")
                  for c in range(0x20000)])
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the characters beyond ASCII start in UTF-8, their numbers of bytes and code points."""
    at = np.flatnonzero(data >= 0xC0)
    first, *rest = (data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(4))
    a, b, c = (r & 63 for r in rest)
    length = 2 + (first >= 0xE0) + (first >= 0xF0)
    return at, length, np.choose(length - 2, [(first & 31) << 6 | a, (first & 15) << 12 | a << 6 | b,
                                              (first & 7) << 18 | a << 12 | b << 6 | c])


def _starts(low: np.ndarray) -> np.ndarray:
    """Places of a folded text where a copy may start: words, and characters in or after an unspaced script."""
    start = (low != 32) & (np.append(32, low[:-1]) == 32)
    at, length, code = _characters(low)
    own = np.zeros(len(code), bool)
    for first, last in UNSPACED:
        own |= (code >= first) & (code <= last)
    start[at[own]] = True
    after = (at + length)[own]
    start[after[after < len(low)]] = True
    return np.flatnonzero(start & (low != 32))


def folded(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text in lower case with single blanks between words, and each byte's source offset."""
    low = FOLD[np.frombuffer(data, np.uint8)]
    if len(low):
        at, length, code = _characters(low)
        blank = BLANK[np.minimum(code, len(BLANK) - 1)]
        for k in range(4):
            low[at[blank & (length > k)] + k] = 32
    blank = low == 32
    kept = np.flatnonzero(~(blank & np.append(True, blank[:-1])))
    return low[kept], kept


def _grams(low: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram."""
    one = low.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    join = lambda a, b, m: (a[:len(b)] * np.uint64(m) + b) ^ (b >> np.uint64(31))
    two = join(one, one[1:], 0xBF58476D1CE4E5B9)
    four = join(two, two[2:], 0x94D049BB133111EB)
    eight = join(four, four[4:], 0xD6E8FEB86659FD93)
    return join(eight, two[8:], 0xCA9B0A4E5A1F3B65) * np.uint64(0xE7037ED1A0B428DB)


def _turns(first: int, last: int) -> np.ndarray:
    """A random odd number for each step from ``first`` on and each walk."""
    x = np.arange(first * WALKS, last * WALKS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (x ^ x >> np.uint64(31) | np.uint64(1)).reshape(-1, WALKS)


LETTERS = np.random.default_rng(3).integers(0, 2 ** 64, 256, np.uint64)  # a step moves on by the top bit of turn x letter


@dataclass
class Index:
    """Benchmark texts with what is needed to recognise their copies.

    Sections of similar length share a group (``sizes``: the embedded length and the number of
    n-grams that a copy's start has at least). ``seen`` tells which groups have an n-gram, and
    has several places for each n-gram of the items.
    """

    items: list[tuple[int | None, bytes]]
    seen: np.ndarray = field(init=False)
    sizes: list[tuple[int, int]] = field(default_factory=list)
    groups: list[dict[int, list[tuple[int, int]]]] = field(default_factory=list)
    short: dict[bytes, list[int]] = field(default_factory=dict)

    def __post_init__(self):
        self.items = [(i, own) for i, t in self.items if (own := folded(t)[0].tobytes().strip())]
        sections = []
        for k, (_, item) in enumerate(self.items):
            if len(item) < GRAM:
                self.short.setdefault(item, []).append(k)
            else:
                cuts = _cuts(item)
                sections += [(b - a, k, a) for a, b in zip(cuts, cuts[1:])]
        sections.sort()
        self.seen = np.zeros(1 << max(16, (4 * sum(s[0] for s in sections)).bit_length()), np.uint64)
        first = 0
        while first < len(sections):
            size = sections[first][0]
            own = [s for s in sections[first:] if s[0] <= size * 1.25]
            first += len(own)
            edits = int(EDITS * own[-1][0])
            self.sizes.append((size, max(1, size - GRAM + 1 - GRAM * edits)))
            table: dict[int, list[tuple[int, int]]] = {}
            for length, k, at in own:
                data = np.frombuffer(self.items[k][1], np.uint8)[at: at + length]
                self.seen[self._places(data)] |= self._bit(len(self.groups))
                for key in self.samples(data, np.zeros(1, np.int64), np.array([length]), size)[0].tolist():
                    table.setdefault(key, []).append((k, at))
            self.groups.append(table)

    def _places(self, low: np.ndarray) -> np.ndarray:
        return (_grams(low) >> np.uint64(65 - len(self.seen).bit_length())).astype(np.int64)

    @staticmethod
    def _bit(group: int) -> np.uint64:
        """Marks the n-grams of a group's items; very long items share a mark."""
        return np.uint64(1 << min(group, 63))

    def samples(self, low: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        """Per start and walk, the sampled places of the embedded window as one number.

        A window has ``size`` bytes, or fewer where its text ends before."""
        length = 2 * size
        rng = np.random.default_rng(size)
        wanted = np.sort(rng.integers(0, length, (WALKS, SAMPLED)), axis=1)
        marks = np.zeros((length, WALKS), np.int8)
        np.add.at(marks, (wanted, np.arange(WALKS)[:, None]), 1)
        taken = marks.any(axis=1).tolist()
        at = np.repeat(starts[:, None], WALKS, axis=1)
        out = np.repeat(np.arange(WALKS, dtype=np.int64)[None], len(starts), axis=0)
        last = np.minimum(starts + size, ends)[:, None] - 1
        for step in range(int(wanted.max()) + 1):
            if step % 1024 == 0:
                turns = _turns(step, step + 1024)
            c = low[np.minimum(at, last)]
            if taken[step]:
                out = np.where(marks[step] > 0, out * 257 + c + 1, out)
            at += (LETTERS[c] * turns[step % 1024] >> np.uint64(63)).view(np.int64)
        return out

    def search(self, low: np.ndarray, edges: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Copies in folded texts: item's place, start, end, edits.

        ``edges`` has each text's start and end in ``low``; no copy reaches over them."""
        starts = _starts(low)
        ends = edges[np.searchsorted(edges[:, 0], starts, side="right") - 1, 1] if len(starts) else starts
        text = low.tobytes()
        found = self._whole_words(low, starts, ends, text)
        if len(low) < GRAM or not self.groups:
            return found
        grams = self.seen[self._places(low)]
        count = np.append(0, np.cumsum(grams > 0))
        tried: set[tuple[int, int]] = set()
        known: dict[int, list[int]] = {}  # starts of the long items' copies; their other sections lead to the same ones
        for group, ((size, least), table) in enumerate(zip(self.sizes, self.groups)):
            stop = np.maximum(np.minimum(starts + size, ends) - GRAM + 1, starts)
            stop = np.minimum(stop, len(grams))
            own = np.flatnonzero(count[stop] - count[np.minimum(starts, stop)] >= least)
            keys_of_items = np.fromiter(table, np.int64, len(table))
            for block in np.array_split(own, len(own) // 1024 + 1):
                # Few of the windows full of benchmark n-grams have those of items of their length.
                inside = starts[block, None] + np.arange(size - GRAM + 1)
                marked = (grams[np.minimum(inside, len(grams) - 1)] & self._bit(group) > 0) & (inside < stop[block, None])
                block = block[np.count_nonzero(marked, axis=1) >= least]
                if not len(block):
                    continue
                keys = self.samples(low, starts[block], ends[block], size)
                for row, walk in zip(*np.nonzero(np.isin(keys, keys_of_items))):
                    start, end = int(starts[block[row]]), int(ends[block[row]])
                    for k, at in table[int(keys[row, walk])]:
                        whole = len(self.items[k][1])
                        near = (abs(start - at - s) <= EDITS * whole for s in known.get(k, ()))
                        if (k, start - at) in tried or whole > SECTION and any(near):
                            continue
                        tried.add((k, start - at))
                        copies = self._copy(k, text, start, at, end, edges)
                        known.setdefault(k, []).extend(c[1] for c in copies)
                        found += copies
        return found

    def _copy(self, k: int, text: bytes, start: int, at: int, end: int, edges: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The copy of item ``k`` whose byte ``at`` is near ``start``, if it has few enough edits."""
        item = self.items[k][1]
        most = int(EDITS * len(item))
        if len(item) <= SECTION:
            edits, size = prefix_distance(item, text[start: min(end, start + len(item) + most)], most)
            return [(k, start, start + size, edits)] if edits <= most else []
        first = int(edges[np.searchsorted(edges[:, 0], start, side="right") - 1, 0])
        left = max(first, start - at - most)
        around = text[left: min(end, start - at + len(item) + most)]
        edits, stop = prefix_distance(item, around, most, anywhere=True)
        if edits > most:
            return []
        size = prefix_distance(item[::-1], around[:stop][::-1])[1]
        return [(k, left + stop - size, left + stop, edits)]

    def _whole_words(self, low: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: bytes) -> list[tuple[int, int, int, int]]:
        """Items too short for an n-gram, where they stand unchanged between two word edges."""
        found = []
        if not self.short or not len(starts):
            return found
        edge = np.append(low == 32, True)
        edge[starts] = True
        for size in sorted({len(item) for item in self.short}):
            stop = starts + size
            own = starts[(stop <= ends) & edge[np.minimum(stop, len(low))]]
            for start in own.tolist():
                found += [(k, start, start + size, 0) for k in self.short.get(text[start: start + size], ())]
        return found


def _cuts(item: bytes) -> list[int]:
    """Where the sections of an item start, each at a word, and where the last one ends."""
    parts = -(-len(item) // SECTION)
    if parts == 1:
        return [0, len(item)]
    words = _starts(np.frombuffer(item, np.uint8))
    near = np.searchsorted(words, np.arange(1, parts) * len(item) // parts)
    inner = words[near[near < len(words)]]
    return [0, *np.unique(inner[(inner > 0) & (inner <= len(item) - GRAM)]).tolist(), len(item)]


def prefix_distance(item: bytes, text: bytes, most: int | None = None, anywhere: bool = False) -> tuple[int, int]:
    """The least edit distance between ``item`` and a prefix of ``text``, and that prefix's length.

    With ``anywhere`` a copy may also start later; the length then tells where it ends.

    Keeps a column of the distance table as two sets of bits, where it rises and falls, and
    gives up once the rest of the text can't bring the distance down to ``most``.
    """
    size, places = len(item), {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    full, top = (1 << size) - 1, 1 << size - 1
    rises, falls, score = full, 0, size
    best = (size, 0)
    for k, c in enumerate(text, 1):
        same = places.get(c, 0)
        flat = (((same & rises) + rises) ^ rises) | same | falls
        up = falls | ~(flat | rises) & full
        down = rises & flat
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 | (not anywhere), down << 1
        rises = (down | ~((same | falls) | up)) & full
        falls = up & (same | falls) & full
        if score < best[0]:
            best = (score, k)
        elif most is not None and score - (len(text) - k) > most:
            break
    return best


def leaks(texts: list[str | None], index: Index) -> list[list[dict]]:
    """For each text the items it holds, each with its closest copy, in code points of the text."""
    out: list[list[dict]] = [[] for _ in texts]
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(encoded[last]) < SLAB):
            size += len(encoded[last]) + 1
            last += 1
        data = b"\n".join(encoded[first:last])
        starts = np.cumsum([0] + [len(e) + 1 for e in encoded[first:last]])
        low, source = folded(data)
        edges = np.column_stack([np.searchsorted(source, starts[:-1]), np.searchsorted(source, starts[1:] - 1)])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for k, start, end, edits in index.search(low, edges):
            a, b = int(source[start]), int(source[end - 1]) + 1
            row = int(np.searchsorted(starts, a, side="right")) - 1
            best[row, k] = min(best.get((row, k), (edits, a, b)), (edits, a, b))
        for (row, k), (edits, a, b) in sorted(best.items()):
            at = int(starts[row])
            start = len(data[at:a].decode("utf-8", "ignore"))
            out[first + row].append({"item_id": index.items[k][0], "start": start, "edits": edits,
                                     "end": start + len(data[a:b].decode("utf-8", "ignore"))})
        first = last
    return out


def with_leaks(docs: DataFrame, items: DataFrame, text: str = "text", column: str = "leaks") -> DataFrame:
    """``docs`` with an array of the benchmark items (``item_id, text``) that each text holds.

    Null and empty texts hold none, and such items are never found. Items with equal texts are
    reported once, under their least id. An existing column named ``column`` is replaced. The
    distinct texts of the items go to every task in turns of bounded size.
    """
    spark = docs.sparkSession
    items = _distinct(items)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = size // ITEM_BYTES + 1
    kind = "array<struct<item_id:long,start:int,end:int,edits:int>>"
    found = []
    for turn in range(turns):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).collect()
        shared = spark.sparkContext.broadcast(Index([(r["first_id"], r["text"].encode()) for r in own]))
        found.append(_searching(shared, kind)(F.coalesce(F.col(text), F.lit(""))))
    return docs.withColumn(column, F.concat(*found))


def _distinct(items: DataFrame) -> DataFrame:
    """Each item text once, with the least id that has it."""
    return items.where(F.col("text").isNotNull()).groupBy("text").agg(F.min("item_id").alias("first_id"))


def _searching(shared, kind: str):
    @F.pandas_udf(kind)
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series(leaks(texts.tolist(), shared.value), dtype=object)

    return search


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay as they are."""
    leaks = unused("leaks", docs)
    return with_leaks(docs, items, column=leaks).where(F.size(leaks) == 0).drop(leaks)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the corpus: ``doc_id, item_id, start, end, edits``, one row
    for each document and item, with the closest copy. Items with equal texts have a row each."""
    items = read_source(spark, tables_dir, "benchmark").select("item_id", "text")
    found = with_leaks(documents(spark, tables_dir).select("doc_id", "text"), items)
    found = found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
    ids = items.join(_distinct(items), "text").select("item_id", "first_id")
    return (found.withColumnRenamed("item_id", "found_id").join(ids, F.col("found_id").eqNullSafe(F.col("first_id")))
            .select("doc_id", "item_id", "start", "end", "edits"))
