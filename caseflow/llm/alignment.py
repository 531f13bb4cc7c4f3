"""Which tokens of two vocabularies stand for the same text, and in how many documents.

Both vocabularies encode every document. Where tokens of both end at the same byte, the
text is cut; tokens of one piece between two cuts are linked. Counting the documents of
every linked pair of ids shows which token of one vocabulary translates which of the other.

Counts are summed as a tree: documents into blocks, blocks into shards. Each shard holds a
part of all distinct pairs under a minimal perfect hash, so that its counts are one dense
vector without gaps, and a block's list of pairs is added to it at the places that the hash
gives. Every place also keeps its pair, against which each look-up is verified. A second
pass aligns the documents again and looks their pairs up in the answers to their block. No
task or broadcast holds the pairs of the whole corpus; only the highest count of each token
of the first vocabulary, one number a token, goes to every task.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.bpe import PATTERN
from caseflow.llm.common import documents
from caseflow.llm.token_counts import byte_letters
from caseflow.session import run_dir

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK = 2_000_000  # code points whose pairs share one list
IDS = 1 << 16  # ids of either vocabulary lie below
SHARDS = 99  # the mixture that deals pairs to shards
EXPANDED = 2_000_000  # linked pairs that are spelled out at once
DOCUMENT, PAIRS = 0, 1  # kinds of rows in the first pass
ANSWER, COUNTS = 0, 1  # kinds of rows in a shard's result


class Vocabulary:
    """An encoder and the bytes of each of its ids. ``encode`` gives the ids of a blank and each
    text, none for a text that they don't spell out."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)


@functools.lru_cache(maxsize=2)
def byte_level(definition: bytes) -> Vocabulary:
    """Byte-level BPE from a JSON definition. Strings of special tokens are plain text. Its tokens spell every text."""
    import tiktoken

    value = {letter: k for k, letter in enumerate(byte_letters())}
    ranks = {bytes([value[c] for c in token]): k for token, k in json.loads(definition)["model"]["vocab"].items()}
    encode = tiktoken.Encoding("pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    return Vocabulary(lambda texts: [encode(" " + t, disallowed_special=()) for t in texts], tokens)


@functools.lru_cache(maxsize=2)
def pieces(model: bytes) -> Vocabulary:
    """A sentencepiece model, which puts a blank before the text by itself."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(k) for k in range(processor.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace("▁", " ").encode() for n in names]

    def encode(texts: list[str]) -> list[np.ndarray]:
        found = zip(texts, processor.encode(texts, num_threads=1))
        return [np.array(array("i", ids if b"".join(map(tokens.__getitem__, ids)) == b" " + text.encode() else [])) for text, ids in found]

    return Vocabulary(encode, tokens)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit keys, mixed without collisions; each seed gives another mixture."""
    x = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0 ... n - 1.

    Each level gives a place to every key that meets no other there; the rest go on to the
    next level with another mixture. ``keys`` holds each place's key, to verify look-ups.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, placed = keys, 0
        while len(left):
            spot = (mixed(left, len(self.levels)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(spot, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, placed + np.cumsum(alone) - 1, -1))
            left, placed = left[~alone[spot]], placed + int(alone.sum())
        self.keys = np.empty(len(keys), np.uint64)
        self.keys[self._places(keys)] = keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for seed, ranks in enumerate(self.levels):
            found = ranks[(mixed(keys[open_], seed) % np.uint64(len(ranks))).astype(np.int64)]
            places[open_] = found
            open_ = open_[found < 0]
        return places

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The places of ``keys``; an error if one of them is not among the hashed keys."""
        places = self._places(keys)
        if len(keys) and (places.min() < 0 or (self.keys[places] != keys).any()):
            raise KeyError("a pair that was never counted")
        return places


def _pack(numbers: np.ndarray, kind: str = "<u8") -> bytes:
    """Whole numbers from 0, compressed with bytes of equal weight together."""
    import zstandard

    return zstandard.compress(numbers.astype(kind).view(np.uint8).reshape(-1, int(kind[-1])).T.tobytes(), 1)


def _unpack(data: bytes, kind: str = "<u8") -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(int(kind[-1]), -1).T.copy().view(kind)[:, 0]


def _pairs(group_a: np.ndarray, group_b: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within each group; both inputs are sorted."""
    in_group = np.bincount(group_b, minlength=n_groups)
    partners = in_group[group_a]
    left = np.repeat(np.arange(len(group_a)), partners)
    first = np.cumsum(partners) - partners
    return left, np.arange(len(left)) + np.repeat((np.cumsum(in_group) - in_group)[group_a] - first, partners)


class Alignment:
    """One document's tokens ``a`` and ``b`` in groups that end at the same byte."""

    def __init__(self, a: np.ndarray, b: np.ndarray, first: Vocabulary, second: Vocabulary):
        ends_a, ends_b = np.cumsum(first.sizes[a]), np.cumsum(second.sizes[b])
        self.a, self.b = a.astype(np.uint64), b.astype(np.uint64)
        size = int(ends_a[-1]) + 1 if len(a) else 1
        in_a, in_b = np.zeros(size, bool), np.zeros(size, bool)
        in_a[ends_a], in_b[ends_b] = True, True
        cut_a, cut_b = in_b[ends_a], in_a[ends_b]  # tokens that end where one of the other vocabulary ends
        self.n_groups = int(cut_a.sum())
        self.group_a, self.group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair of ids once, as ``a << 32 | b``, with how often its tokens are linked."""
        in_a, in_b = (np.bincount(g, minlength=self.n_groups) for g in (self.group_a, self.group_b))
        if int((in_a * in_b).sum()) > EXPANDED:
            return self._many_links()
        left, right = _pairs(self.group_a, self.group_b, self.n_groups)
        return np.unique(self.a[left] << np.uint64(32) | self.b[right], return_counts=True)

    def _many_links(self) -> tuple[np.ndarray, np.ndarray]:
        """As ``links``, for long runs without a common cut: equal tokens of a group count
        together before pairs are formed, and pairs are formed a part at a time."""
        low, high = np.uint64(2**32 - 1), np.uint64(32)
        a, times_a = np.unique(self.group_a.astype(np.uint64) << high | self.a, return_counts=True)
        b, times_b = np.unique(self.group_b.astype(np.uint64) << high | self.b, return_counts=True)
        group_a, group_b = ((x >> high).astype(np.int64) for x in (a, b))
        slab = np.cumsum(np.bincount(group_b, minlength=self.n_groups)[group_a]) // EXPANDED
        keys, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for own in np.split(np.arange(len(a)), np.flatnonzero(np.diff(slab)) + 1):
            left, right = _pairs(group_a[own], group_b, self.n_groups)
            keys, place = np.unique(np.concatenate([keys, (a[own][left] & low) << high | b[right] & low]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, times_a[own][left] * times_b[right]]), len(keys)).astype(np.int64)
        return keys, times

    def written(self) -> str:
        """The groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        ends_a, ends_b = (np.cumsum(np.bincount(g, minlength=self.n_groups)) for g in (self.group_a, self.group_b))
        names = np.empty(len(self.a) + len(self.b), np.int64)
        own_a, own_b = self.a.astype(np.int64), self.b.astype(np.int64)
        own_a[ends_a - 1] += IDS  # followed by a bar
        own_b[ends_b - 1] += 2 * IDS  # followed by a semicolon
        names[np.arange(len(own_a)) + np.append(0, ends_b)[self.group_a]] = own_a
        names[np.arange(len(own_b)) + ends_a[self.group_b]] = own_b
        return "".join(map(_names().__getitem__, names.tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def _names() -> list[str]:
    """Each id in decimals, followed by a comma, a bar or a semicolon."""
    return [f"{k}{mark}" for mark in ",|;" for k in range(IDS)]


def _first_pass(parts: int, first: Callable[[], Vocabulary], second: Callable[[], Vocabulary]):
    """Encode the documents; give their ids, and each block's distinct pairs by shard."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b, found, size, count = first(), second(), [], 0, 0
        block = lambda: (TaskContext.get().partitionId() << 24) + count

        def close() -> pd.DataFrame:
            pairs, n_docs = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            shard = (mixed(pairs, SHARDS) % np.uint64(parts)).astype(np.int64)
            own = [np.flatnonzero(shard == k) for k in np.unique(shard)]
            return pd.DataFrame({"kind": PAIRS, "block": block(), "shard": np.unique(shard), "k": None, "a": [_pack(pairs[k]) for k in own],
                                 "b": [_pack(n_docs[k]) for k in own]})

        for batch in batches:
            slab = (batch["t"].str.len().cumsum() - 1) // (BLOCK // 4)
            for _, rows in batch.groupby(slab):
                texts = rows["t"].tolist()
                packed = []
                for text, own_a, own_b in zip(texts, a.encode(texts), b.encode(texts)):
                    if not text or not len(own_b):
                        own_a = own_b = np.zeros(0, np.int64)
                    else:
                        found.append(Alignment(own_a, own_b, a, b).links()[0])
                    packed.append((_pack(own_a, "<u2"), _pack(own_b, "<u2")))
                yield pd.DataFrame({"kind": DOCUMENT, "block": block(), "shard": -1, "k": rows["k"].tolist(),
                                    "a": [p[0] for p in packed], "b": [p[1] for p in packed]})
                size += sum(map(len, texts))
                if size >= BLOCK:
                    yield close()
                    found, size, count = [], 0, count + 1
        if found:
            yield close()

    return encode


def _sum_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum the lists of all blocks in one vector over the shard's distinct pairs; answer each block in its own order."""
    lists = [_unpack(data) for data in rows["a"]]
    place = PerfectHash(np.unique(np.concatenate(lists)))
    counts = np.zeros(len(place.keys), np.uint64)
    for pairs, n_docs in zip(lists, rows["b"]):
        counts[place(pairs)] += _unpack(n_docs)
    answers = [_pack(counts[place(pairs)]) for pairs in lists]
    return pd.DataFrame({"kind": [ANSWER] * len(rows) + [COUNTS], "block": [*rows["block"], -1], "shard": rows["shard"].iloc[0],
                         "pairs": [None] * len(rows) + [_pack(place.keys)], "counts": [*answers, _pack(counts)]})


def _highest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The highest count of each first id within a shard."""
    for batch in batches:
        for pairs, counts in zip(batch["pairs"], batch["counts"]):
            a = (_unpack(pairs) >> np.uint64(32)).astype(np.int64)
            best = np.zeros(IDS, np.int64)
            np.maximum.at(best, a, _unpack(counts).astype(np.int64))
            yield pd.DataFrame({"a": np.unique(a), "n": best[np.unique(a)]})


def _spelled_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for packed, counts in zip(batch["pairs"], batch["counts"]):
            pairs = _unpack(packed)
            yield pd.DataFrame({"first_id": pairs >> np.uint64(32), "second_id": pairs & np.uint64(2**32 - 1), "n_docs": _unpack(counts)})


def _second_pass(parts: int, best, digest: bool, first: Callable[[], Vocabulary], second: Callable[[], Vocabulary]):
    """Align a block's documents again and look their pairs up in the answers to the block."""
    def look_up(docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        a, b, highest = first(), second(), best.value
        aligned = [Alignment(_unpack(x, "<u2"), _unpack(y, "<u2"), a, b) for x, y in zip(docs["a"], docs["b"])]
        links = [own.links() for own in aligned]
        pairs = np.unique(np.concatenate([own[0] for own in links]))
        counts = np.empty(len(pairs), np.int64)  # the answers come by shard, each in the order of its pairs
        counts[np.argsort(mixed(pairs, SHARDS) % np.uint64(parts), kind="stable")] = np.concatenate(
            [np.zeros(0, np.uint64), *map(_unpack, answers.sort_values("shard")["counts"])])
        is_best = counts == highest[(pairs >> np.uint64(32)).astype(np.int64)]
        out = []
        for own, (keys, times) in zip(aligned, links):
            place, text = np.searchsorted(pairs, keys), own.written()
            out.append((len(own.a), len(own.b), own.n_groups, int(times.sum()), int(times[is_best[place]].sum()),
                        int((times * counts[place]).sum()), hashlib.sha256(text.encode()).hexdigest() if digest and text else text))
        found = pd.DataFrame(out, columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
        found.insert(0, "k", docs["k"].tolist())
        return found

    return look_up


def align(docs: DataFrame, byte_definition: bytes, piece_model: bytes, key: str = "doc_id", text: str = "text",
          digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Align both vocabularies over ``docs``; gives a table of documents and one of pairs.

    Documents: ``key, n_a, n_b`` tokens of each vocabulary, ``n_groups``, ``n_links`` linked
    token pairs, ``n_best`` of them whose ids are linked in as many documents as any pair of
    their first id, ``count_sum`` of those document counts over all links, and ``groups``, the
    ids of each group in order (``a1,a2|b1;a3|b2,b3``), or their SHA-256 with ``digest``.
    Pairs: ``first_id, second_id, n_docs``.

    A text that is null, empty or not kept whole by a vocabulary has no tokens: zeros and
    empty groups. Repeated and null keys are kept, and each row counts as a document. Other
    columns are not read, whatever their names. Ids and counts of the first pass are stored
    in the shared folder, so a lost executor costs only its own tasks.
    """
    spark = docs.sparkSession
    root, parts = run_dir(spark, "alignment"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_a, shared_b = spark.sparkContext.broadcast(byte_definition), spark.sparkContext.broadcast(piece_model)
    vocabularies = lambda: byte_level(shared_a.value), lambda: pieces(shared_b.value)
    kind = docs.schema[key].dataType.simpleString()
    (docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
     .mapInPandas(_first_pass(parts, *vocabularies), f"kind int, block long, shard long, k {kind}, a binary, b binary")
     .write.partitionBy("kind").parquet(f"{root}/first"))
    first = spark.read.schema(f"block long, shard long, k {kind}, a binary, b binary, kind int").parquet(f"{root}/first")
    (first.where(F.col("kind") == PAIRS).groupBy("shard")
     .applyInPandas(_sum_shard, "kind int, block long, shard long, pairs binary, counts binary")
     .write.partitionBy("kind").parquet(f"{root}/counts"))
    summed = spark.read.schema("block long, shard long, pairs binary, counts binary, kind int").parquet(f"{root}/counts")
    vectors = summed.where(F.col("kind") == COUNTS).select("pairs", "counts")
    best = np.zeros(IDS, np.int64)
    for row in vectors.mapInPandas(_highest, "a long, n long").groupBy("a").agg(F.max("n").alias("n")).collect():  # one row an id
        best[row["a"]] = row["n"]
    rows = first.where(F.col("kind") == DOCUMENT).select("block", "k", "a", "b")
    answers = summed.where(F.col("kind") == ANSWER).select("block", "shard", "counts")
    found = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        _second_pass(parts, spark.sparkContext.broadcast(best), digest, *vocabularies),
        f"k {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
    return (found.withColumnRenamed("k", key),
            vectors.mapInPandas(_spelled_out, "first_id int, second_id int, n_docs long"))


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Links between byte-level and piece tokens in every document, with a digest of its groups.

    ``tokenizer_dir`` holds both vocabularies and defaults to the TOKENIZER_DIR variable.
    """
    folder, found = tokenizer_dir or os.environ["TOKENIZER_DIR"], []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(file.read())
    return align(documents(spark, tables_dir), *found, digest=True)[0].withColumnRenamed("groups", "groups_sha256")
