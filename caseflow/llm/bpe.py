"""Byte-level BPE over a whole corpus: every distinct word is encoded once.

Texts are split into pre-tokens. Blocks of documents replace their pre-tokens by numbers
in the order of position and send each distinct word, once per block, into a global
shuffle by word. There each distinct word is encoded once, its ids are joined back to
the blocks that asked for it, and every document is put together by position. A frequent
word therefore costs one row per block, however often it occurs, and texts themselves
are never shuffled.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
BLOCK = 4_000_000  # code points whose pre-tokens share one list of words


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a base64 token and its id on each line."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=_tokens(ranks), special_tokens={}).encode_ordinary


@functools.lru_cache(maxsize=2)
def _bytes_of(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _tokens(ranks).items()}


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed; bytes of equal weight lie together, as most numbers are small."""
    import zstandard

    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


HEADER, DOCUMENT, WORDS = 0, 1, 2


def _split(parts: int, key: str):
    """Rows of three kinds: a document's word numbers, a block's words for one part of the
    global shuffle, and a block's header telling which part each word went to."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex
        import zstandard

        find = regex.compile(PATTERN).findall
        words: dict[str, int] = {}
        size, count, waiting = 0, 0, False
        block = lambda: -1 - (TaskContext.get().partitionId() << 24) - count

        def frame(keys, kind: int, slot, data: list[bytes]) -> pd.DataFrame:
            return pd.DataFrame({key: keys, "slot": slot, "block": block(), "kind": kind, "data": data})

        def close() -> pd.DataFrame:
            spelled = [w.encode() for w in words]
            part = np.array([crc32(w) % parts for w in spelled], np.int64)
            order = np.argsort(part, kind="stable")
            used, first = np.unique(part[order], return_index=True)
            blobs = []
            for own in np.split(order, first[1:]) if words else []:
                mine = [spelled[k] for k in own]
                lengths = np.array([len(w) for w in mine], "<u4")
                blobs.append(zstandard.compress(np.uint32(len(mine)).tobytes() + lengths.tobytes() + b"".join(mine), 3))
            return pd.concat([frame(None, HEADER, block(), [_pack(part)]), frame(None, WORDS, used, blobs)])

        for batch in batches:
            keys, data = [], []
            for k, text in zip(batch[key], batch["text"]):
                numbers = np.array([words.setdefault(w, len(words)) for w in find(text)], np.uint32)
                keys.append(k)
                data.append(_pack(numbers))
                size += len(text)
                if size >= BLOCK:
                    yield frame(keys, DOCUMENT, block(), data)
                    yield close()
                    words.clear()
                    keys, data, size, count, waiting = [], [], 0, count + 1, False
            if keys:
                yield frame(keys, DOCUMENT, block(), data)
                waiting = True
        if waiting:
            yield close()

    return split


def _encode_words(ranks):
    """Encode the distinct words of one part once each; answer every block in its own order."""
    def encode(rows: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        rows = rows[rows["kind"] == WORDS]
        encoder, known, out = _encoder(ranks.value) if len(rows) else None, {}, []
        for data in rows["data"]:
            data = zstandard.decompress(data)
            n = int(np.frombuffer(data, "<u4", 1)[0])
            ends = np.cumsum(np.frombuffer(data, "<u4", n, 4)).tolist()
            text = data[4 + 4 * n:]
            found = []
            for a, b in zip([0, *ends], ends):
                ids = known.get(word := text[a:b])
                if ids is None:
                    ids = known[word] = encoder(word.decode())
                found.append(ids)
            out.append(_pack(np.array([n, *map(len, found), *(i for ids in found for i in ids)])))
        return pd.DataFrame({"slot": rows["block"], "part": rows["slot"], "data": out})

    return encode


def _assemble(key: str):
    """Put each document of a block together from the ids of its words."""
    def assemble(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        docs = rows[rows["kind"] == DOCUMENT]
        if not len(docs):  # words on their way to be encoded
            return pd.DataFrame({key: [], "ids": []}, dtype=object)
        part = _unpack(rows.loc[rows["kind"] == HEADER, "data"].iloc[0])
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for data in answers.sort_values("part")["data"]:
            numbers = _unpack(data)
            n = int(numbers[0])
            lengths.append(numbers[1: n + 1].astype(np.int64))
            ids.append(numbers[n + 1:])
        length, flat = np.empty(len(part), np.int64), np.concatenate(ids).astype(np.int32)
        start, order = np.empty(len(part), np.int64), np.argsort(part, kind="stable")
        length[order] = sizes = np.concatenate(lengths)
        start[order] = np.cumsum(sizes) - sizes
        out = []
        for data in docs["data"]:
            words = _unpack(data)
            own = length[words]
            ends = np.cumsum(own)
            out.append(flat[np.arange(own.sum()) + np.repeat(start[words] - ends + own, own)])
        return pd.DataFrame({key: docs[key].tolist(), "ids": out}, dtype=object)

    return assemble


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: ``key, ids``, one row per row of ``docs``.

    The ids are those of the tiktoken library for the same ranks and pattern, without
    special tokens. A null or empty text has no ids; repeated and null keys are kept.
    ``docs`` must give its rows in the same order whenever it is read, as a stored table does.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    kind = docs.schema[key].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One exchange serves both readers: words meet by their part, documents by their block.
    rows = (docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .mapInPandas(_split(parts, key), f"`{key}` {kind}, slot long, block long, kind int, data binary")
            .repartition("slot"))
    answers = rows.groupBy("slot").applyInPandas(_encode_words(shared), "slot long, part long, data binary")
    return (rows.groupBy("slot").cogroup(answers.groupBy("slot"))
            .applyInPandas(_assemble(key), f"`{key}` {kind}, ids array<int>"))


def decode(encoded: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its ids stand for, looked up in the token table.

    The table is as large as the vocabulary, so every task gets it whole. Null ids give
    null; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def spell(rows: pd.Series) -> pd.Series:
        table = _bytes_of(shared.value)
        return rows.map(lambda own: b"".join([table[i] for i in own.tolist()]), na_action="ignore").astype(object)

    return encoded.withColumn(decoded, spell(F.col(ids)))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode all of ``docs``: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digest of the ids is that of little-endian unsigned 32-bit integers.
    """
    @F.pandas_udf("string")
    def digest(rows: pd.Series) -> pd.Series:
        return rows.map(lambda own: hashlib.sha256(np.asarray(own, "<u4").tobytes()).hexdigest())

    return (decode(encode(docs, ranks), ranks)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document and of its decoded ids.

    ``tokenizer_dir`` holds the rank file and defaults to the TOKENIZER_DIR variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_digests(documents(spark, tables_dir), read_ranks(path))
