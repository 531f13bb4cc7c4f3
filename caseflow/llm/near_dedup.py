"""Near-duplicate documents by Order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with its occurrence number so
that repetition counts. A sketch samples the few shingles that come first under a random
order and keeps them in the order of the text, so two texts share it only if they agree
in content and in order. Texts that share a sketch are compared by a banded alignment of
their shingles, and the pairs that reach the threshold are joined to classes.

Equal texts are handled once: everything below works on distinct texts. A group of texts
sharing a sketch is not expanded into all pairs when it is large: its members are first
compared with one pivot. Members that are then outside the pivot's class are held against
the whole group by bitmaps of their shingles, which rule out most pairs but never a similar
one, and what remains is aligned. So every two texts that share a sketch are in one class or
known to differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, unused
from caseflow.session import ensure_checkpoint_dir

SHINGLE = 5        # words
SIMILARITY = 0.8   # aligned shingles over all shingles of both texts
SKETCHES = 24      # a long pair at the threshold shares none with a chance of 1 in 1,500, one just above SHORT of 1 in 400
SAMPLED = 6        # shingles in a sketch
SHORT = 20         # texts of so many shingles, and those they can be similar to, have sketches of their own
FEW = 3            # shingles in a sketch of a short text; texts of no more are similar only to their equals
PAIRWISE = 12      # groups up to this size are compared in pairs
BITS = 1024        # of a text's bitmap
BLOCK = 512        # texts of a group whose bitmaps one step holds against as many others

ORDERS = np.random.default_rng(5).integers(0, 2 ** 63, (SKETCHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)

WORD = re.compile(r"\w+")


def shingles(text: str) -> np.ndarray:
    """Hashes of a text's shingles in order; a text of fewer words is one shingle."""
    words = np.array([crc32(w.encode()) for w in WORD.findall(text.lower())] or [0], np.uint64)
    if len(words) < SHINGLE:
        words = np.append(words, np.zeros(SHINGLE - len(words), np.uint64))
    out = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        out = _mixed(out * np.uint64(31) + words[k: len(out) + k])
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each number over the whole of it."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _labelled(sequence: np.ndarray) -> np.ndarray:
    """Each shingle mixed with its occurrence number."""
    order = np.argsort(sequence, kind="stable")
    ranked = sequence[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    repeat = np.empty(len(order), np.uint64)
    repeat[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return _mixed(sequence + repeat * np.uint64(0x9E3779B97F4A7C15))


def sketches(sequence: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """The text's sketches, each as one number.

    In a short text one shingle more or less would change most of the usual sketches, so it
    has sketches of fewer shingles. Longer texts that can reach ``least`` with a short one
    have both.
    """
    labelled = _labelled(sequence)
    keys = labelled * ORDERS
    kinds = [(FEW, SKETCHES)] if len(labelled) * least <= SHORT else []
    if len(labelled) > SHORT:
        kinds.append((SAMPLED, 0))
    return np.concatenate([_sampled(labelled, keys, count, first) for count, first in kinds])


def _sampled(labelled: np.ndarray, keys: np.ndarray, count: int, first: int) -> np.ndarray:
    """Sketches of ``count`` shingles; those with another ``first`` number are never equal."""
    if len(labelled) > count:
        chosen = np.sort(np.argpartition(keys, count, axis=1)[:, :count], axis=1)
    else:
        chosen = np.arange(len(labelled))[None].repeat(SKETCHES, axis=0)
    out = np.arange(first, first + SKETCHES, dtype=np.uint64)
    for at in chosen.T:
        out = _mixed(out * np.uint64(31) + labelled[at])
    return out


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that align in order, over all shingles of both texts; 0 below ``least``.

    Texts that reach ``least`` leave few shingles unaligned, which bounds how far apart
    two aligned shingles can be: only that band is searched. The longest common
    subsequence in it is found with one bit per shingle of ``a``.
    """
    total = len(a) + len(b)
    band = int(total - 2 * np.ceil(least * total / (1 + least) - 1e-9))
    if abs(len(a) - len(b)) > band:
        return 0.0
    if 2 * len(np.intersect1d(a, b)) + (len(a) - len(np.unique(a))) + (len(b) - len(np.unique(b))) < total - band:
        return 0.0
    short = min(len(a), len(b))
    apart = np.flatnonzero(a[:short] != b[:short])
    head = int(apart[0]) if len(apart) else short
    apart = np.flatnonzero(a[len(a) - short + head:][::-1] != b[len(b) - short + head:][::-1])
    tail = int(apart[0]) if len(apart) else short - head
    x, y = a[head: len(a) - tail].tolist(), b[head: len(b) - tail].tolist()
    places: dict[int, list[int]] = {}
    for k, value in enumerate(x):
        places.setdefault(value, []).append(k)
    row = full = (1 << len(x)) - 1
    for k, value in enumerate(y):
        hits = 0
        for at in places.get(value, ()):
            if abs(at - k) <= band:
                hits |= 1 << at
        if hits:
            row = ((row + (row & hits)) | (row & ~hits)) & full
    aligned = head + tail + len(x) - row.bit_count()
    found = aligned / (total - aligned)
    return found if found >= least else 0.0


def bitmap(sequence: np.ndarray) -> np.ndarray:
    """One bit for each place that an odd number of the text's labelled shingles fall on.

    Each bit in which two texts differ takes a shingle that only one of them has.
    """
    places = (_labelled(sequence.astype(np.uint64)) % np.uint64(BITS)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=BITS) % 2 == 1).view(np.uint64)


def may_be_alike(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Which texts of two blocks, by their bitmaps and numbers of shingles, can reach ``least``."""
    total = sizes[:, None] + others
    band = total - 2 * np.ceil(least * total / (1 + least) - 1e-9)
    apart = np.zeros(total.shape, np.int64)
    for a, b in zip(left.T, right.T):
        apart += np.bitwise_count(a[:, None] ^ b)
    return np.maximum(apart, abs(sizes[:, None] - others)) <= band


def _text_id(text: str):
    """Names a distinct text; null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def _classes(texts: DataFrame, least: float) -> DataFrame:
    """Classes of distinct texts (``id, text``) as ``id, root``; a text alike to no other is left out."""
    ensure_checkpoint_dir(texts.sparkSession)
    @F.pandas_udf("array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: sketches(shingles(t), least).view(np.int64))

    @F.pandas_udf("binary")
    def sequence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda t: shingles(t).astype("<u4").tobytes())

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([similarity(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), least)
                             for a, b in zip(left, right)], dtype="float64")

    # Copies of a text that several tasks hold are sketched by each and then counted once.
    keys = texts.select("id", sketch("text").alias("keys")).groupBy("id").agg(F.first("keys").alias("keys"))
    members = keys.select("id", F.explode("keys").alias("shared"))
    groups = members.groupBy("shared").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).where("n > 1")
    members = members.join(groups, "shared").checkpoint()
    sequences = (texts.join(members.select("id").distinct(), "id", "left_semi")
                 .groupBy("id").agg(F.first("text").alias("text"))
                 .select("id", sequence("text").alias("sequence")).checkpoint())
    small = members.where(F.col("n") <= PAIRWISE).select("shared", "id")
    pairs = (small.alias("a").join(small.alias("b"), "shared").where("a.id < b.id")
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
             .union(members.where((F.col("n") > PAIRWISE) & (F.col("id") != F.col("pivot")))
                    .select(F.col("pivot").alias("a"), F.col("id").alias("b"))).distinct())
    def alike(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sequences.select(F.col("id").alias("a"), F.col("sequence").alias("left")), "a")
                .join(sequences.select(F.col("id").alias("b"), F.col("sequence").alias("right")), "b")
                .where(compare("left", "right") > 0).select("a", "b"))

    roots = components(alike(pairs))
    rest = _across_classes(members.where(F.col("n") > PAIRWISE), roots, sequences, least)
    return roots if rest is None else components(roots.toDF("a", "b").union(alike(rest)))


def _across_classes(members: DataFrame, roots: DataFrame, sequences: DataFrame, least: float) -> DataFrame | None:
    """Pairs ``a, b`` of one group but of different classes that may be alike; None without any such group.

    The texts outside their pivot's class meet all texts of the group, block by block.
    """
    named = (members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
             .join(roots.toDF("pivot", "home"), "pivot", "left")
             .select("shared", "id", "n", "root", (F.col("root") != F.coalesce("home", "pivot")).alias("stray")))
    mixed = named.where("stray").groupBy("shared").agg(F.count("*").alias("strays")).checkpoint()
    if mixed.isEmpty():
        return None

    @F.pandas_udf("size int, bits binary")
    def outline(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [np.frombuffer(s, "<u4") for s in batch]
            yield pd.DataFrame({"size": [len(t) for t in texts], "bits": [bitmap(t).tobytes() for t in texts]})

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        own, others = cell[cell["left"]], cell[~cell["left"]]
        bits = [np.frombuffer(b"".join(side["bits"]), np.uint64).reshape(-1, BITS // 64) for side in (own, others)]
        near = may_be_alike(*bits, own["size"].to_numpy(), others["size"].to_numpy(), least)
        a, b = np.nonzero(near & (own["root"].to_numpy()[:, None] != others["root"].to_numpy()))
        return pd.DataFrame({"a": own["id"].to_numpy()[a], "b": others["id"].to_numpy()[b]})

    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    block = lambda count: F.pmod(F.xxhash64("id"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    known = named.join(mixed, "shared")
    outlines = sequences.join(known.select("id").distinct(), "id", "left_semi").select("id", outline("sequence").alias("o"))
    known = known.join(outlines.select("id", "o.*"), "id")
    columns = ["shared", "id", "root", "size", "bits"]
    cells = (known.where("stray").select(*columns, F.lit(True).alias("left"), block("strays").alias("i"), every("n").alias("j"))
             .union(known.select(*columns, F.lit(False).alias("left"), every("strays").alias("i"), block("n").alias("j"))))
    return (cells.groupBy("shared", "i", "j").applyInPandas(meet, "a string, b string")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """The connected components of ``links`` (``a, b``) as ``id, root``, root being the least id.

    Alternately hangs each node's larger and smaller neighbours on its least neighbour,
    until every component is a star around its least node. Every step is an aggregation
    and a join, so a node with very many links is not gathered in one task.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct().checkpoint()
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m")).select("node", F.least("node", "m").alias("m"))
        grown = both.join(least, "node").where("near > node").select(F.col("near").alias("high"), F.col("m").alias("low")).distinct()
        floor = grown.groupBy("high").agg(F.min("low").alias("m"))
        joined = grown.join(floor, "high")
        after = (joined.select(F.when(F.col("low") == F.col("m"), F.col("high")).otherwise(F.col("low")).alias("high"),
                               F.col("m").alias("low")).where("high != low").distinct().checkpoint())
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("high").alias("id"), F.col("low").alias("root"))
        edges = after


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The class of every row of ``docs``: ``doc_id, class_id, class_size``.

    ``class_id`` is the least doc_id of the class. Two texts are of one class if a chain
    of texts joins them in which neighbours have a similarity of at least ``least``.
    Equal texts are always of one class; null and empty texts count as equal. Repeated
    rows stay repeated. A class without any doc_id has a null class_id.
    """
    rows = docs.select("doc_id", _text_id("text").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    roots = _classes(rows.select("id", "text"), least)
    named = (rows.select("doc_id", "id").join(roots, "id", "left")
             .select("doc_id", F.coalesce("root", "id").alias("root")))
    sizes = named.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(sizes, "root").select("doc_id", "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without near-duplicates: of each class the row with the least doc_id stays."""
    key = unused("text_id", docs)
    rows = docs.withColumn(key, _text_id("text"))
    roots = _classes(rows.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text")), least)
    texts = rows.groupBy(F.col(key).alias("id")).agg(F.min("doc_id").alias("first"))
    kept = (texts.join(roots, "id", "left").groupBy(F.coalesce("root", "id").alias("root"))
            .agg(F.min_by("id", F.struct(F.col("first").isNull(), "first", "id")).alias(key)))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    return (rows.join(kept.select(key), key, "left_semi").groupBy(key)
            .agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")).select("row.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document: ``doc_id, class_id, class_size``."""
    return near_duplicate_classes(documents(spark, tables_dir))
