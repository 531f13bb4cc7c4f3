"""Document fingerprints that estimate likeness and containment between unequal documents.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. Its size
follows the document's, so a short text's fingerprint can be compared with that of a very
long one that contains it, and the fingerprint of several texts together is the union of
theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents

SHINGLE = 20       # bytes
KEEP = 16          # one hash in so many is kept
BITS = 36          # of a hash; those below 2 ** BITS / KEEP are kept and take 8 hex digits
LIMIT = (1 << BITS) // KEEP
SLAB = 1 << 20     # shingles hashed at a time


def sketch(text: str | None) -> np.ndarray:
    """The text's kept shingle hashes, ascending and distinct.

    A text shorter than a shingle is one shingle. If no hash is low enough, the lowest stands
    in, so that only an empty or null text has an empty fingerprint. It is known by its value.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(0, np.uint64)
    data = data.ljust(SHINGLE, b"\0")
    kept, lowest = [], None
    for at in range(0, len(data) - SHINGLE + 1, SLAB):
        h = _hashes(np.frombuffer(data, np.uint8, min(SLAB + SHINGLE - 1, len(data) - at), at))
        kept.append(h[h < LIMIT])
        lowest = min(h.min(), lowest) if lowest is not None else h.min()
    found = np.unique(np.concatenate(kept))
    return found if len(found) else np.array([lowest], np.uint64)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of every shingle, built from the hashes of its halves."""
    def joined(left: np.ndarray, right: np.ndarray, factor: int) -> np.ndarray:
        x = left[:len(right)] * np.uint64(factor) + right
        return x ^ x >> np.uint64(29)

    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    two = joined(one, one[1:], 0xBF58476D1CE4E5B9)
    four = joined(two, two[2:], 0x94D049BB133111EB)
    eight = joined(four, four[4:], 0xD6E8FEB86659FD93)
    sixteen = joined(eight, eight[8:], 0xCA9B0A4E5A1F3B65)
    return joined(sixteen, four[16:], 0xA0761D6478BD642F) * np.uint64(0xE7037ED1A0B428DB) >> np.uint64(64 - BITS)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts; 1 for two empty ones."""
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first.

    NaN where the first text is so short that only a stand-in was kept: a longer text drops
    that hash even if it has the shingle, so nothing can be said."""
    if not len(a):
        return 1.0
    kept = a[a < LIMIT]
    return len(np.intersect1d(kept, b, assume_unique=True)) / len(kept) if len(kept) else float("nan")


def merged(sketches: list[np.ndarray]) -> np.ndarray:
    """The fingerprint of several texts together; a stand-in stays only if nothing else was kept."""
    found = np.unique(np.concatenate([np.zeros(0, np.uint64), *sketches]))
    return found[found < LIMIT] if len(found) and found[0] < LIMIT else found[:1]


def written(a: np.ndarray) -> str:
    """A fingerprint as text: eight or more hex digits for each hash, joined by blanks."""
    return " ".join(f"{h:08x}" for h in a.tolist())


def read(text: str) -> np.ndarray:
    return np.array([int(h, 16) for h in text.split()], np.uint64)


def with_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def mark(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: written(sketch(t)))

    return docs.withColumn(fingerprint, mark(F.coalesce(F.col(text), F.lit(""))))


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text``) in runs of ascending doc_id that know what follows them.

    Each run holds neighbouring documents and, as its last row, a copy of the first
    document after it (marked ``ahead``); after the last document comes the first. Rows
    with one doc_id are ordered by their text, null ids and texts come first. The runs are bounded
    by quantiles of the ids, so they are of similar size, and the texts move once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = [k / (8 * parts) for k in range(8 * parts)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, 100 * parts).alias("cuts"),
                     F.count(F.when(F.col("doc_id").isNull(), 1)).alias("nulls"),
                     F.min("doc_id").alias("least")).first()
    starts = np.unique(np.array([*(found["cuts"] or []), *([] if found["least"] is None else [found["least"]])], np.int64))
    shift = 1 if found["nulls"] else 0  # rows without an id are a run of their own, before the others
    runs = len(starts) + shift

    @F.pandas_udf("run long, opens boolean")
    def place(ids: pd.Series) -> pd.DataFrame:
        known = ids.fillna(0).to_numpy(np.int64)
        run = np.searchsorted(starts, known, side="right") - 1
        return pd.DataFrame({"run": np.where(ids.isna(), 0, run + shift),
                             "opens": ids.isna() | np.isin(known, starts)})

    rows = docs.withColumn("place", place("doc_id")).select("doc_id", "text", "place.run", "place.opens")
    heads = (rows.where("opens").groupBy("run").agg(F.min("text").alias("text"))
             .select(F.lit(None).cast("long").alias("doc_id"), "text",
                     F.pmod(F.col("run") - 1, F.lit(max(runs, 1))).alias("run"), F.lit(True).alias("ahead")))
    return (rows.drop("opens").withColumn("ahead", F.lit(False)).unionByName(heads)
            .repartition("run").sortWithinPartitions("run", "ahead", F.col("doc_id").asc_nulls_first(), "text"))


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of its edited text and of the next document.

    The edited text has the last half of the code points (rounded down) replaced by as
    many from the start of the next document, or by all of it if it is shorter. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None  # the latest document, whose next one has not been seen yet
        for batch in batches:
            out = []
            for doc_id, text, run, ahead in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["run"], batch["ahead"]):
                own = sketch(text)
                if before is not None and before[2] == run:
                    doc, known, _, marks = before
                    half = len(known) // 2
                    edited = known[:len(known) - half] + text[:half]
                    changed = sketch(edited)
                    out.append((doc, len(known), hashlib.sha256(edited.encode()).hexdigest(), written(marks),
                                written(changed), likeness(marks, changed), likeness(marks, own)))
                before = None if ahead else (doc_id, text, run, own)
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": "Int64"})

    return (in_order(docs).select("doc_id", "text", "run", "ahead")
            .mapInPandas(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with their likeness."""
    return compared_with_edits(documents(spark, tables_dir))
