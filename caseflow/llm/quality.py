"""Document quality from raw bytes, by a small convolutional network in numpy.

A document is cut into overlapping chunks that together cover every window of its
bytes. Learned filters slide over each chunk, each filter's strongest response in a
chunk is kept (max pooling), and the mean and the maximum of those responses over all
chunks are combined into one probability. Nothing but the text is an input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, fold, labelled_sample
from caseflow.sources.tables import read_source

WIDTH = 6          # bytes under a filter; even, as bytes are looked up in pairs
CHUNK = 512        # filter positions pooled together; neighbouring chunks share WIDTH - 1 bytes
TRAIN_ROWS = 4000  # labelled documents used to fit the network
ACCEPT = 0.3       # documents scoring less are judged poor
SLAB = 1 << 18     # bytes convolved at a time


@dataclass
class ByteNet:
    """``filters[j, byte, f]`` is filter f's weight for a byte at offset j."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float

    def pairs(self) -> list[np.ndarray]:
        """Filter weights for two neighbouring bytes at once, one table per pair of offsets."""
        return [(self.filters[j][:, None] + self.filters[j + 1][None]).reshape(65536, -1)
                for j in range(0, WIDTH, 2)]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of good quality for each text; null counts as empty."""
        tables, pooled, owner, held = self.pairs(), [], [], []
        size = 0

        def flush() -> None:
            if held:
                data, starts, rows = _joined(held)
                pooled.append(_responses(data, starts, tables)[rows >= 0])
                owner.append(rows[rows >= 0])
                held.clear()

        for row, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            for at in range(0, max(1, len(data)), SLAB):  # a slab holds whole chunks of a long text
                piece = data[at: at + SLAB + WIDTH - 1]
                held.append((row, piece))
                size += len(piece)
                if size >= SLAB:
                    flush()
                    size = 0
        flush()
        if not texts:
            return np.zeros(0)
        peaks = np.maximum(np.concatenate(pooled) + self.bias, 0)
        return _sigmoid(_summary(peaks, np.concatenate(owner)) @ self.out + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _joined(held: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pieces in one array, zero bytes after each; where its chunks start; whose they are.

    The zero bytes between two pieces form a chunk of nobody's (-1), as filters there see both."""
    starts, rows, parts, at = [], [], [], 0
    for row, piece in held:
        windows = max(1, len(piece) - WIDTH + 1)
        own = range(at, at + windows, CHUNK)
        starts.extend(own)
        rows.extend([row] * len(own))
        starts.append(at + len(piece) + 1)
        rows.append(-1)
        parts.append(piece + bytes(2 * WIDTH))
        at += len(piece) + 2 * WIDTH
    return np.frombuffer(b"".join(parts), np.uint8), np.array(starts), np.array(rows)


def _responses(data: np.ndarray, starts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    """Each filter's strongest response in each chunk."""
    two = data[:-1].astype(np.uint16) << 8 | data[1:]
    n = len(data) - WIDTH + 1
    total = tables[0][two[:n]]
    for k, table in enumerate(tables[1:], 1):
        total += table[two[2 * k: 2 * k + n]]
    return np.maximum.reduceat(total, starts, axis=0)


def _summary(peaks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean and maximum over each document's chunks; ``rows`` ascends and misses no document."""
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    counts = np.diff(np.append(first, len(rows)))
    return np.hstack([np.add.reduceat(peaks, first, axis=0) / counts[:, None],
                      np.maximum.reduceat(peaks, first, axis=0)])


def fit(sample: list[tuple[str, int]], filters: int = 8, epochs: int = 16, seed: int = 7) -> ByteNet:
    """Train the network by gradient descent (Adam) on (text, label) pairs.

    Each label weighs the same in total, tempered by its square root so that scores
    stay near frequencies. Without examples of both labels, every score is the share
    of good ones, or 1 when there are none at all.
    """
    rng = np.random.default_rng(seed)
    net = ByteNet(rng.normal(0, 0.1, (WIDTH, 256, filters)).astype(np.float32),
                  np.zeros(filters, np.float32), rng.normal(0, 0.1, 2 * filters).astype(np.float32), 0.0)
    labels = np.array([y for _, y in sample], np.float32)
    if len(set(labels.tolist())) < 2:
        net.out[:] = 0
        net.shift = 30.0 if not len(labels) or labels[0] else -30.0
        return net
    chunks, rows = _training_chunks([x for x, _ in sample])
    first = np.searchsorted(rows, np.arange(len(labels) + 1))
    state = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in
             (("filters", net.filters), ("bias", net.bias), ("out", net.out), ("shift", np.zeros(1)))}
    step = 0
    share = labels.mean()
    weight = np.where(labels == 1, (0.5 / share) ** 0.5, (0.5 / (1 - share)) ** 0.5)
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        rate = 0.02 * (1 - epoch / epochs)
        for at in range(0, len(order), 64):
            docs = np.sort(order[at: at + 64])
            own = np.concatenate([np.arange(first[d], first[d + 1]) for d in docs])
            grads = _gradients(net, chunks[own], np.repeat(np.arange(len(docs)), np.diff(first)[docs]),
                               labels[docs], weight[docs])
            step += 1
            for name, grad in grads.items():
                m, v = state[name]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                move = rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
                setattr(net, name, getattr(net, name) - (float(move[0]) if name == "shift" else move))
    return net


def _training_chunks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of each text, zero-padded to one length, and their text's number."""
    width, out, rows = CHUNK + WIDTH - 1, [], []
    for row, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        for at in range(0, max(1, len(data) - WIDTH + 1), CHUNK):
            out.append(data[at: at + width].ljust(width, b"\0"))
            rows.append(row)
    return np.frombuffer(b"".join(out), np.uint8).reshape(-1, width), np.array(rows)


def _gradients(net: ByteNet, chunks: np.ndarray, rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict:
    n = len(chunks)
    tables, best, peaks = net.pairs(), [], []
    for at in range(0, n, 256):  # long texts have many chunks
        some = chunks[at: at + 256]
        total = sum(table[some[:, 2 * k: 2 * k + CHUNK].astype(np.uint16) << 8 | some[:, 2 * k + 1: 2 * k + 1 + CHUNK]]
                    for k, table in enumerate(tables))
        best.append(total.argmax(axis=1))
        peaks.append(np.take_along_axis(total, best[-1][:, None], axis=1)[:, 0])
    best, peaks = np.concatenate(best), np.concatenate(peaks) + net.bias
    live = peaks > 0
    peaks = np.maximum(peaks, 0)
    features = _summary(peaks, rows)
    error = (_sigmoid(features @ net.out + net.shift) - labels) * weight / len(labels)
    half = len(net.bias)
    counts = np.bincount(rows)
    back = error[rows, None] * (net.out[:half] / counts[rows, None]
                                + net.out[half:] * (peaks == features[rows, half:])) * live
    grad = np.zeros_like(net.filters)
    which = np.arange(half)[None].repeat(n, 0)
    for j in range(WIDTH):
        np.add.at(grad[j], (chunks[np.arange(n)[:, None], best + j], which), back)
    return {"filters": grad, "bias": back.sum(0), "out": features.T @ error + 1e-4 * net.out, "shift": np.array([error.sum()])}


def with_quality(docs: DataFrame, net: ByteNet, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the network's probability of good quality.

    Null and empty texts get the score of an empty document; repeated rows get equal
    scores; an existing column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return docs.withColumn(score, judge(F.col(text)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ByteNet:
    """Fit the network on at most ``rows`` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "quality", fold("doc_id", 5) != 0, rows))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    ``held_out`` documents (fold 0 of 5) were never trained on; a null id is never held out.
    """
    docs = documents(spark, tables_dir)
    net = train(docs, read_source(spark, tables_dir, "labels"))
    return (with_quality(docs.select("doc_id", "text"), net)
            .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))
