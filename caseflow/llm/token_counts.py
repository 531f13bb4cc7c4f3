"""Exact token counts at every prefix of a text, for truncation and budget questions.

The vocabulary is byte-pair encoding with word ends (``</w>``). Encoding has a structure
that dynamic programming can use: tokens stand beside each other in an encoding exactly
if no merge crosses the border of any two neighbours. A prefix of a word therefore ends in
the one vocabulary entry that is compatible with the last token of the shorter prefix
before it, and its count is that prefix's count plus one. One pass over a text gives the
count of every prefix, as if each had been encoded on its own; "how much of this text fits
into 2,048 tokens" is then a lookup.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents

VOCABULARY = "word_bpe_49k.json"
LIMIT = 2048  # tokens that a model reads at once
SLAB = 500_000  # code points whose counts are handed to Spark together
KNOWN_WORDS = 600_000  # words whose counts a worker remembers
END = "</w>"
# The vocabulary's split pattern. White space has no tokens; it is kept, one sign of it with the word it precedes, so that pieces cover the text.
PIECES = r"\s?(?:'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+)|\s+"
CONTRACTIONS = frozenset(["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"])


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Counts tokens at every prefix, by the vocabulary in ``definition`` (a JSON file's text)."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        vocabulary = spec["model"]["vocab"]
        self.inner = frozenset(t for t in vocabulary if not t.endswith(END))
        self.final = {t.removesuffix(END): t for t in vocabulary if t.endswith(END)}
        self.letters = byte_letters()
        self.pieces, self.blank = regex.compile(PIECES).findall, regex.compile(r"\s*").match
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile(f"({'|'.join(special)})").split if special else lambda text: [text]
        self.beside: defaultdict[str, dict[str, bool]] = defaultdict(dict)  # which tokens may follow a token
        self.known: dict[str, bytes] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stand at one edge of a token while it is merged together,
        each with the rank of the merge that takes it up."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _compatible(self, left: str, right: str) -> bool:
        """True if encoding ``left + right`` gives these two tokens again. Merges run by
        rank and from the left, so at equal rank a merge within ``left`` comes first."""
        starts = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in starts:
                rank = self.rank.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def _words(self, words: list[str]) -> Iterator[list[int]]:
        """For each of the sorted words, the tokens of its every prefix as a word of its own.

        Neighbours share their first letters, and with them the states of those prefixes.
        """
        inner, final, beside, compatible = self.inner, self.final, self.beside, self._compatible
        # Of each prefix: its last token and count without a word end, what may follow that token, and the count with a word end.
        before, last, count, follow, whole = "", [""], [0], [{}], [0]
        for word in words:
            plain = word.isascii() and word.isprintable()  # such letters stand for themselves
            symbols = word if plain else "".join([self.letters[b] for b in word.encode()])
            same = 0
            for a, b in zip(before, symbols):
                if a != b:
                    break
                same += 1
            del last[same + 1:], count[same + 1:], follow[same + 1:], whole[same + 1:]
            for end in range(same + 1, len(symbols) + 1):
                open_end = closed_end = None
                for start in range(end - 1, -1, -1):  # most tokens are short
                    token = symbols[start:end]
                    if open_end is None and token in inner:
                        fits = follow[start].get(token) if start else True
                        if fits is None:
                            fits = follow[start][token] = compatible(last[start], token)
                        if fits:
                            open_end, n = token, count[start] + 1
                            if closed_end is not None:
                                break
                    if closed_end is None and token in final:
                        token = final[token]
                        fits = follow[start].get(token) if start else True
                        if fits is None:
                            fits = follow[start][token] = compatible(last[start], token)
                        if fits:
                            closed_end = count[start] + 1
                            if open_end is not None:
                                break
                else:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                last.append(open_end)
                follow.append(beside[open_end])
                count.append(n)
                whole.append(closed_end)
            before = symbols
            if len(symbols) == len(word):
                yield whole[1:]
            else:
                yield [whole[k] for k in np.cumsum([len(c.encode()) for c in word])]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the counts at every prefix of new pieces, relative to their start."""
        blank = {p: self.blank(p).end() for p in pieces}
        words = sorted({p[blank[p]:] for p in pieces} - {""})
        found = {"": b""}
        for word, counts in zip(words, self._words(words)):
            if word in CONTRACTIONS:  # an unfinished one is an apostrophe and a word
                rest = next(self._words([word[1:]]))
                counts = [1, *(1 + n for n in rest[:-1]), counts[-1]]
            found[word] = array("i", counts).tobytes()
        self.known.update((p, bytes(4 * n) + found[p[n:]]) for p, n in blank.items())

    def _joined(self, pieces: list[str], text: str) -> np.ndarray:
        """Counts at every prefix of a text from those of its pieces."""
        if not pieces:
            return np.zeros(0, np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        relative = np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)
        totals = relative[np.cumsum(sizes) - 1]
        found = relative + np.repeat((np.cumsum(totals) - totals).astype(np.int32), sizes)
        if len(found) > len(text):  # in lower case the dotted capital I is two letters
            places = np.array([k for k, c in enumerate(text) if c == "İ"])
            found = np.delete(found, places + np.arange(len(places)))
        return found

    def _runs(self, text: str) -> list[str]:
        """The ordinary text before each special string, with all but that string's last
        letter, which alone makes it a token; then what follows the last one."""
        parts = self.special(text)
        return [unicodedata.normalize("NFC", own) + mark[:-1] for own, mark in zip(parts[::2], [*parts[1::2], ""])]

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the tokens of the first 1, 2, ... code points of ``composed(text)``."""
        runs = [self._runs(t) for t in texts]
        pieces = [[self.pieces(run.replace("Σ", "σ").lower()) for run in own] for own in runs]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.beside.clear()
        self._learn({p for own in pieces for run in own for p in run if p not in self.known})
        return [self._chain(text, own, split) for text, own, split in zip(texts, runs, pieces)]

    def _chain(self, text: str, runs: list[str], pieces: list[list[str]]) -> np.ndarray:
        found = [self._joined(split, run) for run, split in zip(runs, pieces)]
        if len(found) == 1:
            return found[0]
        base, out = 0, []
        for own, run, mark in zip(found, runs, [*self.special(text)[1::2], None]):
            out.append(own + base)
            if mark is not None:
                before = len(run) - len(mark) + 1
                base += (int(own[before - 1]) if before else 0) + 1
                out.append(np.array([base], np.int32))
        return np.concatenate(out)

    def composed(self, text: str) -> str:
        """The text whose code points ``counts`` goes by: in composed form (NFC), as the tokenizer reads it."""
        return "".join(part if k % 2 else unicodedata.normalize("NFC", part) for k, part in enumerate(self.special(text)))


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def prefix_counts(docs: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts of every prefix: ``key, n_bytes, counts``, one row per row of ``docs``.

    ``counts[k - 1]`` is the number of tokens of the first ``k`` code points, had they been
    encoded alone, without begin or end tokens; a special token's string in the text is that
    token. ``n_bytes`` is the text's length in UTF-8. A null or empty text has no counts and
    0 bytes; repeated and null keys are kept; other columns are not read, whatever their
    names. Counts can fall from one prefix to the next, when a letter completes a longer token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for batch in batches:
            slab = (batch["t"].str.len().cumsum() - 1) // SLAB
            for _, rows in batch.groupby(slab):
                texts = rows["t"].tolist()
                yield pd.DataFrame({key: rows["k"], "n_bytes": [len(t.encode()) for t in texts], "counts": counter.counts(texts)})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
            .mapInPandas(count, f"`{key}` {kind}, n_bytes long, counts array<int>"))


def token_total(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.when(F.size(counts) > 0, F.element_at(counts, -1)).otherwise(0).cast("long")


def fitting_length(counts: Column, budget: int) -> Column:
    """Code points of the longest prefix with at most ``budget`` tokens (0 if none)."""
    return F.coalesce(F.array_max(F.transform(counts, lambda n, k: F.when(n <= budget, k + 1).otherwise(0))), F.lit(0))


def truncated(docs: DataFrame, definition: str, budget: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text cut to its longest prefix with at most ``budget`` tokens: ``key, kept, n_tokens``.

    ``kept`` is in composed form (NFC) and ``n_tokens`` is its own count. A null text gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    @F.pandas_udf("kept string, n_tokens long")
    def cut(texts: pd.Series) -> pd.DataFrame:
        counter, kept, totals = _counter(shared.value), [], []
        for own in texts:
            counts = counter.counts([own])[0]
            fits = np.flatnonzero(counts <= budget)
            size = int(fits[-1]) + 1 if len(fits) else 0
            kept.append(counter.composed(own)[:size])
            totals.append(int(counts[size - 1]) if size else 0)
        return pd.DataFrame({"kept": kept, "n_tokens": totals})

    return docs.select(F.col(key), cut(F.coalesce(F.col(text), F.lit(""))).alias("cut")).select(key, "cut.kept", "cut.n_tokens")


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's 2,048 tokens.

    ``tokenizer_dir`` holds the vocabulary and defaults to the TOKENIZER_DIR variable.
    """
    definition = read_definition(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    total = token_total(F.col("counts"))
    return (prefix_counts(documents(spark, tables_dir), definition)
            .select("doc_id", "n_bytes", total.alias("n_tokens"), (total > LIMIT).alias("over_limit")))
