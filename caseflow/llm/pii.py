"""Personal data in plain sight and in disguise, with offsets into the original text.

Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers are found by
their patterns. Then three transducers undo disguises: look-alike and invisible
characters, digits spelled as words, and "(at)" or "dot" in place of the sign. Each
transducer keeps, for every character it writes, the stretch of source text that it
stands for, so an identifier found in the normalised text is reported where it really is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.common import documents, unused

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like the Latin letter or sign beside them.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXo"))
INVISIBLE = "­​‌‍⁠﻿"
SIGNS = {"。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-", " ": " ", " ": " ", " ": " "}
# Full-width forms U+FF01 to U+FF5E stand for the ASCII characters 0xFEE0 below them.
CHARACTERS = LOOKALIKES | SIGNS | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)} | dict.fromkeys(INVISIBLE, "")
ODD = re.compile("[" + re.escape("".join(CHARACTERS)) + "]")

# The digits 0 to 9 in words.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(k) for line in SPELLED for k, word in enumerate(line.split())} | {"oh": "0", "plus": "+"}
AT, DOT = r"(?:at|arroba|chez)", r"(?:dot|punkt|point|punto)"
NUMBER = rf"\b(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})\b"
NUMBER_PART = re.compile(rf"{NUMBER}|[0-9]+", re.I)
BETWEEN = rf"(?:[ ,-]{{1,2}}| {DOT} | ?[\[({{<] ?(?:{DOT}|\.) ?[\])}}>] ?|\.)"
NUMBER_RUN = re.compile(rf"(?:{NUMBER}|[0-9]++)(?:{BETWEEN}(?:{NUMBER}|[0-9]++))+", re.I)
BRACKETED = re.compile(rf" ?[\[({{<] ?(?:(?P<at>{AT}|@)|{DOT}|\.) ?[\])}}>] ?", re.I)
SPOKEN = re.compile(rf"(?<=[A-Za-z0-9]) (?P<at>{AT}) (?=[A-Za-z0-9-]+(?: {DOT} |\.)[A-Za-z0-9-])"
                    rf"|(?<=[A-Za-z0-9]) {DOT} (?=[A-Za-z0-9])", re.I)
# "at" is mostly an ordinary word. It is the sign where a spelled dot and an ending follow, or
# where a word such as "mail" or "ask" stands before the name and a written domain follows.
COMMON = "in|is|it|on|of|or|to|we|as|at|an|am|and|the|for|that|this|but|was|so|no|he|she|they|you|me|us|him|her|them|more|der|die|das|und|ist|de|la|el|en|et|es|un|que"
SPELLED_DOMAIN = re.compile(rf"(?:[a-z0-9-]+(?: (?:dot|punkt|punto) |\.))*[a-z0-9-]+ (?:dot|punkt|punto) (?!(?:{COMMON})\b)[a-z]{{2,}}\b", re.I)
WRITTEN_DOMAIN = re.compile(r"(?:[a-z0-9-]+\.)+[a-z]{2,}\b", re.I)
ADDRESSED = re.compile(rf"\b(?:e-?mails?|mailto|write|contact|ask|reach|address|adresse|schreib\w*|correo|courriel)"
                       rf"(?: is| to| an| a| à|:)* (?!(?:{COMMON}) ?$)[a-z0-9._%+-]+$", re.I)
DOT_WORDS = ("dot", "punkt", "point", "punto")
# Cheap signs, in lower-case text, that a transducer may have something to do.
HINT_AT = re.compile(rf" {AT} [a-z0-9-]+\.[a-z0-9-]")
HINT_BRACKET = re.compile(rf"[\[({{<] ?(?:{AT}|{DOT}|@|\.)")
HINT_DIGITS = re.compile(rf"{NUMBER}{BETWEEN}(?:{NUMBER}|[0-9])|[0-9]{BETWEEN}{NUMBER}")

Span = tuple[int, int]


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers written plainly: per kind, leftmost and not overlapping."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        found["email"] = _emails(text)
    if DIGIT.search(text):
        found["ip"] = [m.span() for m in ADDRESS.finditer(text)
                       if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        found["card"] = [m.span() for m in CARD.finditer(text) if _is_card(m[0])]
        if "+" in text:
            found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _emails(text: str) -> list[Span]:
    """Matches of local part, @ and dotted domain, in time linear in the text: what can
    stand before an @ is walked back from it, and never past an earlier one."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append((start, m.end()))
            free = m.end()
        at = text.find("@", at + 1)
    return out


def _is_card(number: str) -> bool:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = [int(c) for c in number if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(
        d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0


class Mapped:
    """A rewritten text that knows which stretch of the source each character stands for."""

    def __init__(self, text: str):
        self.text, self.start, self.end = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], str]) -> None:
        """Replace each match; what is written stands for the whole match."""
        parts, start, end, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            new = write(m)
            parts += [self.text[at:a], new]
            start += self.start[at:a] + [self.start[a]] * len(new)
            end += self.end[at:a] + [self.end[b - 1]] * len(new)
            at = b
        self.text = "".join(parts) + self.text[at:]
        self.start, self.end = start + self.start[at:], end + self.end[at:]

    def source(self, span: Span) -> Span:
        return self.start[span[0]], self.end[span[1] - 1]


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that show only once disguises are undone and that overlap no plain
    identifier of their kind, as spans of the original text."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    odd, low = not text.isascii() and ODD.search(text), text.lower()
    spoken = HINT_BRACKET.search(low) or any(f" {w} " in low for w in DOT_WORDS) or HINT_AT.search(low)
    spelled = HINT_DIGITS.search(low)
    if not (odd or spoken or spelled):
        return found
    # A number word beside an identifier may not belong to it, so the text is also read without them.
    for figures in (True, False) if spelled or odd else (False,):
        seen = Mapped(text)
        if odd:
            seen.rewrite(ODD, lambda m: CHARACTERS[m[0]])
        if figures:
            _write_digits(seen)
        if spoken or odd:
            seen.rewrite(BRACKETED, lambda m: "@" if m["at"] else ".")
            seen.rewrite(SPOKEN, _spoken_sign)
        if seen.text == text:
            continue
        for kind, spans in plain_spans(seen.text).items():
            for a, b in map(seen.source, spans):
                if all(b <= c or d <= a for c, d in plain[kind] + found[kind]):
                    found[kind].append((a, b))
    return found


def _spoken_sign(m: re.Match) -> str:
    """The sign that a spoken "at" or "dot" stands for, or the word itself."""
    if not m["at"]:
        return "."
    before = m.string[max(0, m.start() - 100): m.start()]
    meant = SPELLED_DOMAIN.match(m.string, m.end()) or WRITTEN_DOMAIN.match(m.string, m.end()) and ADDRESSED.search(before)
    return "@" if meant else m[0]


def _write_digits(seen: Mapped) -> None:
    """Spelled digits beside another digit become figures, without what stood between them."""
    text, parts, start, end, at = seen.text, [], [], [], 0

    def keep(a: int, b: int) -> None:
        parts.append(text[a:b])
        start.extend(seen.start[a:b])
        end.extend(seen.end[a:b])

    for run in NUMBER_RUN.finditer(text):
        before = None
        for m in NUMBER_PART.finditer(text, *run.span()):
            (a, b), digit = m.span(), DIGITS.get(m[0].lower())
            if not (before and (digit or before == "+") and not text[at:a].strip(" ,-")):
                keep(at, a)
            if digit:
                parts.append(digit)
                start.append(seen.start[a])
                end.append(seen.end[b - 1])
            else:
                keep(a, b)
            before, at = digit, b
    keep(at, len(text))
    seen.text, seen.start, seen.end = "".join(parts), start, end


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in sorted(spans[k]))


def find(text: str | None) -> tuple[str, str]:
    """The plain and all identifiers, each as ``kind:start:end`` joined by commas."""
    plain = plain_spans(text or "")
    more = disguised_spans(text or "", plain)
    base = _listed(plain)
    return base, _listed({k: plain[k] + more[k] for k in KINDS}) if any(more.values()) else base


def masked(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets, such as ``[EMAIL]``."""
    if not text or not (spans := find(text)[1]):
        return text
    out, at = [], 0
    for start, end, kind in sorted((int(a), int(b), k) for k, a, b in (s.split(":") for s in spans.split(","))):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def with_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``plain_spans`` and ``spans``: ``kind:start:end`` joined by commas, in
    code points of the text, end exclusive. A null or empty text has none."""
    @F.pandas_udf("plain string, every string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([find(t) for t in texts], columns=["plain", "every"], dtype=object)

    found = unused("found", docs)
    return (docs.withColumn(found, search(F.col(text)))
            .withColumns({"plain_spans": F.col(f"{found}.plain"), "spans": F.col(f"{found}.every")}).drop(found))


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with identifiers in the text replaced by their kind; null stays null."""
    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(masked, na_action="ignore")

    return docs.withColumn(text, clean(F.col(text)))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in every document: ``doc_id, n_email, n_ip, n_card, n_phone`` (plain
    ones), ``base_sha256`` (digest of the plain spans) and ``spans`` (all of them)."""
    found = with_identifiers(documents(spark, tables_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter(F.split("plain_spans", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(F.col("plain_spans").cast("binary"), 256).alias("base_sha256"), "spans")
