"""Personal identifiers in texts, written plainly or disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it is.
Disguised ones are found in a normalised copy: a transducer maps look-alike letters to ASCII,
drops invisible characters, turns spelled digits into digits and "(at)", "[dot]" and the like
into "@" and ".". It records which source characters each piece of output came from, so a
span found in the copy is mapped back to the exact source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm import tables

KINDS = ("email", "ip", "card", "phone")

_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters and signs that look like an ASCII character, by that character.
LOOKALIKES = {
    "a": "аα", "b": "Ь", "c": "сϲ", "d": "ԁ", "e": "еє", "g": "ɡ", "h": "һ", "i": "іιı", "j": "јϳ",
    "k": "κ", "l": "ӏ", "m": "м", "n": "ո", "o": "оοօ", "p": "рρ", "q": "ԛ", "s": "ѕ", "t": "т",
    "u": "υս", "v": "ν", "w": "ԝ", "x": "хχ", "y": "у", "z": "ᴢ",
    "A": "АΑ", "B": "ВΒ", "C": "СϹ", "E": "ЕΕ", "H": "НΗ", "I": "ІΙ", "J": "Ј", "K": "КΚ", "M": "МΜ",
    "N": "Ν", "O": "ОΟ", "P": "РΡ", "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "ҮΥ", "Z": "Ζ",
    ".": "․。｡·∙", "-": "‐‑‒–—−", "@": "﹫", "+": "﹢", " ": "    ",
}
_TO_ASCII = {ord(x): k for k, xs in LOOKALIKES.items() for x in xs}
_TO_ASCII |= {0xFF01 + i: chr(0x21 + i) for i in range(94)}  # full-width forms
_TO_ASCII |= {start + i: str(i) for start in (0x660, 0x6F0, 0x966) for i in range(10)}  # digits of other scripts
_LOOKALIKE = re.compile("[" + "".join(re.escape(chr(c)) for c in _TO_ASCII) + "]")

#: Words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = [
    "zero null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve",
]
_SPOKEN = {w: str(i) for i, ws in enumerate(DIGIT_WORDS) for w in ws.split()}
_SPOKEN |= {"dot": ".", "punkt": ".", "point": ".", "punto": ".", "plus": "+"}
_TOKEN = "(?:" + "|".join(sorted(_SPOKEN, key=len, reverse=True)) + r"|[0-9]{1,4})(?!\w)"
_PLAIN_DOMAIN = r"(?:[a-z0-9-]++\.)+[a-z]{2,}+(?![a-z0-9-])"
#: A domain with a disguised dot, perhaps after plain ones.
_SPELLED_DOMAIN = (r"[a-z0-9-]++(?:\.[a-z0-9-]++)*+"
                   r"(?:[ \t]+dot[ \t]+|[ \t]*[(\[{][ \t]*(?:dot|\.)[ \t]*[)\]}][ \t]*)[a-z]")
#: Blanks before a bracketed sign. A run of blanks is tried once, at its start, so that long runs
#: take linear time; a sign right behind another one has none left.
_BLANKS = r"(?:(?<![ \t])[ \t]++)?+"
_PIECE = re.compile(
    r"(?P<hidden>[­​-‏⁠﻿]+)"
    rf"|(?P<at>{_BLANKS}"
    r"(?:\([ \t]*(?:at|@)[ \t]*\)|\[[ \t]*(?:at|@)[ \t]*\]|\{[ \t]*(?:at|@)[ \t]*\})[ \t]*"
    rf"|(?<![ \t])[ \t]++(?:at[ \t]++(?:(?!(?:an?|the|this|that|my|your|his|her|its|our|their)[ \t])(?={_SPELLED_DOMAIN})"
    rf"|(?P<bare>(?={_PLAIN_DOMAIN})))|@[ \t]++(?={_PLAIN_DOMAIN}|{_SPELLED_DOMAIN})))"
    rf"|(?P<dot>{_BLANKS}"
    r"(?:\([ \t]*(?:dot|\.)[ \t]*\)|\[[ \t]*(?:dot|\.)[ \t]*\]|\{[ \t]*(?:dot|\.)[ \t]*\})[ \t]*"
    r"|(?<![ \t])[ \t]++dot[ \t]++(?=[a-z0-9]))"
    rf"|(?P<spoken>(?<!\w){_TOKEN}(?:[ \t,-]{{1,2}}{_TOKEN})+)",
    re.IGNORECASE)
_WORD = re.compile(r"\w+")
_LONGEST_LOCAL = 64
#: A last word that is a mailbox rather than prose: it holds a dot, digit or underscore, and is
#: no number, time of day or ordinal.
_MAILBOX = re.compile(r"(?<![\w.%+-])(?![0-9.]*(?:[ap]m|st|nd|rd|th)?\Z)(?=[a-z%+-]*[0-9._])[a-z0-9._%+-]*[a-z0-9_]\Z",
                      re.IGNORECASE | re.ASCII)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _digits(text: str) -> str:
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Anchored at "@" and read backwards from there: one pass, however long a run of letters is.
    free = 0
    for m in _AT_DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            free = m.end()
            yield start, free


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by start and then kind."""
    found = []
    if "@" in text:
        found += [Span(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(Span(m.start(), 2, m.end()))
    if "+" in text:
        found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


class Normalised(NamedTuple):
    """Rewritten text; piece i starts at ``begins[i]`` and came from source characters
    ``sources[i]``; ``copied[i]`` says whether it has one character for each of them."""

    text: str
    begins: list[int]
    sources: list[tuple[int, int]]
    copied: list[bool]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        first = self.sources[i][0] + (start - self.begins[i] if self.copied[i] else 0)
        last = self.sources[j][0] + end - self.begins[j] if self.copied[j] else self.sources[j][1]
        return first, last


def normalise(text: str) -> Normalised | None:
    """Undo disguises; None if the text has none."""
    plain = text if text.isascii() or not _LOOKALIKE.search(text) else text.translate(_TO_ASCII)
    out: list[str] = []
    begins: list[int] = []
    sources: list[tuple[int, int]] = []
    copied: list[bool] = []
    size = done = 0

    def put(piece: str, start: int, end: int, same: bool) -> None:
        nonlocal size
        if piece:
            out.append(piece)
            begins.append(size)
            sources.append((start, end))
            copied.append(same)
            size += len(piece)

    for m in _PIECE.finditer(plain):
        put(plain[done:m.start()], done, m.start(), True)
        done = m.start()
        # A mailbox may itself have had a dot undone, so its last pieces count together.
        if m["bare"] is not None and not _MAILBOX.search("".join(x[-_LONGEST_LOCAL:] for x in out[-3:])):
            continue
        if m.lastgroup == "spoken":
            for w in _WORD.finditer(plain, m.start(), m.end()):
                put(_SPOKEN.get(w[0].lower(), w[0]), w.start(), w.end(), False)
        else:
            put({"hidden": "", "at": "@", "dot": "."}[m.lastgroup], m.start(), m.end(), False)
        done = m.end()
    if done == 0 and plain is text:
        return None
    put(plain[done:], done, len(plain), True)
    return Normalised("".join(out), begins, sources, copied)


def disguised_spans(text: str, plain: Iterable[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, in source characters."""
    copy = normalise(text)
    if copy is None:
        return []
    taken, found = sorted((s.start, s.end) for s in plain), []
    for s in plain_spans(copy.text):
        start, end = copy.source_span(s.start, s.end)
        near = bisect_right(taken, (end,)) - 1
        free = not any(b > start for _, b in taken[max(0, near - len(KINDS)):near + 1])
        if free and text[start:end] != copy.text[s.start:s.end]:
            found.append(Span(start, s.kind, end))
    return found


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("plain", T.BooleanType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("plain", pa.bool_())]))


def _all_spans(text: str | None) -> list[tuple[Span, bool]]:
    if not text:
        return []
    plain = plain_spans(text)
    return sorted([(s, True) for s in plain] + [(s, False) for s in disguised_spans(text, plain)])


@F.arrow_udf(SPANS)
def _find(texts: pa.Array) -> pa.Array:
    rows = ([{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "plain": p} for s, p in _all_spans(t.as_py())]
            for t in texts)
    return pa.array(rows, _ARROW_SPANS)


def identifier_spans(text: Column | str) -> Column:
    """Identifiers of a text by start and kind: array of (kind, start, end, plain).

    Positions count characters (code points), ``end`` is exclusive, and ``plain`` tells those
    written openly from disguised ones. Null and empty texts have none.
    """
    return _find(text)


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    out, done = [], 0
    for s, _ in _all_spans(text):
        if s.start >= done:
            out += [text[done:s.start], f"<{KINDS[s.kind]}>"]
        done = max(done, s.end)
    return "".join(out) + text[done:] if out else text


@F.arrow_udf(T.StringType())
def _mask(texts: pa.Array) -> pa.Array:
    return pa.array((None if (t := x.as_py()) is None else mask(t) for x in texts), pa.string())


def masked_text(text: Column | str) -> Column:
    """The text with identifiers masked; a null text stays null."""
    return _mask(text)


def identifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal identifiers in every document."""
    found = tables.documents(spark, folder).select("doc_id", identifier_spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    plain = F.filter("found", lambda s: s["plain"])
    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
