"""Personal data in whole texts, plain or disguised, with exact positions.

Plain identifiers are found in the text itself. Then transducers rewrite what
disguises them: look-alike letters and digits, spelled digits, and "at" and "dot" in
words or brackets. Each rewrite records which source characters it replaced, so that
identifiers found in the rewritten text map back to their place in the source.
"""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def _part(digits: str) -> int:
    """Value of one part of an address; parts of any length are read, those above 255 only as too large."""
    return int((digits.lstrip("0") or "0")[:4])


def identifiers(text: str) -> list[Span]:
    """Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers, by start, then kind."""
    found = list(_emails(text))
    found += [("ip", *x.span()) for x in _IP.finditer(text) if all(_part(y) < 256 for y in x[0].split("."))]
    found += [("card", *x.span()) for x in _CARD.finditer(text) if 12 <= len(y := _digits(x[0])) <= 19 and _luhn(y)]
    if "+" in text:
        found += [("phone", *x.span()) for x in _PHONE.finditer(text) if 9 <= len(_digits(x[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _lookalikes() -> dict[int, str]:
    """Letters of other scripts that look Latin, full-width forms, and decimal digits of all scripts."""
    table = {ord(a): b for a, b in zip("аеорсхуіјѕԁһԛԝАВЕКМНОРСТХУІЈЅοανΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcxyijsdhqwABEKMHOPCTXYIJSoavABEZHIKMNOPTYX", strict=True)}
    table |= {0xFEE0 + x: chr(x) for x in range(33, 127)}
    table |= {x: str(unicodedata.decimal(chr(x))) for x in range(128, sys.maxunicode + 1) if unicodedata.decimal(chr(x), None) is not None}
    return table


_LOOKALIKES = _lookalikes()
_LOOKALIKE = frozenset(map(chr, _LOOKALIKES))

#: Words for 0 to 9 in English, German, French and Spanish.
_NUMBERS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_VALUES = {word: str(value) for words in _NUMBERS for value, word in enumerate(words.split())}
_NUMBER = "(?:" + "|".join(sorted(_VALUES, key=len, reverse=True)) + ")"
_NUMBER_WORD = re.compile(rf"\b(?:(plus) +(?={_NUMBER}\b)|({_NUMBER})\b(?:[ -]+(?={_NUMBER}\b))?)")
#: What makes a number word a digit: a digit, another number word, "plus" or "dot" right before or after it.
_DIGIT_BEFORE = re.compile(rf"(?:[0-9+]|\b(?:plus|dot|{_NUMBER}))[ .()-]*$")
_DIGIT_AFTER = re.compile(rf"[ .()-]*(?:[0-9]|(?:dot|{_NUMBER})\b)")
_BRACKETED = re.compile(r" ?[\[({<] ?(?:(at|@)|dot|\.) ?[\])}>] ?", re.IGNORECASE)
#: A spoken "at" needs a domain with a label that starts with a letter: "at 10.30" is a time.
_SPOKEN = re.compile(r"(?<=[A-Za-z0-9]) (?:(at) (?!www\b)(?=(?:[A-Za-z0-9-]+(?: dot |\.))+[A-Za-z])|dot (?=[A-Za-z0-9]))", re.IGNORECASE)
#: What stands before "at" and the name of a site, not of a mail server: a noun with its article, or one of these words.
_SITE = re.compile(
    r"\b(?:(?:the|an?|our|your|my|his|her|their|its|this|that|these|those|all|more|some) [a-z0-9-]+"
    r"|us|me|it|him|her|them|you|up|out|here|more|online|available|hosted|found|published|live|free|look|details|information|docs|documentation|page|site|website)$"
)


def _spelled(found: re.Match) -> str | None:
    """The digit that a number word stands for, if its neighbours show that it is one."""
    text, start = found.string, found.start()
    if found[1]:
        return "+"
    if _DIGIT_AFTER.match(text, found.end(2)) or _DIGIT_BEFORE.search(text[max(0, start - 12) : start]):
        return _VALUES[found[2]]
    return None


def _spoken(found: re.Match) -> str | None:
    """The sign that a spoken "at" or "dot" stands for; none for "the docs at" a site."""
    if not found[1]:
        return "."
    return None if _SITE.search(found.string[max(0, found.start() - 40) : found.start()].lower()) else "@"


class Rewrite:
    """A text after a transducer, with the way back to the text before it.

    ``replace`` returns what a match becomes, or None to leave it. With ``lower``, a
    copy of the text in lower case, matches are looked for there.
    """

    def __init__(self, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str | None], lower: str | None = None):
        parts, self.starts, self.ends, self.sources = [], [], [], []
        done = length = 0
        for found in pattern.finditer(text if lower is None else lower):
            new = replace(found)
            if new is None:
                continue
            length += found.start() - done
            self.starts.append(length)
            length += len(new)
            self.ends.append(length)
            self.sources.append(found.span())
            parts += [text[done : found.start()], new]
            done = found.end()
        self.text = "".join([*parts, text[done:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The characters before the rewrite that a span of the new text came from."""
        i, j = bisect_right(self.starts, start) - 1, bisect_left(self.ends, end)
        if i >= 0:
            start = self.sources[i][0] if start < self.ends[i] else start - self.ends[i] + self.sources[i][1]
        if j < len(self.starts) and self.starts[j] < end:
            end = self.sources[j][1]
        elif j:
            end += self.sources[j - 1][1] - self.ends[j - 1]
        return start, end


def disguised(text: str) -> list[Span]:
    """Identifiers that show only after the disguises are undone, at their place in ``text``."""
    plain = text if text.isascii() or _LOOKALIKE.isdisjoint(set(text)) else text.translate(_LOOKALIKES)
    steps: list[Rewrite] = []
    # U+0130 alone becomes two characters in lower case.
    for pattern, replace in ((_NUMBER_WORD, _spelled), (_BRACKETED, lambda x: "@" if x[1] else "."), (_SPOKEN, _spoken)):
        before = steps[-1].text if steps else plain
        step = Rewrite(before, pattern, replace, before.replace("\u0130", "i").lower() if pattern is _NUMBER_WORD else None)
        if step.sources:
            steps.append(step)
    if not steps and plain is text:
        return []
    found = []
    for kind, start, end in identifiers(steps[-1].text if steps else plain):
        for step in reversed(steps):
            start, end = step.source(start, end)
        found.append((kind, start, end))
    return found


def spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain identifiers, and those together with disguised ones that overlap none of them."""
    base = identifiers(text)
    added = [x for x in disguised(text) if not any(x[1] < end and start < x[2] for _, start, end in base)]
    return base, sorted(base + added, key=lambda x: (x[1], KINDS.index(x[0]))) if added else base


def mask(text: str, found: list[Span]) -> str:
    """``text`` with a label such as ``[EMAIL]`` in place of each identifier; overlapping ones share the first's label."""
    parts, done = [], 0
    for kind, start, end in found:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def joined(found: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = [spans(x.as_py() or "") for x in batch.column(1)]
        counts = [pa.array([sum(x[0] == kind for x in base) for base, _ in both], pa.int64()) for kind in KINDS]
        digests = [hashlib.sha256(joined(base).encode()).hexdigest() for base, _ in both]
        yield pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([joined(x) for _, x in both], pa.string())], ["doc_id", *(f"n_{x}" for x in KINDS), "base_sha256", "spans"])


def find(documents: DataFrame) -> DataFrame:
    """Where each whole ``text`` holds personal data.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the plain identifiers, and
    ``base_sha256`` is a digest of their spans. ``spans`` lists all, disguised ones too, as
    ``kind:start:end`` in characters, end exclusive, joined by commas. A null text has none.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, f"doc_id long, {', '.join(f'n_{x} long' for x in KINDS)}, base_sha256 string, spans string")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        texts = [None if x is None else mask(x, spans(x)[1]) for x in (y.as_py() for y in batch.column(place))]
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def masked(documents: DataFrame) -> DataFrame:
    """``documents`` with every identifier in ``text`` replaced by its label; nulls and other columns stay."""
    return documents.mapInArrow(_mask, documents.schema)
