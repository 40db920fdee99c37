"""Texts cut into the pieces that a byte-pair vocabulary encodes one by one.

Both supported vocabularies cut a text by character class before they merge, so
equal pieces always give equal ids. Cutting works on arrays of code points; only
distinct pieces are then encoded, and each text's ids are gathered from theirs.
"""

from __future__ import annotations

import functools
import itertools
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex

#: Characters of text cut at once; a longer text is a chunk of its own.
CHUNK_CHARS = 2_000_000
#: Distinct pieces whose ids a task keeps for later texts before it starts afresh.
KEPT_PIECES = 400_000

WHITE, LETTER, NUMBER, OTHER, SPECIAL, END = range(6)
#: Surrogates never occur in valid text: one stands for each special token, one for the end of a text.
_FIRST_SPECIAL, _END = 0xD800, 0xDFFF
_APOSTROPHE = 39
_ONE, _TWO = [ord(x) for x in "stmd"], [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]


@functools.cache
def _classes() -> np.ndarray:
    """The class of each code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + " " * 2048 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, kind in ((r"\s+", WHITE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for found in regex.finditer(pattern, every):
            classes[found.start() : found.end()] = kind
    classes[0xD800:0xE000] = SPECIAL
    classes[_END] = END
    return classes


_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = []


def _places(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, kept for the next chunk."""
    if not _powers or len(_powers[0]) < n:
        steps = np.ones((2, max(n, CHUNK_CHARS + CHUNK_CHARS // 8)), np.uint64)
        steps[:, 1:] = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
        _powers[:] = np.multiply.accumulate(steps, axis=1)
    return [x[:n] for x in _powers]


def _alphabet() -> np.ndarray:
    """The character that stands for each byte: itself if visible, else one from 256 on."""
    shown = np.arange(256, dtype="<u2")
    hidden = [*range(33), *range(127, 161), 173]
    shown[hidden] = np.arange(256, 256 + len(hidden))
    return shown


_SHOWN = _alphabet()


def letters(pieces: list[str]) -> list[str]:
    """Pieces in the alphabet of byte-level vocabularies, one visible character per byte."""
    coded = [x.encode() for x in pieces]
    shown = _SHOWN[np.frombuffer(b"".join(coded), np.uint8)].tobytes().decode("utf-16-le")
    ends = list(itertools.accumulate(map(len, coded)))
    return [shown[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def _contractions(points: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> None:
    """'s, 't, 'm, 'd, 're, 've and 'll are pieces of their own, apart from letters that follow."""
    quote = np.flatnonzero((points[:-3] == _APOSTROPHE) & starts[:-3] & (classes[1:-2] == LETTER))
    one = quote[np.isin(points[quote + 1], _ONE)]
    two = [quote[(points[quote + 1] == a) & (points[quote + 2] == b)] for a, b in _TWO]
    for found, length in ((one, 2), *((x, 3) for x in two)):
        starts[found + 1] = False
        after = found + length
        starts[after[classes[after] == LETTER]] = True


def cut_bytes(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Piece starts where a space belongs to the word after it and longer white space stands alone."""
    starts = np.ones(len(points), bool)
    np.not_equal(classes[1:], classes[:-1], out=starts[1:])
    starts |= classes >= SPECIAL
    last = np.flatnonzero((classes[:-1] == WHITE) & (classes[1:] != WHITE) & (classes[1:] < SPECIAL))
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    _contractions(points, classes, starts)
    return starts


def cut_words(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Piece starts where white space only separates and every digit stands alone."""
    starts = np.ones(len(points), bool)
    np.not_equal(classes[1:], classes[:-1], out=starts[1:])
    starts |= (classes >= SPECIAL) | (classes == NUMBER)
    _contractions(points, classes, starts)
    return starts


def fold(text: str) -> str:
    """Canonical composition, then lower case character by character."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class Encoder:
    """Ids of whole texts from the ids of their distinct pieces.

    ``encode`` turns a list of distinct pieces into a list of id arrays;
    ``special`` maps the strings that a text may hold for special tokens to
    their ids; ``white`` says whether white space is encoded or dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list], special: dict[str, int], cut: Callable, prepare: Callable[[str], str] | None = None, white: bool = True):
        self.encode, self.special, self.cut, self.prepare, self.white = encode, special, cut, prepare, white
        self.known: dict[int, bytes] = {}

    def _marked(self, text: str | None) -> str:
        text = text or ""
        for place, name in enumerate(self.special):
            if name in text:
                text = text.replace(name, chr(_FIRST_SPECIAL + place))
        return self.prepare(text) if self.prepare else text

    def _chunk(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start (and the end)."""
        joined = chr(_END).join(texts) + chr(_END)
        points = np.frombuffer((joined + "\0\0\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = _classes()[points]
        starts = np.flatnonzero(self.cut(points, classes)[:-3])
        ends = np.append(starts[1:], len(points) - 3)
        powers, inverse = _places(len(points))
        total = np.zeros(len(points) + 1, np.uint64)
        # Plus one, so that NUL counts too and pieces of different lengths differ.
        np.cumsum((points + np.uint32(1)) * powers, out=total[1:])
        kinds = classes[starts]
        wanted = (kinds != END) if self.white else (kinds != END) & (kinds != WHITE)
        hashes = ((total[ends] - total[starts]) * inverse[starts])[wanted]
        codes, distinct = pd.factorize(hashes)
        first = np.empty(len(distinct), np.intp)
        first[codes[::-1]] = np.flatnonzero(wanted)[::-1]
        keys = distinct.tolist()
        if len(self.known) > KEPT_PIECES:
            self.known.clear()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        strings = [joined[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)]
        ids_of_special = list(self.special.values())
        plain = []
        for i, x in zip(new, strings, strict=True):
            if "\ud800" <= x[0] < "\udfff":
                self.known[keys[i]] = array("I", [ids_of_special[ord(x[0]) - _FIRST_SPECIAL]]).tobytes()
            else:
                plain.append((i, x))
        for (i, _), ids in zip(plain, self.encode([x for _, x in plain]), strict=True):
            self.known[keys[i]] = array("I", ids).tobytes()
        each = [self.known[key] for key in keys]
        lengths = np.fromiter(map(len, each), np.intp, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        begin = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        after = np.cumsum(counts)
        ids = flat[np.arange(after[-1] if len(after) else 0) + np.repeat(begin[codes] - (after - counts), counts)]
        before = np.concatenate([[0], after])
        pieces_before = np.concatenate([[0], np.cumsum(wanted)])
        ending = np.flatnonzero(kinds == END)
        return ids, np.concatenate([[0], before[pieces_before[ending]]])

    def texts(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; a null is empty."""
        batch, size = [], 0
        for text in texts:
            batch.append(self._marked(text))
            size += len(batch[-1])
            if size >= CHUNK_CHARS:
                yield from self._split(batch)
                batch, size = [], 0
        if batch:
            yield from self._split(batch)

    def _split(self, batch: list[str]) -> Iterator[np.ndarray]:
        ids, starts = self._chunk(batch)
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            yield ids[a:b]


@functools.cache
def byte_level(path: str) -> Encoder:
    """An encoder for a byte-level vocabulary file of the ``tokenizers`` library, kept per process."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}
    tokenize = tokenizer.model.tokenize
    return Encoder(lambda pieces: [[token.id for token in tokenize(x)] for x in letters(pieces)], special, cut_bytes)
