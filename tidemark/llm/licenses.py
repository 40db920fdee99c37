"""License notices, names and texts in documents, by ordered signature rules.

A text becomes its words, which also decide which rules can match at all: each rule names
words without which it cannot. The rules that are left read the text in order of priority. A
match that lies within one of an earlier rule says nothing new and is dropped, so that
"GNU General Public License, version 3" is one license and not two.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_rules import Rule, rules

#: Phrases whose every occurrence counts, whatever other rules say about the same words.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PHRASE_STRENGTH = 0.5

_FOLDED = bytes(x + 32 if 65 <= x <= 90 else x if x > 127 or 48 <= x <= 57 or 97 <= x <= 122 else 32 for x in range(256))
_PHRASES = [(re.compile(f"(?<= ){phrase}(?= )".encode()), label) for phrase, label in PHRASES.items()]

Match = tuple[str, int, int, float, bool]


@cache
def _by_keyword() -> dict[bytes, list[tuple[int, Rule]]]:
    """The rules that each keyword lets through, with their priority."""
    found: dict[bytes, list[tuple[int, Rule]]] = {}
    for place, rule in enumerate(rules()):
        for word in rule.keywords:
            found.setdefault(word, []).append((place, rule))
    return found


def words(text: str) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8").translate(_FOLDED).split()


def resolved(matches: Iterable[tuple[int, int]]) -> list[int]:
    """Places of the matches (start, end) that lie within no earlier one.

    An earlier match holds another if it starts no later and ends no earlier. Of the earlier ones,
    only those that end after all that start before them matter; they are kept in order.
    """
    starts: list[int] = []
    ends: list[int] = []
    kept = []
    for i, (start, end) in enumerate(matches):
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        kept.append(i)
        first = bisect_left(starts, start)
        last = first
        while last < len(ends) and ends[last] <= end:
            last += 1
        starts[first:last], ends[first:last] = [start], [end]
    return kept


def matches(found: list[bytes]) -> list[Match]:
    """Label, first word, end, strength and whether it is a phrase of ``PHRASES``, for a text's words."""
    gates = _by_keyword()
    allowed = {place: rule for word in gates.keys() & set(found) for place, rule in gates[word]}
    if not allowed:
        return []
    text = b" " + b" ".join(found) + b" "
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    hits = [(rule.label, *x.span(), rule.strength) for _, rule in sorted(allowed.items()) for x in rule.pattern.finditer(text)]
    listed = [(*hits[i], False) for i in resolved((start, end) for _, start, end, _ in hits)]
    listed += [(label, *x.span(), PHRASE_STRENGTH, True) for pattern, label in _PHRASES for x in pattern.finditer(text)]
    edges = np.searchsorted(gaps, np.array([x[1:3] for x in listed], np.int64).reshape(-1, 2))
    return sorted((label, int(start) - 1, int(end), strength, phrase) for (label, _, _, strength, phrase), (start, end) in zip(listed, edges, strict=True))


_FOUND = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strength", pa.float64()), ("phrase", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, found = [], []
        for text in batch.column(1):
            own = words(text.as_py() or "")
            counts.append(len(own))
            found.append([dict(zip(("label", "start", "end", "strength", "phrase"), x, strict=True)) for x in matches(own)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, _FOUND)], ["doc_id", "n_words", "matches"])


def scan(documents: DataFrame) -> DataFrame:
    """The licenses that each whole ``text`` states, names or links to.

    Returns ``doc_id``, ``n_words`` and ``matches``: ``label``, the places of the first word and
    of the one after the last, ``strength`` (0 to 1) and ``phrase``, which is true for the phrases in ``PHRASES``;
    those are always listed, other matches only if they lie within none of a rule of higher priority. A null text has no
    words; repeated rows come out as often as they occur.
    """
    schema = "doc_id long, n_words long, matches array<struct<label:string,start:long,end:long,strength:double,phrase:boolean>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, schema)


def summary(scanned: DataFrame) -> DataFrame:
    """One line per document of ``scan``: places of phrases, labels, and the greatest strength as ``score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases alone.
    """
    phrases = F.filter("matches", lambda x: x["phrase"])

    def labels(found):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))))

    return scanned.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.strength"), F.lit(0.0)).alias("score"),
    )
