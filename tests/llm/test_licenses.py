"""The license rules against plain searches, on small made-up texts with odd ones."""

import random
import re

import pytest

from tidemark.llm import license_rules, licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.mark.parametrize(("text", "labels"), [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0,gpl"),
    ("GNU Lesser General Public License v2.1", "LGPL-2.1"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0,cc-by"),
    ("Creative Commons Attribution-ShareAlike 3.0 Unported", "CC-BY-SA-3.0"),
    ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ("see https://opensource.org/licenses/MIT or the BSD 3-Clause License", "BSD-3-Clause,MIT"),
    ("GPLv3", "GPL-3.0"),
    ("THE MIT LICENSE / the Apache License", "Apache,MIT,apache,mit"),
    ("no license at all, by permission", ""),
    ("mitlicense, mit licenses, é mit licenseé", ""),
])
def test_labels(text, labels):
    assert ",".join(sorted({x[0] for x in licenses.matches(licenses.words(text))})) == labels


def test_every_rule_matches_only_texts_with_one_of_its_keywords():
    """Each way to write a name or a passage holds a keyword of its rule, so the prefilter loses nothing."""
    passages = [x.split(maxsplit=2) for x in license_rules.PASSAGES.strip().splitlines()]
    names = [(label, keywords, name) for label, keywords, name, _ in license_rules._names()]
    for label, keywords, expression in [*passages, *names]:
        for way in re.split(r"\|(?![^(]*\))", expression):
            assert any(re.search(rf"\b{x}\b", way) for x in keywords.split()), (label, way)


def test_contained_matches_are_dropped_in_order():
    rng = random.Random(5)
    for _ in range(2000):
        spans = [(a, a + rng.randint(1, 9)) for a in (rng.randint(0, 20) for _ in range(rng.randint(0, 12)))]
        kept = [i for i, (a, b) in enumerate(spans) if not any(c <= a and b <= d for c, d in spans[:i])]
        assert licenses.resolved(spans) == kept, spans


def plain_summary(text):
    """Places and labels of the phrases, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_summary_matches_a_plain_search(spark):
    rng = random.Random(6)
    parts = ["GNU General", "general public", "Public License", "apache", "license", "CC", "by", "MIT", "-", "é", "1", "\n", "x_y", "\0"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(500)]
    texts += [None, "", " -- ", "mit license " * 20_000, "cc by cc by", "ＭＩＴ license"]
    rows = spark.createDataFrame([(i, x, 1, "clash") for i, x in enumerate(texts)], "doc_id long, text string, n_words int, matches string")
    found = {r.doc_id: r for r in licenses.summary(licenses.scan(rows)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_summary(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert licenses.scan(rows.union(rows)).count() == 2 * len(texts)
    assert licenses.scan(rows.limit(0)).count() == 0
