"""The hash tree and the periodic runs against plain versions, on small made-up rows with odd ones."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm import merkle, periodic, repair

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, index int, hash string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if x is None else f"{len(str(x).encode())}:{x}" for x in row])


def climbed(nodes):
    """All levels of a tree, from its leaves to its root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


@pytest.fixture(scope="module")
def rows():
    """Documents of eleven languages, one with many, one with a single document, and odd ones."""
    rng = random.Random(2)
    found = [(i, "web" if i % 3 else None, None if i % 11 == 0 else f"l{min(i % 40, 9)}", i, "é" * rng.randint(0, 9)) for i in range(700)]
    return [*found, (700, None, None, None, None), (701, "", "", 0, ""), (702, "x", "alone", 3, "long " * 9000)]


def test_manifest_matches_a_plain_tree(spark, rows):
    listed = spark.createDataFrame([(*x, 1, 2, "clash") for x in rows], SCHEMA).repartition(7)
    altered = {5: "changed", 700: "no longer null"}
    now = spark.createDataFrame([(*x[:4], altered.get(x[0], x[4]), 1, 2, "clash") for x in rows if x[0] != 9], SCHEMA)
    manifest = merkle.manifest(listed)
    found = {r.doc_id: r for r in manifest.check(now).collect()}
    languages = sorted({x[2] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = [[x for x in rows if x[2] == lang] for lang in languages]
    trees = [climbed([leaf(x) for x in docs]) for docs in own]
    top = climbed([x[-1][0] for x in trees])
    for k, docs in enumerate(own):
        for i, row in enumerate(docs):
            siblings = []
            for levels, place in ((trees[k], i), (top, k)):
                for level in levels[:-1]:
                    first = place // 8 * 8
                    siblings += level[first:place] + level[place + 1 : first + 8]
                    place //= 8
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf(row), trees[k][-1][0], top[-1][0], digest(*siblings))
            assert r.verified == (row[0] not in (5, 9, 700)) == (r.folded_root == r.root)
    assert found[9].folded_root is None
    assert {r.doc_id: len(r.steps) for r in manifest.proofs().collect()}[702] == len(top) - 1


def test_manifest_of_repeated_rows_and_of_none(spark):
    made = [(1, None, "a", None, "x", 0, 0, "")] * 3 + [(None, None, "a", None, "y", 0, 0, "")] * 2
    documents = spark.createDataFrame(made, SCHEMA)
    found = merkle.manifest(documents).check(documents).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    empty = documents.limit(0)
    assert merkle.manifest(empty).check(empty).count() == 0


def plain_runs(words, least, times):
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(least, times * period):
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted((start, period, end) for (start, end), period in found.items())


def made_sequence(rng):
    words = [rng.randrange(rng.choice([1, 2, 5, 20])) for _ in range(rng.randint(0, 90))]
    for _ in range(rng.randint(0, 3) if len(words) > 4 else 0):
        start, period = rng.randrange(len(words)), rng.randint(1, 12)
        for i in range(start, min(len(words), start + rng.randint(5, 60))):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_match_every_period_at_every_place():
    rng = random.Random(1)
    for _ in range(1500):
        words, least, times = made_sequence(rng), rng.choice([24, 6, 1]), rng.choice([3, 3, 4])
        found = [(s, p, e) for s, e, p in repair.periodic_runs(np.array(words, np.int64), least, times).tolist()]
        assert found == plain_runs(words, least, times), words


def test_grammar_gives_the_sequence_back_and_repeats_no_pair():
    rng = random.Random(3)
    for _ in range(500):
        words = made_sequence(rng)
        rest, rules = repair.pair_up(words, 20)

        def spelled(symbol, rules=rules):
            return [symbol] if symbol < 20 else [x for part in rules[symbol - 20] for x in spelled(part)]

        assert [x for symbol in rest for x in spelled(symbol)] == words
        pairs = list(zip(rest, rest[1:], strict=False))
        assert all(x not in pairs[i + 2 :] for i, x in enumerate(pairs))


def test_runs_of_texts(spark):
    """Made-up texts, among them one that repeats a line and one long text of a single word."""
    rng = random.Random(4)
    prose = " ".join(f"w{rng.randrange(500)}" for _ in range(300))
    made = [prose, prose + "\n" + "buy this now \t" * 20 + prose, "a " * 30_000, "x y " * 11, "x y " * 12, None, "", " \n ", "één twee drie " * 30]
    rows = spark.createDataFrame([(i, x, "clash", 0) for i, x in enumerate(made)], "doc_id long, text string, runs string, length int")
    found = {r.doc_id: r for r in periodic.find(rows.union(rows.limit(1))).collect()}
    assert {i: [tuple(x) for x in r.runs] for i, r in found.items()} == {
        0: [], 1: [(300, 60, 3)], 2: [(0, 30_000, 1)], 3: [], 4: [(0, 24, 2)], 5: [], 6: [], 7: [], 8: [(0, 60, 2)],
    }
    assert found[1].collapsed == f"{prose} buy this now {prose}"
    assert [found[i].collapsed for i in (2, 4, 5, 7, 8)] == ["a", "x y", "", "", "één twee drie"]
    line = periodic.report(periodic.find(rows)).where("doc_id = 1").first()
    assert tuple(line)[1:7] == (1, 300, 60, 3, 20_000, hashlib.sha256(b"300,60,3\n").hexdigest())
    assert tuple(periodic.report(periodic.find(rows)).where("doc_id = 5").first())[1:6] == (0, None, None, None, None)
    assert periodic.find(rows.limit(0)).count() == 0
