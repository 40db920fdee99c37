"""Secrets in whole texts, by pattern and by character statistics, with SQL functions only.

Patterns find assignments to telling names, access keys and long hexadecimal runs.
Other long runs of key characters are judged by two character Markov models, one of
random strings and one of ordinary identifiers: their log-likelihood ratio per
transition says which they resemble. The models learn from labelled runs of the same
texts: what the patterns found, and long runs of words, paths and rulers, in capitals too.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

KINDS = ("assign", "access", "hex", "random")
_PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Mean log-likelihood ratio (natural logarithm) from which a run counts as random. It parts
#: random keys, those of letters alone too, from identifiers, paths and rulers.
THRESHOLD = 0.5
#: Share of the random model that treats all characters alike, whatever it has seen.
EVEN = 0.5
#: Weight of a character's overall frequency in the ordinary model, in transitions.
PRIOR = 5.0

#: What no ordinary run holds: digits, and capitals that do not begin a word.
_UNUSUAL = "[0-9]|[A-Z](?![a-z])"
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def _found(kind: str) -> Column:
    """All matches of a pattern in ``text`` as an array of spans in characters."""
    pattern = F.lit(_PATTERNS[kind])
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    pairs = F.zip_with(matches, F.slice(F.split("text", _PATTERNS[kind], -1), 1, F.size(matches)), lambda x, gap: F.struct(x.alias("value"), F.length(gap).alias("gap")))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda state: state["found"])
    return F.when(F.col("text").rlike(_PATTERNS[kind]), walked).otherwise(none)


def _transitions(value: Column) -> Column:
    """The codes of each two neighbouring characters, as one number; null if either is not a key character."""
    codes = F.transform(F.split(value, ""), lambda x: F.nullif(F.instr(F.lit(_ALPHABET), x), F.lit(0)) - 1)
    n = F.greatest(F.length(value) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, n), F.slice(codes, 2, n), lambda a, b: a * len(_ALPHABET) + b)


def _ratios(runs: DataFrame) -> list[float]:
    """For each transition, how much likelier it is in random strings than in ordinary identifiers."""
    size = len(_ALPHABET)
    codes = runs.select("random", F.explode(_transitions(F.col("value"))).alias("code")).filter("code IS NOT NULL")
    counts = {kind: [[0] * size for _ in range(size)] for kind in (True, False)}
    for kind, code, n in codes.groupBy("random", "code").agg(F.count("*")).collect():  # at most 2 * size * size rows
        counts[kind][code // size][code % size] += n
    strange, usual = counts[True], counts[False]
    totals = [sum(column) + 1 for column in zip(*usual, strict=True)]

    def ratio(a: int, b: int) -> float:
        likely = EVEN / size + (1 - EVEN) * (strange[a][b] / sum(strange[a]) if any(strange[a]) else 1 / size)
        return math.log(likely * (sum(usual[a]) + PRIOR) / (usual[a][b] + PRIOR * totals[b] / sum(totals)))

    return [ratio(a, b) for a in range(size) for b in range(size)]


def find(documents: DataFrame) -> DataFrame:
    """Where each whole ``text`` holds secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the patterns' finds, and ``base_sha256`` is
    a digest of their spans. ``spans`` lists all, those judged random too, as
    ``kind:start:end`` in characters, end exclusive, joined by commas. A null text has none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    assigned = F.filter(_found("assign"), lambda x: F.length(F.regexp_extract(x["value"], _PATTERNS["assign"], 1)) >= 6)
    rows = staged(texts.select("doc_id", F.concat(assigned, _found("access"), _found("hex")).alias("base"), _found("random").alias("runs")), "secrets")

    known = rows.select(F.explode("base").alias("x")).select(F.lit(True).alias("random"), F.when(F.col("x.kind") == "assign", F.regexp_extract("x.value", _PATTERNS["assign"], 1)).otherwise(F.col("x.value")).alias("value"))
    plain = rows.select(F.explode("runs").alias("x")).select("x.value").filter(~F.col("value").rlike(_UNUSUAL))
    ordinary = plain.select(F.lit(False).alias("random"), F.explode(F.array("value", F.upper("value"))).alias("value"))
    ratios = F.from_json(F.lit(json.dumps(_ratios(known.union(ordinary)))), "array<double>")

    def random(run: Column) -> Column:
        value = run["value"]
        score = F.aggregate(_transitions(value), F.lit(0.0), lambda total, code: total + F.get(ratios, code))
        apart = ~F.exists("base", lambda x: (x["start"] < run["end"]) & (run["start"] < x["end"]))
        return apart & (score >= THRESHOLD * (F.length(value) - 1))

    order = F.array(*map(F.lit, KINDS))
    placed = lambda spans: F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), F.concat_ws(":", x["kind"], x["start"], x["end"]).alias("shown"))))
    joined = lambda spans: F.array_join(F.transform(placed(spans), lambda x: x["shown"]), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.concat("base", F.filter("runs", random))).alias("spans"))
