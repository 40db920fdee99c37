"""A hash tree over a collection of documents, with a proof for each document.

Every document is a leaf. The leaves of a language form a tree, and the languages' roots
form another whose root stands for the whole collection. A document can be checked
against that one root with its proof alone, without reading the rest.

Each level joins the first node of every run with its siblings, whose indices follow from
its own by fixed offsets; the first nodes then emit the parents. A level is a table of its
own, so the loss of an executor costs one level at most. Nothing but the number of nodes of the
largest tree reaches Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.llm.staging import staged

#: Nodes that share a parent.
ARITY = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<slot:int,nodes:array<string>>>"


def digest(documents: DataFrame) -> Column:
    """A document's leaf: SHA-256 over its fields, each with its length in bytes; ``-`` for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-")) for c in FIELDS]
    return F.sha2(F.concat(*parts), 256)


def _over(index: str) -> Column:
    """Index of the run that a node lies in, which is also its parent's index."""
    return F.expr(f"{index} div {ARITY}")


def _runs(nodes: DataFrame) -> DataFrame:
    """``tree``, ``parent``, ``nodes``: the digests of each run of siblings, from its first node."""
    first = nodes.where(F.col("index") % ARITY == 0)
    siblings = F.sequence(F.col("index"), F.least(F.col("index") + ARITY, F.col("size")) - 1)
    wanted = first.select("tree", _over("index").alias("parent"), F.explode(siblings).alias("index"))
    joined = wanted.join(nodes.select("tree", "index", "hash"), ["tree", "index"])
    return joined.groupBy("tree", "parent").agg(F.array_sort(F.collect_list(F.struct("index", "hash"))).alias("found")).select("tree", "parent", F.col("found.hash").alias("nodes"))


def _climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree, and the runs of every level from the leaves up.

    ``nodes`` has ``tree``, ``index`` from 0, ``hash`` and ``size``, the nodes of the tree. A tree of
    one node is its own root.
    """
    roots, levels = [], []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        roots.append(nodes.where("size = 1").select("tree", "hash"))
        if largest <= 1:
            return reduce(DataFrame.union, roots), levels
        largest = -(-largest // ARITY)
        above = F.ceil(F.col("size") / ARITY).alias("size")
        sizes = nodes.where("index = 0 AND size > 1").select("tree", above)
        runs = staged(_runs(nodes.where("size > 1")).join(sizes, "tree"), "runs")
        levels.append(runs)
        nodes = runs.select("tree", F.col("parent").alias("index"), F.sha2(F.concat_ws("", "nodes"), 256).alias("hash"), "size")


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame | None:
    """``tree``, ``parent``, ``path``: each lowest run with all that follows it up to the collection's root.

    ``above`` has ``tree`` and ``steps``, the way on from each tree's root.
    """
    paths = None
    for runs in reversed(levels):
        top = runs.where("size = 1").join(above, "tree").select("tree", "parent", "nodes", "steps")
        if paths is None:
            steps = top
        else:
            up = paths.select("tree", F.col("parent").alias("_up"), "path")
            inner = runs.where("size > 1").withColumn("_up", _over("parent")).join(up, ["tree", "_up"])
            steps = top.union(inner.select("tree", "parent", "nodes", _stepped("parent", "path")))
        paths = staged(steps.select("tree", "parent", F.struct("nodes", "steps").alias("path")), "paths")
    return paths


def _stepped(index: str, path: str) -> Column:
    """The steps of a node: its slot in its run, the run, and the run's own steps."""
    step = F.struct((F.col(index) % ARITY).cast("int").alias("slot"), F.col(f"{path}.nodes").alias("nodes"))
    return F.concat(F.array(step), F.col(f"{path}.steps")).alias("steps")


def _with_steps(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``index``, ``size`` and more) with ``steps`` from each node to the collection's root."""
    alone = nodes.where("size = 1").join(above, "tree").select(*nodes.columns, "steps")
    paths = _paths(levels, above)
    if paths is None:
        return alone
    joined = nodes.where("size > 1").withColumn("parent", _over("index")).join(paths, ["tree", "parent"])
    return alone.union(joined.select(*nodes.columns, _stepped("index", "path")))


def _proof(steps: str = "steps") -> Column:
    """A digest of the siblings' digests from the leaf to the root, left to right."""
    others = F.transform(steps, lambda x: F.concat_ws("", F.filter(x["nodes"], lambda _, i: i != x["slot"])))
    return F.sha2(F.concat_ws("", others), 256)


def _folded(leaf: str, steps: str = "steps") -> Column:
    """The root that follows from a leaf and its siblings."""

    def parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", F.transform(step["nodes"], lambda x, i: F.when(i == step["slot"], node).otherwise(x))), 256)

    return F.aggregate(steps, F.col(leaf), parent)


def _copies(rows: DataFrame, digest: str) -> DataFrame:
    """Numbers the rows that share a ``doc_id`` by their digests."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))


@dataclass(frozen=True)
class Manifest:
    """The hash tree of a collection.

    ``leaves`` has a small row per document, ``levels`` the runs of siblings of each level, and
    ``above`` each language's root with its way to the root of all.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    above: DataFrame
    root: DataFrame

    def _with_steps(self, leaves: DataFrame) -> DataFrame:
        found = _with_steps(leaves, self.levels, self.above.select("tree", "steps")).join(self.above.select("tree", "subroot"), "tree")
        return found.withColumns({"leaf": F.col("hash"), "root": self.root.select("hash").scalar()})

    def proofs(self) -> DataFrame:
        """One row per document: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``steps``.

        ``steps`` holds, from the leaf up, each run of siblings and the own node's slot in it.
        """
        return self._with_steps(self.leaves).select("doc_id", "leaf", "subroot", "root", "steps")

    def check(self, documents: DataFrame) -> DataFrame:
        """Every listed document against its present state in ``documents``.

        Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of all sibling
        digests of the document), ``folded_root``, which follows from the present document and
        the listed siblings, and ``verified``, whether that equals the root. A listed document that is
        gone has a null and false; one that is not listed gives no row. Rows that share a ``doc_id``
        are matched in the order of their digests, so a change to one can fail the others.
        """
        now = _copies(documents.select(F.col("doc_id").alias("_id"), digest(documents).alias("now")).withColumn("doc_id", F.col("_id")), "now")
        now = now.select("_id", "now", F.col("copy").alias("_copy"))
        listed = _copies(self.leaves, "hash")
        leaves = listed.join(now, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left")
        found = self._with_steps(leaves.select(*self.leaves.columns, "now"))
        folded = F.when(F.col("now").isNotNull(), _folded("now"))
        found = found.select("doc_id", "leaf", "subroot", "root", _proof().alias("proof_sha256"), folded.alias("folded_root"))
        return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def manifest(documents: DataFrame) -> Manifest:
    """The hash tree of ``documents``, which has the columns in ``FIELDS``; others do not count.

    The leaves of a language ascend by ``doc_id`` (nulls first) and then by digest, and the languages
    by name (null first), so equal collections have equal roots however their rows lie. While a tree has
    several nodes, every run of eight has one parent, as has a shorter last run. A repeated row
    is a leaf of its own. An empty table gives an empty manifest without a root.
    """
    leaves = numbered(documents.select("lang", "doc_id", digest(documents).alias("hash")), "lang", "doc_id", "hash")
    trees = leaves.groupBy("lang").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = numbered(trees, "lang").select(F.col("lang").alias("_lang"), F.col("number").alias("tree"), "first", "size")
    leaves = leaves.join(trees, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = staged(leaves.select("tree", (F.col("number") - F.col("first")).alias("index"), "hash", "size", "doc_id"), "leaves")
    subroots, levels = _climb(leaves)
    subroots = staged(subroots, "subroots")

    number = subroots.agg(F.count("*")).scalar()
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"), "hash", number.alias("size"))
    root, upper = _climb(tops)
    root = staged(root, "root")
    steps = _with_steps(tops, upper, root.select("tree", F.array().cast(_STEPS).alias("steps")))
    above = staged(steps.select(F.col("index").alias("tree"), F.col("hash").alias("subroot"), "steps"), "above")
    return Manifest(leaves, levels, above, root)
