"""A Merkle tree over the rows of a table, and the proof of every row.

Rows are hashed to leaves. The leaves of a group make one tree, in which eight
consecutive nodes become their parent; the roots of the groups make one more
tree, whose root stands for the whole table.

Proofs come from pointer jumping. Each inner node starts with the digests of its
own children and a pointer to its parent. A self-join then gives each node what
the node at its pointer holds, and that node's pointer, so that the distance
covered doubles until all nodes have reached the root. Leaves with the same
parent share their way up and take it from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.tables import free, small, staged

WIDTH = 8
DIGEST = 64
#: The tree whose leaves are the roots of the groups' trees.
TOP = -1
NODE = ["tree", "level", "place"]
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) within ``group``, by a distributed sort and the counts of its partitions."""
    ranked = staged(rows.sort(group, *order).withColumn("seq", F.monotonically_increasing_id()), name)
    ranked = ranked.withColumn("part", F.shiftright("seq", 33))
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per partition of the sort
    parts = ranked.groupBy(group, "part").agg(F.min("seq").alias("first"), F.count("*").alias("n"))
    starts = staged(parts.select(group, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")), f"{name}-starts")
    return ranked.join(small(starts, 64), [group, "part"]).withColumn("place", F.col("seq") + F.col("shift")).drop("seq", "part", "shift")


def _inner_nodes(nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Levels of inner nodes above ``nodes`` (tree, level, place, digest, size: nodes of the tree in its level), and the roots."""
    levels, roots = [], []
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))  # WIDTH at most
        run = nodes.where("size > 1").groupBy("tree", (F.col("level") + 1).alias("level"), F.floor(F.col("place") / WIDTH).alias("parent"), F.ceil(F.col("size") / WIDTH).alias("size")).agg(F.array_join(F.transform(children, lambda c: c["digest"]), "").alias("run"))
        nodes = staged(run.select("tree", "level", F.col("parent").alias("place"), "size", "run", F.sha2("run", 256).alias("digest")), "tree-nodes")
        if nodes.isEmpty():
            return levels, roots
        levels.append(nodes)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _parent(groups: int) -> Column:
    """The parent of a node: above it in its tree, or for a group's root in the top tree; null for the root of all."""
    inside = F.struct(F.col("tree"), (F.col("level") + 1).alias("level"), F.floor(F.col("place") / WIDTH).alias("place"))
    above = F.struct(F.lit(TOP).cast("long").alias("tree"), F.lit(1).alias("level"), F.floor(F.col("tree") / WIDTH).alias("place"))
    return F.when(F.col("size") > 1, inside).when((F.col("tree") != TOP) & F.lit(groups > 1), above)


def _position() -> Column:
    """Where a node stands among the children of its parent."""
    return (F.when(F.col("size") > 1, F.col("place")).otherwise(F.greatest("tree", F.lit(0))) % WIDTH).cast("int")


def _paths(nodes: DataFrame) -> DataFrame:
    """node and steps from each inner node to the root: the children of every node on the way, and its own position."""
    paths = staged(nodes.select(F.struct(*NODE).alias("node"), F.col("parent").alias("up"), F.array(F.struct("run", "at")).alias("steps")), "paths")
    while not paths.where("up is not null").isEmpty():
        ahead = paths.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        further = paths.where("up is not null").join(ahead, "up").select("node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"))
        longer = staged(further.union(paths.where("up is null")), "paths")
        free(paths)
        paths = longer
    return paths.select("node", "steps")


def prove_rows(rows: DataFrame, group: str, order: str) -> DataFrame:
    """``row``, leaf, at, steps, subroot and root for every row of ``rows``, whose column ``leaf`` is its digest.

    ``row`` holds the whole input row. Trees are made per value of ``group``
    (as text, null first, by UTF-8 bytes), leaves in ascending ``order`` (null
    first, ties by digest). ``at`` and ``steps`` are the proof that ``folded``
    and ``siblings`` read. An empty table has no proofs.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = staged(_numbered(rows.select(F.struct("*").alias("row"), named.alias("name"), F.col(order).alias("key"), "leaf"), "name", ["key", "leaf"], "leaves"), "placed-leaves")
    groups = placed.groupBy("name").agg(F.count("*").alias("size")).withColumn("all", F.lit(0))
    groups = staged(_numbered(groups, "all", ["name"], "groups").select("name", "size", F.col("place").alias("tree")), "trees")
    n_groups = groups.count()
    leaves = staged(placed.join(small(groups, 64), "name").select("row", "leaf", "tree", F.lit(0).alias("level"), "place", "size"), "tree-leaves")
    free(placed)

    lower, roots = _inner_nodes(leaves.withColumnRenamed("leaf", "digest"))
    subroots = staged(_union(roots), "subroots")
    upper, roots = _inner_nodes(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), "digest", F.lit(n_groups).cast("long").alias("size")))
    root = _union(roots).select("digest").first()
    way = {"parent": _parent(n_groups), "at": _position()}
    leaves = leaves.withColumns(way).join(small(subroots.withColumnRenamed("digest", "subroot"), 80), "tree")
    if lower or upper:
        paths = _paths(_union([level.withColumns(way) for level in lower + upper]))
        leaves = leaves.join(paths, F.col("parent") == F.col("node"), "left")
    else:
        leaves = leaves.withColumn("steps", F.lit(None).cast("array<struct<run:string,at:int>>"))
    steps = F.coalesce("steps", F.array().cast("array<struct<run:string,at:int>>"))
    return leaves.select("row", "leaf", "at", steps.alias("steps"), "subroot", F.lit(root and root[0]).alias("root"))


def _around(run: Column, at: Column) -> tuple[Column, Column]:
    """The digests of a run before and after position ``at``."""
    return F.substring(run, F.lit(1), at * DIGEST), F.substring(run, (at + 1) * DIGEST + 1, F.length(run))


def folded(leaf: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``at`` and ``steps``."""
    def climb(state: Column, step: Column) -> Column:
        before, after = _around(step["run"], state["at"])
        return F.struct(F.sha2(F.concat(before, state["digest"], after), 256).alias("digest"), step["at"].alias("at"))

    return F.aggregate("steps", F.struct(leaf.alias("digest"), F.col("at").alias("at")), climb, lambda state: state["digest"])


def siblings() -> Column:
    """The digests of a proof, level by level, left to right."""
    def climb(state: Column, step: Column) -> Column:
        return F.struct(F.concat(state["seen"], *_around(step["run"], state["at"])).alias("seen"), step["at"].alias("at"))

    return F.aggregate("steps", F.struct(F.lit("").alias("seen"), F.col("at").alias("at")), climb, lambda state: state["seen"])


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests and proof of every document; a third of the documents are checked with their text in lower case."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    digest = lambda text: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = F.when(chosen, digest(F.translate("text", UPPER, UPPER.lower())))
    rows = staged(docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"), changed.alias("changed")), "row-digests")
    proofs = prove_rows(rows, "lang", "doc_id")
    out = proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"), folded(F.coalesce("row.changed", "leaf")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
