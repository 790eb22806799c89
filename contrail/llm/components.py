"""Connected components of a large graph, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node of ``links`` (a, b: long), roots included.

    Each pass hangs larger neighbours on a node's smallest neighbour, then the
    smaller ones too, until only stars are left; their number of passes grows
    with the logarithm of the longest path. Minima are staged before they are
    joined back, so that Spark can split the rows of a very common node.
    """
    tree = staged(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "links")
    mark = _mark(tree)
    while mark[0]:
        both = tree.union(tree.select("low", "high")).toDF("node", "near")
        least = staged(both.groupBy("node").agg(F.min("near").alias("near_min")).select("node", F.least("node", "near_min").alias("least")), "links-least")
        hung = staged(both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct(), "links-hung")
        lowest = staged(hung.groupBy("node").agg(F.min("near").alias("least")), "links-lowest")
        rest = hung.join(lowest, "node").where("near > least").select(F.col("near").alias("high"), F.col("least").alias("low"))
        tree = staged(rest.union(lowest).distinct(), "links")
        mark, before = _mark(tree), mark
        if mark == before:
            break
    return tree.toDF("node", "root").union(tree.select(F.col("low"), F.col("low")).distinct())


def _mark(tree: DataFrame) -> tuple:
    """A checksum that changes with any row."""
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def spanning_links(a, b) -> list[tuple[int, int]]:
    """Reduce links within a task to one per node: each to the smallest node it reaches there."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for x, y in zip(a, b):
        x, y = top(x), top(y)
        parent[max(x, y)] = min(x, y)
    return [(x, top(x)) for x in list(parent) if top(x) != x]
