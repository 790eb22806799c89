"""Merkle proofs against a plain recursive tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from contrail.llm.manifest import folded, prove_rows, row_digest, siblings


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of the leaves (digest, keys below), and per key the siblings on its way."""
    seen = {k: [] for _, keys in leaves for k in keys}
    while len(leaves) > 1:
        above = []
        for i in range(0, len(leaves), 8):
            run = leaves[i : i + 8]
            for j, (_, keys) in enumerate(run):
                for k in keys:
                    seen[k] += [d for n, (d, _) in enumerate(run) if n != j]
            above.append((_h(*[d for d, _ in run]), [k for _, keys in run for k in keys]))
        leaves = above
    return leaves[0][0], seen


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "b": 9}, {None: 3, "": 8, "de": 65, "en": 513, "é": 1}, {f"g{i:02}": i % 3 + 1 for i in range(20)}])
def test_proofs(spark, sizes):
    """Groups of one row to several levels; ids are dealt out of order."""
    rows = [(i * 7919 % 10007, g) for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    leaf = lambda r: _h(f"{len(str(r[0]))}:{r[0]}", "-" if r[1] is None else f"{len(r[1].encode())}:{r[1]}")
    subroots, proof = {}, {}
    for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        subroots[g], seen = _tree([(leaf(r), [r[0]]) for r in sorted(r for r in rows if r[1] == g)])
        proof |= seen
    members = {g: [r[0] for r in rows if r[1] == g] for g in sizes}
    root, seen = _tree([(d, members[g]) for g, d in subroots.items()])

    df = spark.createDataFrame(rows, "id long, steps string").withColumn("leaf", row_digest(F.col("id"), F.col("steps")))
    out = prove_rows(df, "steps", "id")
    got = {r[0]: r for r in out.select("row.id", "leaf", "subroot", "root", siblings().alias("s"), folded(F.col("leaf")).alias("f"), folded(F.lit("0" * 64)).alias("w")).collect()}
    assert len(got) == len(rows)
    for i, g in rows:
        assert tuple(got[i])[1:6] == (leaf((i, g)), subroots[g], root, "".join(proof[i] + seen[i]), root)
        assert got[i].w != root


def test_repeated_rows_and_null_keys(spark):
    df = spark.createDataFrame([(None, "x")] * 3 + [(1, "x")] * 9 + [(None, None)], "id long, g string").withColumn("leaf", row_digest(F.col("id"), F.col("g")))
    out = prove_rows(df, "g", "id").select(folded(F.col("leaf")).alias("f"), "root").collect()
    assert len(out) == 13 and all(r.f == r.root for r in out)


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, g string").withColumn("leaf", row_digest(F.col("id")))
    assert prove_rows(df, "g", "id").count() == 0
