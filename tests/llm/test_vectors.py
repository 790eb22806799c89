"""Near-duplicate vectors, against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm.vectors import link_vectors, linked_vectors


def all_pairs(rows, least=0.93):
    def usable(v, label):
        return label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    n = len(rows)
    links = [set() for _ in rows]
    groups = {}
    for i, (_, v, label) in enumerate(rows):
        if usable(v, label):
            groups.setdefault((label, len(v)), []).append(i)
    for members in groups.values():
        x = np.array([rows[i][1] for i in members], np.float64)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(x @ x.T >= least)):
            if a != b:
                links[members[a]].add(members[b])
    root = [None] * n
    for i in range(n):
        todo, seen = [i], {i}
        while root[i] is None and todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        if root[i] is None:
            least_id = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
            for j in seen:
                root[j] = least_id
    return sorted(((r[0], len(links[i]), root[i], r[0] is not None and r[0] == root[i]) for i, r in enumerate(rows)), key=str)


def test_embeddings(spark, odd_dir):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    assert sorted((tuple(r) for r in linked_vectors(spark, odd_dir).collect()), key=str) == all_pairs(rows)


def test_dense_group_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    around = lambda c, noise, n: [(c + noise * rng.normal(size=len(c))).tolist() for _ in range(n)]
    centre = rng.normal(size=32)
    vectors = around(centre, 0.2, 700) + around(centre, 0.05, 300) + rng.normal(size=(400, 32)).tolist() + [centre.tolist()] * 40
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0], [1e-200] * 32, [1e200] * 32]
    rows += [(5000 + i, v, 2) for i, v in enumerate(odd)] + [(6000, vectors[0], None), (None, vectors[0], 1), (7, vectors[7], 1), (7, vectors[7], 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, row string, root int")
    got = sorted((tuple(r) for r in link_vectors(table).collect()), key=str)
    want = all_pairs(rows)
    assert [r[0] for r in got] == [r[0] for r in want]
    exact = sum(g == w for g, w in zip(got, want)) / len(want)
    assert exact > 0.99 and sum(r[1] for r in got) >= 0.99 * sum(r[1] for r in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert link_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("mean_cosine", [0.4, 0.8])
def test_isolated_pairs_in_a_dense_group(spark, mean_cosine):
    rng, n, pairs = np.random.default_rng(3), 20_000, 1_000
    centre = np.eye(64)[0]

    def across(v):
        """Random unit vectors at right angles to ``v``."""
        x = rng.normal(size=v.shape)
        x -= (x * v).sum(1, keepdims=True) * v
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    x = np.sqrt(mean_cosine) * centre + np.sqrt(1 - mean_cosine) * across(np.tile(centre, (n, 1)))
    cosine = rng.uniform(0.931, 0.95, (pairs, 1))
    x[pairs : 2 * pairs] = cosine * x[:pairs] + np.sqrt(1 - cosine**2) * across(x[:pairs])
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": pa.array(list(x)), "label": np.ones(n, np.int64)}))
    found = {r["vec_id"]: r["component_id"] for r in link_vectors(table).where("n_links > 0").collect()}
    assert sum(i in found and found[i] == found.get(i + pairs) for i in range(pairs)) >= 0.99 * pairs
