"""Exact order statistics through the sketch-bracket and bucket-refinement paths."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from contrail.operators.quantiles import order_statistics, summarize


def test_refinement_paths_match_numpy(spark):
    rng = np.random.default_rng(11)
    # Made-up columns: heavy tail with ties, and a column where one value holds a third of the rows.
    a = np.concatenate([rng.lognormal(2, 3, 30000), np.full(5000, 7.0), rng.integers(0, 50, 5000).astype(float)])
    b = np.concatenate([np.zeros(13334), rng.normal(0, 1, 26666)])
    rows = list(zip(a.tolist(), b.tolist()))
    df = spark.createDataFrame(rows, "a double, b double").repartition(6)
    values = {"a": F.col("a"), "b": F.col("b")}
    sa, sb = np.sort(a), np.sort(b)
    ranks = [0, 1, 999, 12345, 13333, 13334, 20000, 39999]
    requests = [(("a", r), "a", r) for r in ranks] + [(("b", r), "b", r) for r in ranks]
    hints = [r / 40000 for r in ranks]
    for limit in (50, 2000, 100000):
        for summaries in (summarize(df, values), summarize(df, values, hints)):
            below: dict = {}
            got = order_statistics(df, values, requests, summaries, buckets=64, collect_limit=limit, below_out=below)
            for r in ranks:
                assert got[("a", r)] == sa[r]
                assert got[("b", r)] == sb[r]
                for name, arr in (("a", sa), ("b", sb)):
                    if (name, r) in below:
                        assert below[(name, r)] == int(np.searchsorted(arr, arr[r], side="left"))
