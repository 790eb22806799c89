"""Mixing sources to target weights."""

import re

import pytest

from contrail.llm.mixture import mix, mixed_documents, plan_mix


def water_fill(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share all words by weight; cap sources at ``most`` times their size and share the excess until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped: dict = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        open_ = [s for s in names if s not in capped]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if weight[s] * level > most * sizes[s]]
        if not over:
            return capped | {s: weight[s] * level for s in open_}
        capped |= {s: most * sizes[s] for s in over}


def test_targets_and_taken_words(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "source", "text").collect()
    n_words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes: dict = {}
    for r in docs:
        sizes[r["source"]] = sizes.get(r["source"], 0) + n_words(r["text"])
    plan = plan_mix(spark.read.parquet(f"{odd_dir}/documents.parquet")).collect()
    want = water_fill(sizes)
    taken = dict.fromkeys(sizes, 0)
    longest = dict.fromkeys(sizes, 0)
    for r in plan:
        s = r["row"]["source"]
        assert r["size"] == n_words(r["row"]["text"]) and r["source_size"] == sizes[s]
        assert r["target"] == pytest.approx(want[s])
        assert 0 <= r["copies"] <= 3 and len(r["positions"]) == r["copies"]
        taken[s] += r["copies"] * r["size"]
        longest[s] = max(longest[s], r["size"])
    assert len(plan) == len(docs)
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1 for s in sizes)


def test_capped_sources_and_odd_rows(spark):
    rows = [(1, "a", "w " * 4), (2, "b", "w " * 400), (3, None, "w " * 9), (4, "c", None), (4, "c", ""), (None, "b", "w " * 300), (2, "b", "w " * 400)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, source string, text string, size string, bucket int")
    plan = {(r["row"]["doc_id"], r["row"]["source"]): r for r in plan_mix(docs).collect()}
    want = water_fill({"a": 4, "b": 1100, "c": 0, None: 9})
    assert {k[1]: r["target"] for k, r in plan.items()} == pytest.approx(want)
    assert plan[(1, "a")]["copies"] == 3 and plan[(4, "c")]["copies"] == 0
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.where("source = 'a'").count() == 3
    assert mix(docs.limit(0)).count() == 0


def test_schedule_moves_sources_in_time_and_reruns_agree(spark, mid_dir):
    first = mixed_documents(spark, mid_dir).toPandas()
    again = mixed_documents(spark, mid_dir).toPandas()
    assert first.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    used = first.dropna(subset="position")
    assert used["position"].is_monotonic_increasing and used["position"].between(0, 1).all()
    docs = spark.createDataFrame([(i, "early" if i % 2 else "late", "one two three") for i in range(2000)], "doc_id long, source string, text string")
    half = mix(docs, schedule=((3.0, 1.0), (1.0, 3.0))).limit(1000).toPandas()["source"].value_counts()
    assert half["early"] / 1000 == pytest.approx(0.625, abs=0.02)  # the integral of 0.75 .. 0.5 over the first half
