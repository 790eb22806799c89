"""Toxic passages against a plain search, and held-out accuracy on made-up labels."""

from __future__ import annotations

import numpy as np

from contrail.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def _plain(scores, first=0):
    """The best segment, the shortest of equal ones, then the same on both sides of it."""
    sums = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(sums, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [*_plain(scores[:-a], first), (first - a, first + b, total), *_plain(scores[b:], first + b)]


def test_segments_match_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(600):
        # Values without equal sums, so that the best segment is a single one.
        scores = rng.normal(-0.2, 1.0, rng.integers(0, 14))
        got, want = maximal_segments(scores), _plain(list(scores))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        np.testing.assert_allclose([g[2] for g in got], [w[2] for w in want])


def test_learns_from_labels(spark):
    """Made-up texts: the toxic ones hold a passage of nonsense words that stand for insults."""
    rng = np.random.default_rng(6)
    plain, insults = [f"word{i}" for i in range(60)], ["grobble", "snarfik", "blorten", "quizzap"]

    def text(toxic, n=60):
        words = list(rng.choice(plain, n))
        at = int(rng.integers(0, n))
        return " ".join(words[:at] + (list(rng.choice(insults, 8)) if toxic else []) + words[at:])

    rows = [(i, text(i % 4 == 0)) for i in range(800)]
    odd = [(800, None), (801, ""), (802, text(True, 40_000)), (803, text(False, 40_000))]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, label int")
    got = {r.doc_id: r for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert len(got) == 804 and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([(got[i].score >= 0.5) == (i % 4 == 0) for i in range(400, 800)]) > 0.98
    assert got[800].score == got[801].score < 0.5 and got[800].passages == []
    assert got[802].score > 0.5 > got[803].score
    passage = max(got[802].passages, key=lambda p: p.evidence)
    assert 8 <= passage.last - passage.first <= 12


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score < 0.5 for r in score_toxicity(docs, fit_toxicity(docs, none)).collect()} == {True}
