"""The byte network against a plain convolution, and its held-out accuracy on made-up labels."""

from __future__ import annotations

import numpy as np

from contrail.llm.quality import CHUNK, WIDTH, ByteNetwork, fit_quality, score_quality


def _plain(network, text):
    line = [*(text or b" "), *[256] * (WIDTH - 1)]
    windows = [network.embedding[line[i : i + WIDTH]].reshape(-1) @ network.filters for i in range(len(text or b" "))]
    held = np.maximum(np.max(windows, 0) + network.bias, 0)
    return 1 / (1 + np.exp(-(held @ network.weights + network.offset[0])))


def test_a_text_scores_the_same_in_any_company():
    rng = np.random.default_rng(1)
    network = ByteNetwork()
    texts = [b"", b"a", b"zz", *[rng.bytes(n) for n in (3, WIDTH, CHUNK - 2, CHUNK, CHUNK + 1, 3 * CHUNK + 7)], b"x" * 50_000 + b"end"]
    alone = [network.score([t])[0] for t in texts]
    np.testing.assert_allclose(network.score(texts), alone, rtol=1e-5)
    np.testing.assert_allclose(network.score(texts[::-1]), alone[::-1], rtol=1e-5)
    np.testing.assert_allclose([_plain(network, t) for t in texts[:-1]], alone[:-1], rtol=1e-4)


def test_learns_from_labels(spark):
    """Good texts are words, bad ones have runs of signs; null and empty texts get a score too."""
    rng = np.random.default_rng(2)
    words = lambda: " ".join(rng.choice(["river", "stone", "light", "under", "walks"], 30))
    rows = [(i, words() + (" $$#! click" if i % 2 else "")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(300)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 2 == 0) for i in range(300, 600)]) > 0.97
    assert got[600] == got[601] and 0 <= got[600] <= 1
