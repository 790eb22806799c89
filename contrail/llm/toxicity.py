"""Score texts for toxicity by their maximum-scoring word segments.

Words get the log-odds of toxic against clean texts, smoothed with a Dirichlet
prior. One scan in linear time finds every
maximal segment of positive score. Extreme-value statistics say how unlikely
such a segment is in clean text of that length; the evidence of all segments
adds up to the document's score, which a logistic curve turns into a
probability. Words are hashed to a table of fixed size, so the model does not
grow with the vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.contamination import words
from contrail.llm.tables import append_by_text, labelled_sample, staged, texts

BUCKETS = 1 << 20
PRIOR = 2.0
SURE = 3.0
DRIFT = 0.5
SAMPLE_ROWS = 40_000


def buckets(text: bytes) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words(text)), np.int64) % BUCKETS


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (first, last + 1, sum) with positive sum, in linear time.

    Runs of one sign are summed first. Each positive run then opens a candidate,
    which is joined with the nearest earlier one that starts lower, as long as
    that one ended below the new end.
    """
    if not len(scores) or scores.max() <= 0:
        return []
    sign = scores > 0
    edges = np.concatenate([[0], np.flatnonzero(sign[1:] != sign[:-1]) + 1, [len(scores)]])
    heights = np.concatenate([[0.0], np.cumsum(np.add.reduceat(scores, edges[:-1]))])
    found: list[tuple[int, int, float, float, int]] = []  # first run, run after the last, height before, height after, next one to compare with
    for run in range(0 if sign[0] else 1, len(edges) - 1, 2):
        first, low, high = run, heights[run], heights[run + 1]
        at = len(found) - 1
        while at >= 0:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            first, low, at = found[at][0], found[at][2], found[at][4]
            while found and found[-1][0] >= first:
                found.pop()
        found.append((first, run + 1, low, high, at))
    return [(int(edges[a]), int(edges[b]), float(high - low)) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Word scores by bucket, decay of chance scores, and the logistic curve."""

    scores: np.ndarray
    decay: float
    slope: float = 0.0
    offset: float = 0.0

    def evidence(self, text: bytes) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed evidence against chance, and the segments that give any."""
        scores = self.scores[buckets(text)]
        chance = np.log(len(scores) + 1.0)
        found = [(a, b, self.decay * s - chance) for a, b, s in maximal_segments(scores)]
        found = [x for x in found if x[2] > 0]
        return sum(x[2] for x in found), found

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.offset + self.slope * np.log1p(evidence), -40, 40)))


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, float]:
    """Scores of all buckets from word counts, and the decay of chance segments.

    Both counts get a Dirichlet prior of ``PRIOR`` texts, split like the
    labels. Log-odds count only where the toxic count is ``SURE`` standard
    errors above its expectation, or the odds are against toxicity; every word
    costs ``DRIFT``, so that scores fall on average in clean text. The decay is
    the positive root of E[exp(decay * score)] = 1 over clean words.
    """
    both = toxic + clean
    rate = np.clip(toxic.sum() / max(1.0, both.sum()), 1e-6, 1 - 1e-6)
    a, b = toxic + PRIOR * rate, clean + PRIOR * (1 - rate)
    odds = np.log(a / b) - np.log(rate / (1 - rate))
    sure = toxic - both * rate > SURE * np.sqrt(both * rate * (1 - rate))
    scores = np.where(sure | (odds < 0), odds, 0.0) - DRIFT
    share = b / b.sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if share @ np.exp(np.minimum(middle * scores, 600)) > 1:
            high = middle
        else:
            low = middle
    return scores.astype(np.float32), low


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts by bucket and label; each text counts a word once."""
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, label in zip(texts(batch), batch.column("label").to_pylist()):
            total[label][np.unique(buckets(text))] += 1
    used = np.flatnonzero(total.any(0))
    yield pa.RecordBatch.from_pydict({"bucket": used, "clean": total[0][used], "toxic": total[1][used]})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic fit by Newton steps."""
    design, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -40, 40)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        w = w + np.linalg.solve(curve, design.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on about ``sample_rows`` labelled texts at most; ``labels`` has doc_id and label (1: toxic).

    Counts are gathered on the executors; the driver gets one row per bucket and
    one number per sampled text. Without labels of both kinds every text scores
    the share of toxic labels.
    """
    sample = staged(labelled_sample(docs, labels, sample_rows), "toxicity-sample")
    counts = sample.mapInArrow(_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    toxic[counts["bucket"]], clean[counts["bucket"]] = counts["toxic"], counts["clean"]
    model = ToxicityModel(*word_scores(toxic, clean))
    seen = _with_evidence(sample, model).select("evidence", "label").toPandas()
    y = seen["label"].to_numpy(np.float64)
    if 0 < y.sum() < len(y):
        model.slope, model.offset = _logistic(np.log1p(seen["evidence"].to_numpy()), y)
    else:
        model.offset = 40.0 if len(y) and y.all() else -40.0
    return model


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable:
        def score(batch: list[bytes]) -> dict:
            found = [shared.value.evidence(t) for t in batch]
            evidence = np.array([f[0] for f in found], np.float64)
            passages = [[{"first": a, "last": b, "evidence": s} for a, b, s in f[1]] for f in found]
            return {"evidence": evidence, "score": shared.value.probability(evidence), "passages": passages}

        return score

    return append_by_text(docs, "evidence double, score double, passages array<struct<first:int,last:int,evidence:double>>", start, drop=("text",))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without text, with evidence, score (0 to 1) and the toxic passages as word numbers.

    Null and empty texts have no evidence and get the score of a text without
    toxic words. Equal texts score alike.
    """
    return _with_evidence(docs, model)


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
