"""Score texts for quality with a small convolutional network over their bytes.

Filters slide over every byte of a text, in chunks that overlap so that no
position is missed. Each filter keeps its highest response anywhere in the
text, and one logistic unit combines them into a probability. The network is
trained in NumPy inside one task, on a bounded sample of labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import append_by_text, labelled_sample, texts

WIDTH = 5
DEPTH = 8
FILTERS = 24
CHUNK = 2048
SAMPLE_ROWS = 4000
EPOCHS = 10


class ByteNetwork:
    """Byte embedding, convolution, maximum over the text, logistic unit."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.5, (257, DEPTH)).astype(np.float32)  # 256: padding
        self.filters = rng.normal(0, 0.3, (WIDTH * DEPTH, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.weights = rng.normal(0, 0.1, FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]

    def respond(self, batch: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The highest response of each filter in each text, where it is, and the padded bytes of all texts."""
        pad = np.full(WIDTH - 1, 256, np.int16)
        line = np.concatenate([part for t in batch for part in (np.frombuffer(t or b" ", np.uint8).astype(np.int16), pad)])
        ends = np.cumsum([len(t or b" ") + WIDTH - 1 for t in batch])
        best = np.full((len(batch), FILTERS), -np.inf, np.float32)
        where = np.zeros((len(batch), FILTERS), np.int64)
        places = len(line) - WIDTH + 1
        for lo in range(0, places, CHUNK):
            hi = min(lo + CHUNK, places)
            seen = self.embedding[line[lo : hi + WIDTH - 1]]
            windows = np.lib.stride_tricks.sliding_window_view(seen.reshape(-1), WIDTH * DEPTH)[::DEPTH]
            out = windows @ self.filters
            first, last = np.searchsorted(ends, [lo, hi - 1], "right")
            cuts = np.concatenate([[lo], ends[first:last]]) - lo
            for text, a, b in zip(range(first, last + 1), cuts, [*cuts[1:], hi - lo]):
                b = min(b, ends[text] - WIDTH + 1 - lo)  # windows that start in the padding would see the next text
                if a >= b:
                    continue
                at = out[a:b].argmax(0)
                top = out[a + at, np.arange(FILTERS)]
                higher = top > best[text]
                best[text] = np.where(higher, top, best[text])
                where[text] = np.where(higher, lo + a + at, where[text])
        return best, where, line

    def score(self, batch: list[bytes]) -> np.ndarray:
        """Probability of good quality."""
        held = np.maximum(self.respond(batch)[0] + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(held @ self.weights + self.offset, -30, 30).astype(np.float64)))

    def gradients(self, batch: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss; only the windows that gave the maxima take part."""
        best, where, line = self.respond(batch)
        held = np.maximum(best + self.bias, 0)
        miss = (1 / (1 + np.exp(-np.clip(held @ self.weights + self.offset, -30, 30))) - labels) / len(batch)
        back = miss[:, None] * self.weights * (held > 0)
        near = line[where[:, :, None] + np.arange(WIDTH)]
        inputs = self.embedding[near].reshape(len(batch), FILTERS, WIDTH * DEPTH)
        to_inputs = (back[:, :, None] * self.filters.T).reshape(-1, DEPTH)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, near.reshape(-1), to_inputs)
        return [embedding, np.einsum("nf,nfk->kf", back, inputs), back.sum(0), held.T @ miss, miss.sum(keepdims=True)]

    def train(self, examples: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, size: int = 32, rate: float = 0.01, seed: int = 3) -> None:
        """Adam steps over shuffled batches; the step size falls to zero."""
        rng, step, steps = np.random.default_rng(seed), 0, epochs * -(-len(examples) // size)
        means = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parameters()]
        for _ in range(epochs):
            order = rng.permutation(len(examples))
            for lo in range(0, len(order), size):
                some = order[lo : lo + size]
                step += 1
                for p, g, (m, v) in zip(self.parameters(), self.gradients([examples[i] for i in some], labels[some]), means):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (1 - (step - 1) / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def _trained(epochs: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(t, y) for b in batches for t, y in zip(texts(b), b.column("label").to_pylist())})
        network = ByteNetwork()
        if rows:
            labels = np.array([y for _, y in rows], np.float32)
            share = np.clip(labels.mean(), 0.001, 0.999)
            network.offset[:] = np.log(share / (1 - share))
            network.train([t for t, _ in rows], labels, epochs)
        yield pa.RecordBatch.from_pydict({"network": [pickle.dumps(network.parameters())]})

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, epochs: int = EPOCHS) -> ByteNetwork:
    """Train on about ``sample_rows`` labelled texts at most (doc_id, label; 1: good), in one task.

    The task sorts its rows, so reruns give the same network. Without labels the
    network is untrained; with one kind only, it learns that all texts are so.
    """
    sample = labelled_sample(docs, labels, sample_rows).select("text", "label")
    network = ByteNetwork()
    found = sample.repartition(1).mapInArrow(_trained(epochs), "network binary").collect()
    network.embedding, network.filters, network.bias, network.weights, network.offset = pickle.loads(found[0][0]) if found else network.parameters()
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, keep_text: bool = True) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better). Null and empty texts are scored as a single blank."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def start() -> Callable:
        return lambda batch: {"score": shared.value.score(batch)}

    return append_by_text(docs, "score double", start, drop=() if keep_text else ("text",))


def held_out():
    """Whether a document's label is kept for testing: a third of them, by checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_network(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """The network learnt from the labels that are not held out."""
    return fit_quality(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def scored_documents(spark, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    network = quality_network(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs, network, keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
