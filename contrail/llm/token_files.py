"""Token files: documents as one long sequence of token ids, entropy-coded in independent blocks.

A folder holds ``frequencies`` (the shared table: token id, frequency) and
``blocks``. A block holds whole documents: their ids and lengths, the position
of its first token in the corpus, coder words and checkpoints, and a CRC-32 of
its token ids. Blocks are read in parallel, in any order.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm import ans
from contrail.llm.tables import free, shared_folder, slices, small, staged, write_once

BLOCK_TOKENS = 1 << 19
CACHED_PIECES = 600_000
#: Row groups of uncoded blocks end here, so that a task reads few blocks at a time.
GROUP_BYTES = 4 << 20
#: Text encoded at a time; each byte takes about 50 bytes of a task's memory meanwhile.
ENCODED_BYTES = 2 << 20
PLAIN = "shard int, block int, first long, doc_ids array<long>, lengths array<int>, ids binary, uses binary"
CODED = "shard int, block int, first long, doc_ids array<long>, lengths array<int>, lanes int, words binary, states binary, offsets array<long>, ids_crc32 long"
READ = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _byte_pairs() -> np.ndarray:
    """Whether the usual split pattern always cuts between two bytes, by 256 * first + second.

    It cuts where runs of ASCII letters, digits and marks meet, and at their
    end before a line break. An apostrophe may belong to the letters after it
    and to the marks before it, so it only ends letters and digits.
    """
    kind = np.zeros(256, np.uint8)
    kind[0x21:0x7F] = 3
    kind[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
    kind[0x30:0x3A] = 2
    kind[0x27], kind[0x0A] = 4, 5
    cuts = np.zeros((6, 6), bool)
    cuts[1, [2, 3, 4, 5]] = cuts[2, [1, 3, 4, 5]] = cuts[3, [1, 2, 5]] = True
    return cuts[kind[:, None], kind].ravel()


BYTE_PAIRS = _byte_pairs()


class PieceEncoder:
    """Encode texts with a tokenizer, each distinct piece once.

    A byte-level BPE with the usual split pattern never joins a space and the
    word after it to what stands before, nor a word to the mark after it, so
    texts are cut there and the pieces' ids are looked up. For other
    tokenizers, and for texts that hold a special token's string, the whole
    text is encoded.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.cuts = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec.get("normalizer")
        self.special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        # A byte-level vocabulary writes each byte as one character.
        self.n_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.n_bytes[i] = len(token)
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.met_again = np.zeros(0, bool)

    def ids_at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known pieces one after the other, and where each piece's ids start and the last ones end."""
        sizes = self.ends[place + 1] - self.ends[place]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.ends[place] - edges[:-1], sizes)
        at += np.arange(edges[-1])
        return self.ids[at], edges

    def forget(self) -> None:
        """Keep only the pieces that were met again since the last time."""
        kept, pieces = np.flatnonzero(self.met_again), list(self.known)
        self.ids, self.ends = self.ids_at(kept)
        self.known = {pieces[i]: new for new, i in enumerate(kept.tolist())}
        self.met_again = np.zeros(len(kept), bool)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: empty), one after the other, and the number for each text."""
        texts = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        body = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
        ends = ends - ends[0]
        raw = body.tobytes()
        if not self.cuts or any(s in raw for s in self.special):
            found = self.whole([x.decode() for x in texts.to_pylist()])
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(x) for x in found], np.int64)
        after = body[1:]
        word = ((after > 0x20) & (after < 0x7F)) | (after == 0xC3)  # no white space begins with these bytes
        cut = np.zeros(len(body) + 1, bool)
        cut[:-2] = (body[:-1] == 0x20) & word
        pairs = BYTE_PAIRS[body[:-1].astype(np.uint16) << 8 | after]
        cut[1:-1] |= pairs
        # A single line break after such a run stands alone as well.
        cut[2:-1] |= pairs[:-1] & (after[:-1] == 0x0A) & (after[1:] > 0x20) & (after[1:] < 0x7F)
        cut[ends] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)]).dictionary_encode()
        place = self.look_up(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        ids, edges = self.ids_at(place)
        return ids, np.diff(edges[np.searchsorted(cuts, ends)])

    def look_up(self, pieces: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHED_PIECES:
            self.forget()
        place = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(place < 0)
        self.met_again[place[place >= 0]] = True
        new = [pieces[i] for i in missing.tolist()]
        # New pieces that begin with a space are encoded as one text; byte counts tell whose ids are whose.
        inner = [p for p in new if p[:1] == b" " and p[1:2] > b" "]
        ids = self.whole([b"".join(inner).decode()])[0]
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(p) for p in inner], dtype=np.int64)) + 1
        first = [p for p in new if not (p[:1] == b" " and p[1:2] > b" ")]
        found = self.whole([p.decode() for p in first])
        self.known.update(zip(inner + first, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, ids, *found])
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends, self.ends[-1] + len(ids) + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.met_again = np.concatenate([self.met_again, np.zeros(len(new), bool)])
        place[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        return place


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, with the pieces that earlier tasks have met."""
    return PieceEncoder(tokenizer_json)


def _tokenized(tokenizer_json: str, end_id: int):
    """Tokenise a sorted shard into blocks of whole documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block, first = _encoder(tokenizer_json), TaskContext.get().partitionId(), 0, 0
        docs, sizes, parts = [], [], []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            return pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "first": [first], "doc_ids": pa.array([docs], pa.list_(pa.int64())), "lengths": pa.array([sizes], pa.list_(pa.int32())), "ids": [ids.tobytes()], "uses": [np.bincount(ids).tobytes()]})

        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, lengths = encoder(batch.column("text"))
            ends = np.cumsum(lengths)
            parts.append(np.insert(ids, ends, end_id).astype(np.uint32))
            docs += batch.column("doc_id").to_pylist()
            sizes += (lengths + 1).tolist()
            if sum(map(len, parts)) >= BLOCK_TOKENS:
                yield flush()
                first, block = first + sum(map(len, parts)), block + 1
                docs, sizes, parts = [], [], []
        if docs:
            yield flush()

    return run


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up how often the blocks use each token id."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        for uses in batch.column("uses").to_pylist():
            found = np.frombuffer(uses, np.int64)
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": used, "n": total[used]})


def _coded(freq):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # the texts are all encoded, and its pieces fill much of a worker's memory
        table = ans.Table(freq.value)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                raw = one.column("ids")[0].as_py()
                coded = ans.encode(np.frombuffer(raw, np.uint32), table)
                new = {"lanes": pa.array([coded.lanes], pa.int32()), "words": [coded.words.tobytes()], "states": [coded.states.tobytes()], "offsets": pa.array([coded.offsets.tolist()], pa.list_(pa.int64())), "ids_crc32": [zlib.crc32(raw)]}
                yield pa.RecordBatch.from_pydict({c: one.column(c) for c in ("shard", "block", "first", "doc_ids", "lengths")} | new)

    return run


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 0, order: Sequence[Column] = ()) -> None:
    """Tokenise ``docs`` (doc_id, text) in ascending ``order`` (default: by doc_id) and write them to the new folder ``path``.

    Each document ends with ``end_id``; a null text is an empty one, null ids
    come first, repeated rows are all written, and an empty table gives a
    folder without blocks. Other columns are left out.
    """
    spark = docs.sparkSession
    keys = {f"key_{i}": key for i, key in enumerate(order or (F.col("doc_id"), F.xxhash64("text")))}
    ordered = docs.select("doc_id", "text", *(key.alias(name) for name, key in keys.items())).sort(*keys).select("doc_id", "text")
    plain = staged(ordered.mapInArrow(_tokenized(tokenizer_json, end_id), PLAIN), "token-ids", GROUP_BYTES)
    counts = plain.select("uses").mapInArrow(_counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # one row per token of the vocabulary at most
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    total[counts["id"]] = counts["n"]
    freq = ans.scaled(total)
    rows = [(int(i), int(freq[i])) for i in np.flatnonzero(freq)]
    spark.createDataFrame(rows, "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")

    sizes = plain.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    starts = staged(sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")), "token-shards")
    placed = plain.join(small(starts, 16), "shard").withColumn("first", F.col("first") + F.col("shard_start")).drop("shard_start", "uses")
    write_once(placed.mapInArrow(_coded(spark.sparkContext.broadcast(freq)), CODED), f"{path}/blocks")
    free(plain, starts)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token folder: doc_id, start (tokens before it), n_tokens, ids_crc32, and on request ids.

    A block whose ids do not have the checksum they were written with raises an error.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()
    freq = np.zeros(max([r["id"] for r in rows], default=0) + 1, np.uint32)
    freq[[r["id"] for r in rows]] = [r["frequency"] for r in rows]
    shared = spark.sparkContext.broadcast(freq)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ans.Table(shared.value)
        for batch in batches:
            for b in batch.to_pylist():
                sizes = np.array(b["lengths"], np.int64)
                coded = ans.Coded(int(sizes.sum()), b["lanes"], np.frombuffer(b["words"], np.uint32), np.frombuffer(b["states"], np.uint64).reshape(-1, b["lanes"]), np.array(b["offsets"]))
                ids = ans.decode(coded, table)
                if zlib.crc32(ids) != b["ids_crc32"]:
                    raise ValueError(f"block {b['block']} of shard {b['shard']} is damaged")
                ends = np.cumsum(sizes)
                parts = np.split(ids, ends[:-1])
                out = {"doc_id": pa.array(b["doc_ids"], pa.int64()), "start": b["first"] + ends - sizes, "n_tokens": sizes, "ids_crc32": pa.array([zlib.crc32(np.ascontiguousarray(p)) for p in parts], pa.int64())}
                yield pa.RecordBatch.from_pydict(out | ({"ids": pa.array(parts, pa.list_(pa.int32()))} if with_ids else {}))

    return spark.read.parquet(f"{path}/blocks").mapInArrow(run, READ + ", ids array<int>" * with_ids)


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token folder and return what its files say about each document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = shared_folder(docs, "tokens")
    write_tokens(docs, tokenizer_file(), path)
    return read_tokens(spark, path)
