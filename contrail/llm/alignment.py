"""Align the tokens of two tokenizers, and tell how usual each link between them is.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends; an A
token and a B token of one group are linked. The ends are merged piece by piece
along the merge path. Since neither tokenizer joins a word to the space after it,
each distinct word of a block of texts is encoded and aligned once.

A link's count is the number of documents that hold it. Blocks send each of their
links once, not once for every document, and get the counts back the same way.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.merge_path import common_groups
from contrail.llm.tables import free, slices, staged, texts
from contrail.llm.token_files import tokenizer_file

CACHED_WORDS = 200_000
#: Text without spaces makes long words, whose tokens and links need far more memory.
CACHED_BYTES = 64 << 20
#: A block is a row of a few megabytes, so a task holds few of them while it writes or reads their table.
GROUP_BYTES = 16 << 20
BLOCK_BYTES = 2 << 20
#: New words are encoded so many bytes at a time; the tokenizers slow down on longer texts.
ENCODED_BYTES = 1 << 15
LINKS_AT_ONCE = 1 << 22
FACTS = ["n_a", "n_b", "n_groups", "n_links"]
BLOCK = "doc_ids array<long>, " + ", ".join(f"{f} array<long>" for f in FACTS) + ", groups array<string>, words binary, text_ends binary, links binary, times binary, word_ends binary, pairs array<long>, in_docs array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "


class ByteLevel:
    """A byte-level BPE of the tokenizers library; strings of special tokens are plain text to it."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec.get("normalizer")
        # Such a vocabulary writes a printable byte as itself and the others, in order, as the characters from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()

    def encode(self, text: bytes) -> list[int]:
        """Ids of a text that begins with a space."""
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids


class Pieces:
    """A sentencepiece model that puts a space before each text."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.model.piece_to_id("▁")

    def encode(self, text: bytes) -> list[int]:
        """Ids of a text that begins with a space, which the model adds itself."""
        return self.model.encode(text[1:].decode(), num_threads=1) if len(text) > 1 else [self.space]


def _solid(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a character that ends with these two bytes is surely not white space: printable ASCII or an accented Latin letter."""
    return ((last > 0x20) & (last < 0x7F)) | ((before == 0xC3) & (last >= 0x80))


class Aligner:
    """Words that were met, with their token counts, groups and links."""

    def __init__(self, a: ByteLevel, b: Pieces) -> None:
        self.a, self.b = a, b
        self.n_a, self.n_b = (np.array([len(x) for x in t.bytes], np.int64) for t in (a, b))
        self.by_word = a.by_word and b.by_word
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.held = 0  # bytes
        self.facts = np.zeros((0, len(FACTS)), np.int64)  # a word without tokens has -1
        self.pairs, self.times, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def cut(self, body: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct words (numbers of this class), the word at each place of the texts, and the first place of each text."""
        line = np.frombuffer(body, np.uint8)
        first = np.zeros(len(line), bool)
        if self.by_word:
            first[2:] = (line[2:] == 0x20) & _solid(line[:-2], line[1:-1])
        first[starts] = True
        cuts = np.append(np.flatnonzero(first), len(line))
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(body)]).dictionary_encode()
        return self.look_up(words.dictionary.to_pylist()), words.indices.to_numpy(), np.searchsorted(cuts, starts)

    def look_up(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > CACHED_WORDS or self.held > CACHED_BYTES:
            self.forget()
        new = [w for w in words if w not in self.known]
        tail = np.frombuffer(b"".join((b"  " + w)[-2:] for w in new), np.uint8).reshape(-1, 2)
        solid = _solid(tail[:, 0], tail[:, 1]) if self.by_word else np.zeros(len(new), bool)
        together = [w for w, s in zip(new, solid) if s]
        if together and not self.learn(together):
            solid[:] = False
        for w in (w for w, s in zip(new, solid) if not s):
            if not self.learn([w]):
                self.add([w], np.full((1, len(FACTS)), -1), [""], *np.zeros((3, 0), np.int64))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def learn(self, words: list[bytes]) -> bool:
        """Encode words as one text and align them; false if the tokens do not make up these words."""
        text = b"".join(words)
        ends = np.cumsum([len(w) for w in words])
        starts = [0, *ends[np.flatnonzero(np.diff(ends // ENCODED_BYTES))], len(text)]
        ids = [np.concatenate([np.array(t.encode(text[lo:hi]), np.int64) for lo, hi in zip(starts, starts[1:])]) for t in (self.a, self.b)]
        if any(b"".join(map(t.bytes.__getitem__, i.tolist())) != text for t, i in zip((self.a, self.b), ids)):
            return False
        a, b = ids
        ends_a, ends_b = np.cumsum(self.n_a[a]), np.cumsum(self.n_b[b])
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        if (ends_a[last_a] != ends).any() or (ends_b[last_b] != ends).any():
            return False
        group_a, group_b = common_groups(ends_a, ends_b)
        per_a, per_b = np.bincount(group_a), np.bincount(group_b)
        word = np.searchsorted(ends_a[np.cumsum(per_a) - 1], ends) + 1  # groups up to the end of each word
        links = np.concatenate([[0], np.cumsum(per_a * per_b)])[word]
        facts = np.diff(np.stack([last_a + 1, last_b + 1, word, links], 1), axis=0, prepend=0)
        self.add(words, facts, _written(a, b, group_a, group_b, per_a, per_b, word), *self.linked(a, b, group_a, per_b, np.searchsorted(ends, ends_a)))
        return True

    def linked(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, per_b: np.ndarray, word_a: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct links as word, pair and number of times; some A tokens at a time."""
        first_b, found = np.cumsum(per_b) - per_b, []
        many = per_b[group_a]
        part = np.cumsum(many) // LINKS_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(a)]
        for lo, hi in zip(edges, edges[1:]):
            n = many[lo:hi]
            at = np.repeat(first_b[group_a[lo:hi]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            pair, word = np.repeat(a[lo:hi], n) * len(self.n_b) + b[at], np.repeat(word_a[lo:hi], n)
            found.append(_counted(word, pair, np.ones(len(pair), np.int64)))
        return found[0] if len(found) == 1 else _counted(*(np.concatenate(x) for x in zip(*found)))

    def add(self, words: list[bytes], facts: np.ndarray, groups: list[str], word: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.groups += groups
        self.held += sum(map(len, words)) + sum(map(len, groups)) + pairs.nbytes + times.nbytes
        self.facts = np.concatenate([self.facts, facts])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.bincount(word, minlength=len(words)))])


def _counted(word: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum ``times`` per word and pair."""
    order = np.lexsort((pair, word))
    word, pair, times = word[order], pair[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (pair[1:] != pair[:-1])]))
    return word[first], pair[first], np.add.reduceat(times, first)


def _written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, per_a: np.ndarray, per_b: np.ndarray, word: np.ndarray) -> list[str]:
    """Each word's groups as ``a1,a2|b1;``: A and B ids in order."""
    line = np.empty(len(a) + len(b), np.int64)
    sign = np.full(len(line), ",")
    done_a, done_b = np.cumsum(per_a), np.cumsum(per_b)
    line[np.arange(len(a)) + (done_b - per_b)[group_a]] = a
    line[np.arange(len(b)) + done_a[group_b]] = b
    sign[done_a + done_b - per_b - 1] = "|"
    sign[done_a + done_b - 1] = ";"
    marked = [f"{i}{s}" for i, s in zip(line.tolist(), sign.tolist())]
    edges = [0, *(done_a + done_b)[word - 1].tolist()]
    return ["".join(marked[lo:hi]) for lo, hi in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """One for all tasks of a Python worker, with the words that earlier tasks have met."""
    return Aligner(ByteLevel(tokenizer_json), Pieces(model))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting alone."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]]


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=0) if len(starts) else values[:0]


def _block(aligner: Aligner, ids: list, found: list[bytes], hashed: bool) -> dict[str, object]:
    """One block of texts: what is known of each, its words, and the links of the words."""
    full = [i for i, t in enumerate(found) if t]
    body = b"".join(b" " + found[i] for i in full)
    starts = np.cumsum([0] + [len(found[i]) + 1 for i in full])[:-1]
    numbers, places, first = aligner.cut(body, starts)
    whole = np.minimum.reduceat(aligner.facts[numbers[places], 0], first) >= 0 if full else np.zeros(0, bool)
    ends = np.append(first[1:], len(places))
    facts = np.zeros((len(found), len(FACTS)), np.int64)
    groups = [""] * len(found)
    facts[full] = np.where(whole[:, None], _sums(aligner.facts[numbers[places]], first), 0)
    every = numbers[places].tolist()
    for i, lo, hi, good in zip(full, first, ends, whole):
        if good:
            written = "".join(map(aligner.groups.__getitem__, every[lo:hi]))[:-1]
            groups[i] = hashlib.sha256(written.encode()).hexdigest() if hashed else written

    # Words of texts without tokens are left out, and then words are numbered within the block.
    places = places[np.repeat(whole, ends - first)]
    used, words = np.unique(places, return_inverse=True)
    numbers = numbers[used]
    n_words = np.zeros(len(found), np.int64)
    n_words[full] = np.where(whole, ends - first, 0)
    text_ends = np.cumsum(n_words)
    n = aligner.ends[numbers + 1] - aligner.ends[numbers]
    at = np.repeat(aligner.ends[numbers] - np.cumsum(n) + n, n) + np.arange(n.sum())
    pairs = _distinct(aligner.pairs[at])
    links = np.searchsorted(pairs, aligner.pairs[at])

    # In how many texts is each pair? Each text's distinct words first, then their distinct pairs.
    text, word = np.divmod(_distinct(np.repeat(np.arange(len(found)), n_words) * max(1, len(numbers)) + words), max(1, len(numbers)))
    m, firsts = n[word], np.cumsum(n) - n
    held = np.repeat(text, m) * max(1, len(pairs)) + links[np.repeat(firsts[word] - np.cumsum(m) + m, m) + np.arange(m.sum())]
    in_docs = np.bincount(_distinct(held) % max(1, len(pairs)), minlength=len(pairs))
    small = {"words": words, "text_ends": text_ends, "links": links, "times": aligner.times[at], "word_ends": np.cumsum(n)}
    return {"doc_ids": ids, "groups": groups, "pairs": pairs, "in_docs": in_docs} | dict(zip(FACTS, facts.T)) | {k: v.astype(np.int32).tobytes() for k, v in small.items()}


def _aligned(tokenizer_json: str, model: bytes, hashed: bool):
    lists = ["doc_ids", *FACTS, "pairs", "in_docs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, model)
        for batch in _gathered(batches):
            out = _block(aligner, batch.column("doc_id").to_pylist(), texts(batch), hashed)
            names = [c.split()[0] for c in BLOCK.split(", ")]
            types = {c: pa.list_(pa.int64()) for c in lists} | {"groups": pa.list_(pa.string())}
            yield pa.RecordBatch.from_arrays([pa.array([out[c]], types.get(c, pa.binary())) for c in names], names)

    return run


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches and cut large ones, so that each holds about ``BLOCK_BYTES`` of text."""
    held, size = [], 0
    for batch in slices(batches, "text", BLOCK_BYTES):
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of links over words, and those of words over texts."""
    _aligner.cache_clear()  # all texts are encoded by now, and blocks need the memory
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda c: batch.column(c)[row]
            words, text_ends, links, times, word_ends = (np.frombuffer(get(c).as_py(), np.int32) for c in ("words", "text_ends", "links", "times", "word_ends"))
            counts = get("counts").values
            score = np.zeros((len(counts), 2), np.int64)
            if len(counts):
                score[counts.field("place").to_numpy()] = np.stack([counts.field("best").to_numpy(), counts.field("count").to_numpy()], 1)
            total = lambda values, ends: np.diff(np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(values, 0)])[np.concatenate([[0], ends])], axis=0)
            best, count = total(total(score[links] * times[:, None], word_ends)[words], text_ends).T
            yield pa.RecordBatch.from_pydict({"doc_id": get("doc_ids").values} | {f: get(f).values for f in FACTS} | {"n_best": best, "count_sum": count, "groups": get("groups").values})


def align_tokenizers(docs: DataFrame, tokenizer_json: str, model: bytes, hashed: bool = False) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups for every row of ``docs`` (doc_id, text).

    A encodes a space and the text, B the text, to which it adds the space.
    n_best counts the links that no other link of their A token exceeds in
    number of documents; count_sum adds up these numbers. ``groups`` lists the
    ids as ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 if ``hashed``. Texts that are
    null or empty, or that a tokenizer changes, have no tokens. Repeated rows
    count as documents of their own; other columns are left out.
    """
    blocks = staged(docs.select("doc_id", "text").mapInArrow(_aligned(tokenizer_json, model, hashed), BLOCK).withColumn("block", F.monotonically_increasing_id()), "aligned-texts", GROUP_BYTES)
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("place", "x")).select("block", "place", "x.pairs", "x.in_docs")
    n_b = len(Pieces(model).bytes)
    counts = held.groupBy(F.col("pairs")).agg(F.sum("in_docs").alias("count"))
    highest = Window.partitionBy(F.floor(F.col("pairs") / n_b))  # as many rows as B has tokens at most
    counts = staged(counts.withColumn("best", (F.col("count") == F.max("count").over(highest)).cast("long")), "link-counts")
    back = held.join(counts, "pairs").groupBy("block").agg(F.collect_list(F.struct("place", "count", "best")).alias("counts"))  # a block's own links
    back = staged(back, "block-counts", GROUP_BYTES)
    free(counts)
    empty = F.array().cast(back.schema["counts"].dataType)
    scored = blocks.drop("pairs", "in_docs").join(back, "block", "left").withColumn("counts", F.coalesce("counts", empty))
    return scored.mapInArrow(_scored, RESULT + "groups string")


def piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A sentencepiece model file in ``folder`` (default: the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokenizers(docs, tokenizer_file(), piece_model(), hashed=True).withColumnRenamed("groups", "groups_sha256")
