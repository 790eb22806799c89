"""Find benchmark text in documents with an FM-index per shard of documents.

Every window of 13 consecutive words of a benchmark item is searched for; an
item with fewer words is one window. A shard is a few megabytes of documents.
Only stretches of words that all occur in the benchmark, at least as long as
its shortest window, can hold an occurrence; these are indexed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.fm_index import FMIndex
from contrail.llm.tables import append_by_text

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 13
BLOCK_BYTES = 4 << 20
FOUND = "n_words long, hits array<struct<first:int,last:int,start:int,stop:int>>, items array<long>"


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other non-ASCII characters, A-Z lower-cased."""
    return WORD.findall(text.lower())  # bytes.lower changes A-Z only


@dataclass
class Phrases:
    """The distinct windows of some items: right-aligned word numbers (from 1), their lengths, and the items of each."""

    vocabulary: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    item_ends: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int, bytes]], window: int = WINDOW) -> Phrases:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)]
            for at in range(max(1, len(ids) - window + 1)) if ids else ():
                owners.setdefault(tuple(ids[at : at + window]), set()).add(item)
        rows = np.array([(0,) * (window - len(p)) + p for p in owners], np.int64).reshape(-1, window)
        ends = np.cumsum([0, *map(len, owners.values())])
        return cls(vocabulary, rows, np.array([len(p) for p in owners], np.int64), ends, np.array([i for s in owners.values() for i in sorted(s)], np.int64))


def _search(phrases: Phrases, texts: list[bytes]) -> tuple[np.ndarray, list[dict[int, list]], list[list[int]]]:
    """For one shard: words per text, merged hit stretches as (first word, word after), and items per text."""
    number = phrases.vocabulary.get
    ids = [np.fromiter((number(w, 0) for w in words(t)), np.int64) for t in texts]
    n_words = np.array([len(x) for x in ids], np.int64)
    hits: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[list[int]] = [[] for _ in texts]
    # One unknown word after each text keeps stretches apart.
    line = np.concatenate([part for x in ids for part in (x, [0])] + [[0]]).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(n_words + 1)])
    known = np.diff(np.concatenate([[0], line > 0]).astype(np.int8))
    first, last = np.flatnonzero(known == 1), np.flatnonzero(known == -1)
    long = last - first >= (phrases.lengths.min() if len(phrases.lengths) else math.inf)
    first, last = first[long], last[long]
    if not len(first):
        return n_words, hits, items
    sizes = last - first + 1  # with the 0 that ends each
    place = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    index = FMIndex(line[place], len(phrases.vocabulary))
    phrase, lo, hi = index.search(phrases.rows, phrases.lengths)
    if not len(phrase):
        return n_words, hits, items
    counts = hi - lo
    rows = np.arange(counts.sum()) + np.repeat(lo - np.cumsum(counts) + counts, counts)
    at, phrase = place[index.locate(rows)], np.repeat(phrase, counts)
    doc = np.searchsorted(starts, at, "right") - 1

    for d, p in np.unique(np.stack([doc, phrase], 1), axis=0):
        items[d] += phrases.items[phrases.item_ends[p] : phrases.item_ends[p + 1]].tolist()
    cover = np.zeros(len(line) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.lengths[phrase], -1)
    edge = np.diff(np.concatenate([[0], np.cumsum(cover) > 0, [0]]).astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        d = np.searchsorted(starts, a, "right") - 1
        hits[d].append((int(a - starts[d]), int(b - starts[d])))
    return n_words, hits, items


def _spans(text: bytes, hits: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word stretches with their code point positions in the text."""
    if not hits:
        return []
    places = [m.span() for m in WORD.finditer(text.lower())]
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [{"first": a, "last": b, "start": int(chars[places[a][0]]), "stop": int(chars[places[b - 1][1]])} for a, b in hits]


def _finder(phrases) -> Callable:
    def start():
        def find(texts: list[bytes]) -> dict:
            n_words, hits, items = _search(phrases.value, texts)
            return {"n_words": n_words, "hits": [_spans(t, h) for t, h in zip(texts, hits)], "items": [sorted(set(i)) for i in items]}

        return find

    return start


def _merged(a: Column, b: Column) -> Column:
    """The union of two lists of stretches, as few stretches as possible."""
    def add(done: Column, s: Column) -> Column:
        end = F.element_at(done, -1)
        joined = F.struct(end["first"].alias("first"), F.greatest(end["last"], s["last"]).alias("last"), end["start"].alias("start"), F.greatest(end["stop"], s["stop"]).alias("stop"))
        return F.when(F.size(done) == 0, F.array(s)).when(s["first"] <= end["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(F.concat(a, b)), F.slice(a, 1, 0), add)


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """Append n_words, hits, items, n_hit and contaminated to ``docs`` (column ``text``).

    ``hits`` are the merged stretches that benchmark windows cover: word
    numbers first..last and code points start..stop, ends exclusive. ``items``
    are the item_ids found. A document is contaminated if at least a twentieth
    of its words is hit. Null and empty texts have no words and are clean;
    items without words or without an id match nothing. The benchmark is
    searched in blocks of about ``block_bytes``, so no task holds all of it.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = spark.sparkContext.broadcast(Phrases.of([(r["item_id"], r["text"].encode()) for r in part]))
        before = out
        if block:
            before = out.withColumnsRenamed({"hits": "earlier_hits", "items": "earlier_items"})
        out = append_by_text(before, FOUND, _finder(phrases), drop=() if keep_text or block < blocks - 1 else ("text",))
        if block:
            out = out.withColumns({"hits": _merged(F.col("earlier_hits"), F.col("hits")), "items": F.array_union("earlier_items", "items")}).drop("earlier_hits", "earlier_items")
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    out = out.withColumn("n_hit", n_hit)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Benchmark words, items and verdict for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep_text=False)
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(listed, 256).alias("items_sha256"), "contaminated", "hits")
