"""Link texts whose sets of word shingles are similar, by parity sketches.

The hashes of a set's shingles are XORed into a sketch of many segments, each
shingle into one of them. Similar sets of about the same size differ in d
shingles at most, so their sketches differ in d segments at most, and of d + 3
segments three at least are equal. Of large sets so many segments are equal that
a fixed number of them is enough. Texts that share a segment with shingles are
candidates. Unlike texts share empty segments by chance, so these count only
three at a time. A short sketch, in which each shingle flips one bit, differs in no more bits than
the sets differ in shingles; with the sizes it rules out most candidates, and
the sets themselves decide.

Equal sets are one class from the start. Within a segment's bucket, classes are
first compared with one member only; pairs are looked at further only if their
members are not connected by then. So a large group of near copies costs a few
comparisons each. Where it does not, sketches are compared tile by tile, and
only pairs that may be similar leave the task.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import components
from contrail.llm.tables import append_by_text, free, slices, small, staged, temporary, texts
from contrail.llm.tiles import tile_pairs

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SHORT_SKETCH = 16
#: With so many segments, empty ones are left out and only some of the others are looked at:
#: that two similar sets share none of these has a probability of ``MISSED`` at most.
MANY_SEGMENTS = 64
MISSED = 1e-12
#: Many segments are so many times the shingles that can differ, so that more of them are equal.
SPREAD = 1.5
#: Bands of large sets end at so many times their start, so that most sets lie in one zone only.
WIDE_BAND = 1.6
#: Empty segments that texts must have in common to be compared.
EMPTY_TOGETHER = 3
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, A-Z lower-cased; a shorter text is one run."""
    words = WORD.findall(text.lower())
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    out = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        out = _mixed(out * ODD[0] + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(out)


class Bands:
    """Size bands for a similarity of ``percent``: similar sets lie in the same band or in neighbouring ones.

    A band's zone takes all of its sets, and those of the next band that are
    small enough to be similar to one of them.
    """

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            first = self.starts[-1]
            self.starts.append(max(first * 100 // percent + 1, int(first * WIDE_BAND) if self._differ(first) >= MANY_SEGMENTS else 0))
        self.array = np.array(self.starts)
        self.sent = self._sent()

    def _differ(self, last: int) -> int:
        """The most shingles in which similar sets can differ, if the smaller has ``last`` at most."""
        return (100 - self.percent) * (last + last * 100 // self.percent) // (100 + self.percent)

    def _sent(self) -> int:
        """How many of many segments are enough for similar sets to share one that has shingles.

        With x differing shingles a segment, one is equal with a probability of
        exp(-x), and has common shingles with one of 1 - exp(-x * common / differing).
        Segments do not favour one another, so the chances to miss multiply.
        """
        common = self.percent / (100 - self.percent) if self.percent < 100 else math.inf
        most = 1 / SPREAD
        least = most * self.percent / 100 / max(WIDE_BAND, 100 / self.percent)
        equal = min(math.exp(-x) * (1 - math.exp(-x * common)) for x in (most, least))
        return math.ceil(math.log(MISSED) / math.log(1 - equal))

    def zones(self, size: int) -> list[int]:
        band = int(np.searchsorted(self.array, size, "right")) - 1
        return [band, band - 1] if band and self.percent * size <= 100 * (self.starts[band] - 1) else [band]

    def segments(self, zone: int) -> int:
        """``EMPTY_TOGETHER`` more than the shingles in which similar sets of a zone can differ; if these are many, ``SPREAD`` times as many."""
        differ = self._differ(self.starts[zone + 1] - 1)
        return differ + EMPTY_TOGETHER if differ + EMPTY_TOGETHER < MANY_SEGMENTS else int(differ * SPREAD)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """Hashed (zone, segment, bits) of a set, for the zones that it takes part in."""
        if not len(found):
            return np.zeros(0, np.int64)
        out, mixed = [], _mixed(found)
        for zone in self.zones(len(found)):
            n = self.segments(zone)
            place = (found % np.uint64(n)).astype(np.int64)
            sent = n if n < MANY_SEGMENTS else min(n, self.sent)
            here = place < sent
            bits = np.zeros(sent, np.uint64)
            np.bitwise_xor.at(bits, place[here], mixed[here])
            keys = _mixed(_mixed(bits + ODD[0]) ^ (np.arange(sent, dtype=np.uint64) * ODD[2] + np.uint64(zone)))
            full = np.bincount(place[here], minlength=sent) > 0
            out.append(keys[full])
            if n < MANY_SEGMENTS:
                groups = np.array([*combinations(keys[~full], EMPTY_TOGETHER)], np.uint64).reshape(-1, EMPTY_TOGETHER)
                out.append(_mixed((groups * np.array(ODD)).sum(1, dtype=np.uint64)))
        return np.concatenate(out).view(np.int64)


def _short_sketch(found: np.ndarray) -> list[int]:
    flips = np.bincount((_mixed(found) % np.uint64(64 * SHORT_SKETCH)).astype(np.int64), minlength=64 * SHORT_SKETCH)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64).tolist()


def _sketched(width: int, percent: int) -> Callable:
    def start() -> Callable:
        bands = Bands(percent)

        def sketch(batch: list[bytes]) -> dict:
            sets = [shingles(t, width) for t in batch]
            return {"n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "sketch": [_short_sketch(s) for s in sets], "keys": [bands.keys(s) for s in sets]}

        return sketch

    return start


def _may_be_similar(percent: int) -> Callable:
    """Pairs of different components whose sizes and short sketches allow the similarity."""
    def unpack(members: pa.StructArray) -> tuple[np.ndarray, ...]:
        node, root, size, *bits = (members.field(i).to_numpy(zero_copy_only=False) for i in range(3 + SHORT_SKETCH))
        return node, root, size, np.stack(bits, 1).view(np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                a = unpack(batch.column("mine")[i].values)
                b = unpack(batch.column("theirs")[i].values) if batch.column("theirs")[i].is_valid else a
                apart = sum(np.bitwise_count(a[3][:, None, k] ^ b[3][None, :, k]).astype(np.int64) for k in range(SHORT_SKETCH))
                sizes = a[2][:, None], b[2][None, :]
                near = (a[1][:, None] != b[1][None, :]) & ((100 + percent) * apart <= (100 - percent) * (sizes[0] + sizes[1])) & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes))
                x, y = np.nonzero(near)
                found.append((np.maximum(a[0][x], b[0][y]), np.minimum(a[0][x], b[0][y])))
            if found:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

    return run


def _full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The shingles of the classes in ``nodes``, computed anew from the text of one document each."""
    wanted = staged(classes.join(nodes, "node").select("node", "digest", F.col("smallest").alias("doc_id")), "wanted-sets")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = [shingles(t, width) for t in texts(batch)]
            yield pa.RecordBatch.from_pydict({"digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})

    keys = small(wanted.select(F.col("doc_id").alias("wanted_id")).distinct(), 16)
    chosen = docs.select("doc_id", "text").join(keys, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
    found = chosen.select("text").mapInArrow(run, "digest binary, shingles array<long>")
    sets = staged(found.join(wanted.select("node", "digest"), "digest").dropDuplicates(["node"]).select("node", "shingles"), "full-sets")
    free(wanted)
    return sets


def _similar_pairs(pairs: DataFrame, facts: DataFrame, docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough; sets are read only for those that size and sketch allow."""
    side = lambda x: facts.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    apart = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SHORT_SKETCH)), F.lit(0))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    near = staged(near.select("a", "b", "n_a", "n_b"), "near-pairs")
    sets = _full_sets(docs, classes, near.select(F.col("a").alias("node")).union(near.select("b")).distinct(), width)
    full = lambda x: sets.select(F.col("node").alias(x), F.col("shingles").alias(f"set_{x}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    similar = near.join(full("a"), "a").join(full("b"), "b").withColumn("common", common).where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common")))
    similar = staged(similar.select("a", "b"), "similar-pairs")
    free(near, sets)
    return similar


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_hash, n_shingles, component_id and group for every row of ``docs`` (doc_id, text).

    Two texts are linked if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent``. Rows that links connect have the same
    ``group``; component_id is the smallest doc_id among them. A text of fewer
    words is one shingle. Null and blank texts have no shingles and no links,
    and a row with a null doc_id still links others. Further columns are left
    out.
    """
    rows = append_by_text(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), "n_shingles long, digest binary, sketch array<long>, keys array<long>", _sketched(width, percent), drop=("text",))
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "shingled")
    classes = staged(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("doc_id").alias("smallest")), "set-classes")
    chosen = rows.join(classes.select(F.col("node").alias("row")), "row", "left_semi")
    facts = staged(chosen.select(F.col("row").alias("node"), "n_shingles", "sketch"), "set-facts")

    keyed = chosen.select(F.col("row").alias("node"), F.explode("keys").alias("key"))
    shared = staged(keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("other")).where("other > pivot").select("key", "pivot"), "shared-segments")
    members = staged(keyed.join(shared, "key"), "segment-members")
    free(shared)
    pairs = staged(members.where("node > pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), "first-pairs")
    links = _similar_pairs(pairs, facts, docs, classes, width, percent)
    free(pairs)

    # Members of a bucket that are still apart are compared with one another.
    with temporary(docs.sparkSession) as keep:
        joined = keep(staged(components(links), "first-components"))
    placed = members.select("key", "node").join(joined, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    apart = staged(placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key"), "open-segments")
    bits = [F.get("sketch", F.lit(i)).alias(f"bits_{i}") for i in range(SHORT_SKETCH)]
    left = placed.join(apart, "key").join(facts, "node").select("key", "node", "root", "n_shingles", *bits)
    with temporary(docs.sparkSession) as keep:
        rest = tile_pairs(left, "key").mapInArrow(_may_be_similar(percent), "a long, b long").distinct()
        more = keep(_similar_pairs(rest, facts, docs, classes, width, percent))
    free(members, joined, apart, facts)

    with temporary(docs.sparkSession) as keep:
        roots = keep(staged(components(links.union(more)), "components"))
    named = classes.join(roots, "node", "left").select("digest", "smallest", F.coalesce("root", "node").alias("root"))
    least = staged(named.groupBy("root").agg(F.min("smallest").alias("component_id")), "component-names")
    named = staged(named.join(least, "root").select("digest", "component_id", "root"), "named-classes")
    some = F.col("n_shingles") > 0
    out = rows.select("doc_id", "text_hash", "n_shingles", "digest", "row").join(named, "digest", "left")
    return out.select("doc_id", "text_hash", "n_shingles", F.when(some, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), F.when(some, F.col("root")).otherwise(F.col("row")).alias("group"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of similar texts: the one with the smallest doc_id, then text hash.

    Blank texts are groups of their own. Rows repeated in doc_id and text are
    one document. All columns are kept.
    """
    key = ["doc_id", "text_hash"]
    with temporary(docs.sparkSession) as keep:
        groups = keep(staged(similar_groups(docs, width, percent).select(*key, "group"), "groups"))
    best = staged(groups.groupBy("group").agg(F.min(F.struct(*key)).alias("best")).select("best.*").distinct(), "survivors")
    repeated = staged(groups.groupBy(*key).count().where("count > 1").select(*key), "repeated-rows")
    free(groups)
    row = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))

    def matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keys = small(keys.toDF("key_id", "key_hash"), 24)
        return rows.join(keys, F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("text_hash") == F.col("key_hash")), how)

    kept = matching(row, best, "left_semi")
    once = matching(kept, repeated, "left_semi").dropDuplicates(key)
    return matching(kept, repeated, "left_anti").union(once).select("row.*")


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of ``similar_groups``."""
    return similar_groups(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def linked_documents(spark, data_dir: str) -> DataFrame:
    """Components of all documents with at least 90 % of their three-word shingles in common."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), width=3, percent=90)
