"""Link near-duplicate vectors by sorted projection passes.

In each pass, vectors are ordered by a string of random hyperplane signs, so
that similar ones stand close together, and compared with a bounded window of
neighbours. The first passes also show how many signs a vector shares with those
a window away. Where vectors lie close together these are many, and a linked pair
seldom falls into one window: such groups get the further passes that they need,
or all their pairs are compared if that is less work.

Links found in all passes are united into components. All links of a vector lie
in its component, where they are then counted exactly, tile against tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import components, spanning_links
from contrail.llm.tables import small, staged
from contrail.llm.tiles import tile_pairs

LEAST_COSINE = 0.93
WINDOW = 32
RECALL = 0.995
SIGNS = 64
BLOCK = 256
#: Further passes are made so many at a time, which bounds the hyperplanes in memory.
ROUND = 32


def unit_vectors(column: pa.Array) -> list[bytes | None]:
    """Vectors scaled to length 1 as double-precision bytes; null for those that are null, empty, zero or not finite."""
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null components become NaN
    sizes = np.array([0 if n is None else n for n in pc.list_value_length(column).to_pylist()], np.int64)
    out: list[bytes | None] = [None] * len(sizes)
    some = np.flatnonzero(sizes)
    if len(some):
        sizes = sizes[some]
        starts = np.cumsum(sizes) - sizes
        with np.errstate(all="ignore"):
            scaled = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
            unit = scaled / np.repeat(np.sqrt(np.add.reduceat(scaled * scaled, starts)), sizes)
        good = np.isfinite(np.add.reduceat(unit, starts))
        for row, lo, n, ok in zip(some, starts, sizes, good):
            out[row] = unit[lo : lo + n].tobytes() if ok else None
    return out


def passes_for(rows: int, least_cosine: float, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a pair at the limit has met in some window with probability ``recall``, if each sign halves the rows.

    A pair stays together as long as its leading signs agree, until about a
    window of vectors share them; each sign agrees with chance 1 - angle / pi.
    """
    agree = (1 - math.acos(least_cosine) / math.pi) ** max(1.0, math.log2(max(2, rows) / window))
    return math.ceil(math.log(1 - recall) / math.log(1 - agree))


def _further_passes(passes: int, least_cosine: float, recall: float):
    """Groups for which ``passes`` do not reach ``recall``, with the number that does; null where comparing all pairs moves fewer rows."""
    def run(table: pa.Table) -> pa.Table:
        shared, n = (table.column(c).to_numpy() for c in ("shared", "n"))
        seen = shared >= 0
        meet = (1 - math.acos(least_cosine) / math.pi) ** (shared[seen] + 1.0)
        tries = np.arange(passes, max(passes, math.isqrt(int(n.sum()) // passes) // 4) + 1)  # all pairs take a copy of each row per tile
        enough = [t for t in tries if n[seen] @ (1 - meet) ** t <= (1 - recall) * n[seen].sum()][:1]
        out = table.select(["label", "length"]).slice(0, 0 if enough == [passes] else 1)
        return out.append_column("turns", pa.array([int(t) for t in enough] or [None], pa.int32()).slice(0, out.num_rows))

    return run


def _signed(first: int, passes: int):
    """A row per vector and pass, with the vector's signs in that pass; ``first`` passes went before."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                units = [np.frombuffer(u) for u in part.column("unit").to_pylist()]
                signs = []
                for u in units:
                    if len(u) not in planes:
                        planes[len(u)] = np.random.default_rng([len(u), first]).normal(size=(len(u), passes * SIGNS))
                    signs.append(u @ planes[len(u)] > 0)
                packed = np.packbits(np.array(signs), axis=1).reshape(len(units), passes, -1)
                for p in range(passes):
                    yield pa.RecordBatch.from_arrays([pa.array([p] * len(units), pa.int32()), pa.array([k.tobytes() for k in packed[:, p]]), *(part.column(c) for c in ("label", "row", "unit"))], ["turn", "signs", "label", "row", "unit"])

    return run


def _neighbours(least_cosine: float, window: int):
    """Compare each vector with the ``window`` before it; one link per vector is enough to connect what belongs together.

    Further rows count the vectors of a group by the leading signs they share
    with the vector a window before them; -1 if there is none or the two link.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: tuple[list[int], list[int]] = ([], [])
        rows = ((r["turn"], r["label"], len(r["unit"]), r["row"], r["unit"], r["signs"]) for b in batches for lo in range(0, b.num_rows, BLOCK) for r in b.slice(lo, BLOCK).to_pylist())
        for (_, label, length), group in groupby(rows, key=lambda r: r[:3]):
            ids, units, signs = np.zeros(0, np.int64), None, np.zeros(0, np.uint64)
            shared = np.zeros(SIGNS + 2, np.int64)
            while part := [r for _, r in zip(range(BLOCK), group)]:
                old = len(ids)
                ids = np.concatenate([ids, [r[3] for r in part]]).astype(np.int64)
                signs = np.concatenate([signs, np.frombuffer(b"".join(r[5] for r in part), ">u8").astype(np.uint64)])
                new = np.stack([np.frombuffer(r[4]) for r in part])
                units = new if units is None else np.concatenate([units, new])
                cosines = new @ units.T
                i, j = np.nonzero(cosines >= least_cosine)
                near = (j < i + old) & (j >= i + old - window)
                links[0].extend(ids[i[near] + old].tolist())
                links[1].extend(ids[j[near]].tolist())
                at = np.arange(max(0, window - old), len(new))
                at = at[cosines[at, at + old - window] < least_cosine]
                differ = np.frexp((signs[at + old] ^ signs[at + old - window]).astype(np.float64))[1]  # bits from the first unlike sign on
                shared += np.bincount(SIGNS + 1 - np.minimum(differ, SIGNS), minlength=len(shared))
                shared[0] += len(new) - len(at)
                ids, units, signs = ids[-window:], units[-window:], signs[-window:]
            links = tuple(map(list, zip(*spanning_links(*links)))) or ([], [])
            if shared[1:].any():
                some = np.flatnonzero(shared)
                yield _found(label=pa.array([label] * len(some)), length=pa.array([length] * len(some), pa.int32()), shared=pa.array(some - 1, pa.int32()), n=pa.array(shared[some]))
        yield _found(a=pa.array(links[0], pa.int64()), b=pa.array(links[1], pa.int64()))

    return run


FOUND = {"a": pa.int64(), "b": pa.int64(), "label": pa.string(), "length": pa.int32(), "shared": pa.int32(), "n": pa.int64()}


def _found(**columns: pa.Array) -> pa.RecordBatch:
    """Links (a, b) or counts (the other columns); the rest is null."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, kind)) for c, kind in FOUND.items()], list(FOUND))


def _compared(batches: Iterable[pa.RecordBatch], least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray | None, np.ndarray]]:
    """Per pair of tiles: the rows of both (None: one tile within itself) and which of them link."""
    def unpack(tile: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        return np.array([r["row"] for r in tile], np.int64), np.stack([np.frombuffer(r["unit"]) for r in tile])

    for r in (r for b in batches for i in range(b.num_rows) for r in b.slice(i, 1).to_pylist()):
        ids, a = unpack(r["mine"])
        if r["theirs"] is None:
            linked = a @ a.T >= least_cosine
            np.fill_diagonal(linked, False)
            yield ids, None, linked
        else:
            others, b = unpack(r["theirs"])
            yield ids, others, a @ b.T >= least_cosine


def _tile_counts(least_cosine: float):
    """Number of links of the vectors of two tiles with each other, or of one tile within itself."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, others, linked in _compared(batches, least_cosine):
            if others is not None:
                yield pa.RecordBatch.from_pydict({"row": others, "n": linked.sum(0)})
            yield pa.RecordBatch.from_pydict({"row": ids, "n": linked.sum(1)})

    return run


def _tile_links(least_cosine: float):
    """Links that connect all vectors of two tiles, or of one tile, that belong together."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, others, linked in _compared(batches, least_cosine):
            others = ids if others is None else others
            i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            a, b = np.concatenate([ids[i], ids[linked[:, j].argmax(0)]]), np.concatenate([others[linked[i].argmax(1)], others[j]])
            # The first link of each vector connects nearly all; only links between what is still apart are added one by one.
            root = dict(spanning_links(a.tolist(), b.tolist()))
            mine, theirs = (np.array([root.get(x, x) for x in side.tolist()]) for side in (ids, others))
            i, j = np.nonzero(linked & (mine[:, None] != theirs))
            links = spanning_links([*a.tolist(), *ids[i].tolist()], [*b.tolist(), *others[j].tolist()])
            yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _pass_links(vectors: DataFrame, first: int, passes: int, least_cosine: float, window: int) -> DataFrame:
    """What ``passes`` passes over ``vectors`` (label, row, unit) find, after ``first`` others."""
    order = ["turn", "label", F.length("unit"), "signs", "row"]
    signed = staged(vectors.select("label", "row", "unit").mapInArrow(_signed(first, passes), "turn int, signs binary, label string, row long, unit binary"), "vector-signs")
    return staged(signed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(least_cosine, window), "a long, b long, label string, length int, shared int, n long"), "vector-neighbours")


def _links(vectors: DataFrame, least_cosine: float, window: int, recall: float) -> DataFrame:
    """Links (a, b) that connect the ``vectors`` (label, row, unit) that belong together."""
    passes = passes_for(vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0, least_cosine, window, recall)
    found = _pass_links(vectors, 0, passes, least_cosine, window)
    links = found.where("a is not null").select("a", "b")
    shared = found.where("label is not null").groupBy("label", "length", "shared").agg(F.sum("n").alias("n"))
    dense = staged(shared.groupBy("label", "length").applyInArrow(_further_passes(passes, least_cosine, recall), "label string, length int, turns int"), "dense-groups")
    most, tiled = dense.agg(F.max("turns"), F.count_if(F.col("turns").isNull())).first()
    if most or tiled:
        members = vectors.withColumn("length", F.length("unit")).join(small(dense, 64), ["label", "length"])
    if tiled:
        pairs = tile_pairs(members.where("turns is null").select(F.struct("label", "length").alias("group"), "row", "unit"), "group")
        links = links.union(staged(pairs.mapInArrow(_tile_links(least_cosine), "a long, b long"), "dense-links"))
    for first in range(passes, most or 0, ROUND):
        more = _pass_links(members.where(F.col("turns") > first), first, min(ROUND, most - first), least_cosine, window)
        links = links.union(more.where("a is not null").select("a", "b"))
    return links


def _count_links(vectors: DataFrame, places: DataFrame, least_cosine: float) -> DataFrame:
    """row and n_links of all vectors in components (row, root); only counts leave the tasks."""
    pairs = tile_pairs(vectors.join(places, "row").select("root", "row", "unit"), "root")
    return staged(pairs.mapInArrow(_tile_counts(least_cosine), "row long, n long").groupBy("row").agg(F.sum("n").alias("n_links")), "vector-links")


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, window: int = WINDOW, recall: float = RECALL) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label and length are linked if their cosine is at least
    ``least_cosine``. component_id is the smallest vec_id reachable by links;
    the row that has it is kept. Vectors that are null, empty, zero or hold null
    or non-finite components, and those without a label, link with nothing.
    Repeated rows are vectors of their own and link with each other. Further
    columns are left out.
    """
    def scale(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("label"), pa.array(unit_vectors(b.column("embedding")), pa.binary())], ["vec_id", "label", "unit"])

    given = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    rows = staged(given.mapInArrow(scale, "vec_id long, label string, unit binary").withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = rows.where("label is not null and unit is not null")
    links = _links(usable, least_cosine, window, recall)
    places = staged(components(links).toDF("row", "root"), "vector-components")
    counts = _count_links(usable.select("row", "unit"), places, least_cosine)
    names = staged(rows.select("row", "vec_id").join(places, "row").groupBy("root").agg(F.min("vec_id").alias("component_id")), "component-names")
    found = staged(places.join(small(names, 16), "root").join(counts, "row").select("row", "component_id", "n_links"), "linked-vectors")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    out = rows.select("row", "vec_id").join(found, "row", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def linked_vectors(spark, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label"))
