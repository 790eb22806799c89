"""Shared helpers: staged tables, size-checked joins, row slices inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contrail.session import checkpoint_dir

BROADCAST_BYTES = 8 << 20
SLICE_BYTES = 4 << 20
#: Folders of the tables that this process has staged and not deleted, by table and in order.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_STAGED: list[str] = []


def shared_folder(df: DataFrame, name: str) -> str:
    """A new folder of this run in the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then restart from files that outlive any executor, and nothing
    upstream runs twice. The shuffle files of the write are dropped with it.
    Tasks hold a row group in memory; give ``group_bytes`` if rows are large.
    """
    path = shared_folder(df, name)
    write_once(df, path, group_bytes)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[out] = path
    _STAGED.append(path)
    return out


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    _STAGED.remove(path)


def free(*tables: DataFrame) -> None:
    """Delete tables that ``staged`` returned, once everything computed from them has been staged itself."""
    for df in tables:
        _delete(df.sparkSession, _FOLDERS.pop(df))


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged within the block at its end, except those given to the function that it hands out."""
    first, kept = len(_STAGED), set()

    def keep(df: DataFrame) -> DataFrame:
        kept.add(_FOLDERS[df])
        return df

    yield keep
    for path in _STAGED[first:]:
        if path not in kept:
            _delete(spark, path)


def write_once(df: DataFrame, path: str, group_bytes: int | None = None) -> None:
    """Write ``df`` as Parquet and free the shuffle files behind it, which nothing reads again.

    With ``group_bytes``, a row group ends there. By default its size is first
    looked at after 100 rows, however large they are.
    """
    options = {"parquet.block.size": group_bytes, "parquet.page.size.row.check.min": 1} if group_bytes else {}
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        df.write.options(compression="zstd", **options).parquet(path)
    finally:
        conf.set(key, before)


def file_order() -> list[Column]:
    """Sort keys that give the rows of a table read from Parquet files the order in which Spark wrote them.

    Part numbers have five digits or more, so longer file names come later.
    """
    name = F.col("_metadata.file_name")
    return [F.length(name), name, F.col("_metadata.row_index")]


def small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a staged ``df`` for broadcast if its rows prove to fit ``BROADCAST_BYTES``; else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows whose ``column`` holds about ``most`` bytes at most (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            if hi > lo:
                yield batch.slice(lo, hi - lo)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a string column; null gives the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def append_by_text(df: DataFrame, schema: str, start: Callable[[], Callable[[list[bytes]], dict]], column: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Append the columns of ``schema``, computed in Python from a text column, to ``df``.

    ``start`` runs once per task and returns a function from a list of UTF-8
    texts (null: empty) to a dict of values per text. Texts arrive a few
    megabytes at a time. New columns replace input columns of the same name;
    those in ``drop`` are left out.
    """
    new = StructType.fromDDL(schema)
    gone = {f.name.lower() for f in new} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    types = {f.name: f.type for f in to_arrow_schema(new)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in slices(batches, column):
            found = work(texts(batch, column))
            arrays = [batch.column(f.name) for f in kept] + [pa.array(found[name], kind) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays(arrays, [*(f.name for f in kept), *types])

    return df.mapInArrow(run, StructType([*kept, *new]))


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """Texts with their ``label``: all rows of ``labels`` (doc_id, label 0 or 1), or an even draw of about ``most_rows``.

    The draw goes by a hash of doc_id, so reruns agree. Its bound is what makes
    the broadcast safe. Labels that are null or contradict each other are left out.
    """
    clear = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
    share = min(1.0, most_rows / max(1, clear.count()))
    drawn = clear.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "label")), "doc_id")
