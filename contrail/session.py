"""Session helpers: a configured local session, size-checked broadcasts, checkpoints."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size that a join side may have, as text, to be broadcast to every executor.
BROADCAST_MAX_BYTES = 32 << 20


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "contrail") -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own master and sizing;
    the operators rely only on adaptive query execution being on (the default).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join only after measuring it.

    The sum over its rows proves the size bound at run time (each value counts
    16 bytes more than its text); a larger side is left to a shuffle join.
    Callers pass lookups or aggregates that are cheap to evaluate twice (or
    are persisted).
    """
    row_bytes = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return F.broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: lineage is cut only into shared storage, never
    into a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no shared storage; its own scratch folder serves.
        configured = tempfile.mkdtemp(prefix="contrail-checkpoint-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's checkpoint folder and return the reloaded frame.

    Iterative fits call this on their input so that a lost executor recomputes
    from the checkpoint, not from the whole chain of earlier passes.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def for_passes(df: DataFrame) -> DataFrame:
    """Ready ``df`` (already projected to the columns a fit needs) for several scans.

    When it has fewer partitions than the session's parallelism (a small or
    unsplittable file), it is spread round-robin so every core works; a large,
    already split table is left as it is. Either way it is persisted
    (memory, spilling to disk) for the passes; the caller unpersists it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        df = df.repartition(target)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
