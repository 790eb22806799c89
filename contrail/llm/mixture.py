"""Mix sources to target weights along a training curriculum.

Each source has a weight that moves linearly from a start to an end value while
training goes on. The mean weight sets how many words the mix takes from the
source; the integral of the weight over time, inverted, turns "the n-th word
taken from this source" into a training position. Sorting by position gives a
corpus in which every stretch follows the schedule.

Only DataFrame functions are used. Running word totals need no group in one
task: each source is dealt into about sqrt(rows) hashed buckets, bucket totals
are summed up first, and rows are ordered inside their small bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.tables import staged

# (weight at the start, weight at the end) of training, dealt to the sources in code point order and repeated.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _repeating(values: list[float], rank: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, schedule=SCHEDULE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source of ``sizes`` (key, no_source, source_size): the words to take, and how its weight leans to the end.

    All words together are shared by mean weight. A source gives at most
    ``most_copies`` times its size; what it cannot give is shared again among
    the others. With sources in order of (limit / weight), the common level of
    the uncapped ones is the largest of "words left / weight left", so one
    ordered pass over the few source rows settles it.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy("no_source", "key")
    rank = F.row_number().over(by_name) - 1
    limit = most_copies * F.col("source_size")
    before = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), "no_source", "key")
    earlier, everything = before.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    left = lambda c, total: F.sum(total).over(everything) - F.coalesce(F.sum(c).over(earlier), F.lit(0))
    return (
        sizes.withColumn("weight", _repeating([(a + b) / 2 for a, b in schedule], rank))
        .withColumn("lean", _repeating([(b - a) / (b + a) for a, b in schedule], rank))
        .withColumn("limit", limit.cast("double"))
        .withColumn("level", left("limit", "source_size") / left("weight", "weight"))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything)))
        .select("key", "no_source", "source_size", "target", "lean")
    )


def plan_mix(docs: DataFrame, schedule=SCHEDULE, most_copies: int = MOST_COPIES) -> DataFrame:
    """Plan the mix: one row per row of ``docs`` (doc_id, source, text or size, any others kept in ``row``).

    Returns ``row`` (the input row), ``size`` (words), ``source_size``,
    ``target``, ``copies`` (0 to ``most_copies``) and ``positions`` (one in
    0..1 per copy). Null text counts 0 words, a null source is a source of its
    own (last in order), a source without words takes none, equal rows are
    interchangeable, and an empty table gives an empty plan.
    """
    size = F.col("size") if "size" in docs.columns and "text" not in docs.columns else word_count(F.col("text"))
    rows = docs.select(F.struct("*").alias("row"), size.alias("size"), F.coalesce("source", F.lit("")).alias("key"), F.col("source").isNull().alias("no_source"), F.xxhash64("doc_id", F.lit("mix")).alias("draw"))
    buckets = max(1, math.isqrt(docs.count()))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets)))
    totals = staged(rows.groupBy("key", "no_source", "bucket").agg(F.sum("size").alias("bucket_size")), "mix-totals")
    targets = source_targets(totals.groupBy("key", "no_source").agg(F.sum("bucket_size").alias("source_size")), schedule, most_copies)
    ahead = Window.partitionBy("key", "no_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(ahead), F.lit(0))).drop("bucket_size")
    starts = staged(starts.join(targets, ["key", "no_source"]), "mix-starts")

    inside = Window.partitionBy("key", "no_source", "bucket").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("bucket_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    reach = (F.col("target") - F.col("offset") - F.col("size") / 2) / F.col("source_size")
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(F.lit(most_copies), F.floor(reach) + 1))).otherwise(0)
    return (
        rows.join(starts, ["key", "no_source", "bucket"])
        .withColumn("offset", offset)
        .withColumn("copies", copies.cast("int"))
        .withColumn("positions", F.transform(F.sequence(F.lit(0), F.lit(most_copies - 1)), lambda k: _position(F.try_divide(F.col("offset") + k * F.col("source_size"), "target"), F.col("lean"))))
        .select("row", "size", "source_size", "target", "copies", F.slice("positions", F.lit(1), F.col("copies")).alias("positions"))
    )


def _position(share: Column, lean: Column) -> Column:
    """The time at which a source has given ``share`` of its words: solves (1 - lean) t + lean t^2 = share."""
    share = F.least(share, F.lit(1.0))
    return 2 * share / ((1 - lean) + F.sqrt((1 - lean) * (1 - lean) + 4 * lean * share))


def mix(docs: DataFrame, schedule=SCHEDULE, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row once per copy taken, range-sorted by training position."""
    taken = plan_mix(docs, schedule, most_copies).select("row", F.explode("positions").alias("position"))
    return taken.sort("position", "row.doc_id").select("row.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Words taken from each document of ``documents`` by the default schedule, in training order (unused ones last)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = plan_mix(staged(docs, "mix-sizes"))
    first = F.get("positions", F.lit(0))
    out = plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), first.alias("position"))
    return out.sort(F.col("position").asc_nulls_last(), "doc_id")
