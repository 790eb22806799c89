"""Find documents with equal texts by splitting groups of documents on successive bytes.

All documents start in one group. Each step splits every group by the next bytes
of its texts, most significant first: 64 bytes at first, eight times as many in
each later step, so that texts of any length end after a few steps. A document
that is alone in its group is finished. So is a group whose texts have ended:
they agree in every byte, and no digest is needed to tell. Only the rest goes on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tables import append_by_text, free, staged

#: First byte and byte after the last of each step; the last step reaches past the longest text that Spark can hold.
STEPS = [(64 * (8**i - 1) // 7, 64 * (8 ** (i + 1) - 1) // 7) for i in range(9)]


def _cut() -> Callable:
    """Per text, A-Z lower-cased: its digest for the reader, and its bytes step by step (null beyond its end)."""

    def cut(batch: list[bytes]) -> dict:
        low = [t.lower() for t in batch]  # bytes.lower changes A-Z only
        steps = {f"bytes_{i}": [t[a:b] if len(t) >= a else None for t in low] for i, (a, b) in enumerate(STEPS)}
        return {"text_sha256": [hashlib.sha256(t).hexdigest() for t in low]} | steps

    return cut


def find_copies(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``doc``, keep_id, group_size, kept and text_sha256 for every row of ``docs`` (doc_id, text and any others).

    ``doc`` holds the row's ``columns`` (default: all). Texts are equal if they
    are identical after lower-casing A-Z; a null text is an empty one. Of equal
    texts the row with the largest doc_id is kept; null ids come last, and of
    rows that tie one is kept.
    """
    row = docs.select(F.struct(*(columns or docs.columns)).alias("doc"), "doc_id", "text")
    rows = append_by_text(row, "text_sha256 string, " + ", ".join(f"bytes_{i} binary" for i in range(len(STEPS))), _cut, drop=("text",))
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "text-bytes")
    found, groups = [], None
    for i, (first, last) in enumerate(STEPS):
        part = rows.select("row", "doc_id", F.col(f"bytes_{i}").alias("bytes")).where("bytes is not null")
        part = part.withColumn("group", F.lit(0).cast("long")) if groups is None else staged(part.join(groups, "row"), "open-texts")
        split = part.groupBy("group", "bytes").agg(F.count("*").alias("group_size"), F.min("row").alias("next"), F.max(F.struct("doc_id", "row")).alias("keep"))
        repeated = staged(split.where("group_size > 1"), "repeated-bytes")
        members = staged(part.join(repeated, ["group", "bytes"]).select("row", "next", "group_size", "keep", (F.octet_length("bytes") < last - first).alias("ended")), "group-members")
        free(repeated, *([part] if i else []))
        found.append(members.where("ended").select("row", "group_size", "keep"))
        groups = members.where("not ended").select("row", F.col("next").alias("group"))
        if groups.isEmpty():
            break
    out = rows.select("doc", "doc_id", "row", "text_sha256").join(reduce(DataFrame.union, found), "row", "left")
    keep = F.coalesce("keep", F.struct("doc_id", "row"))
    return out.select("doc", keep["doc_id"].alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), (keep["row"] == F.col("row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns."""
    return find_copies(docs).where("kept").select("doc.*")


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which one of its equals stays, and how many there are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_copies(docs, ["doc_id"]).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
