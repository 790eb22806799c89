"""Saving results: named tables for later steps, and written copies."""

from __future__ import annotations

from pyspark.sql import DataFrame


def save_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Register ``df`` under ``name`` for later steps of the run, replacing an earlier one.

    The name is a session view (no data is moved). With ``path``, the rows
    are also written there as Parquet, replacing an earlier copy, and the
    name then refers to the written table, which cuts the lineage.
    """
    if path is not None:
        df.write.mode("overwrite").parquet(path)
        df = df.sparkSession.read.parquet(path)
    df.createOrReplaceTempView(name)
    return df
