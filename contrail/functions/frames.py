"""Building small result frames from statistics computed by Spark jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def _py(v):
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def small_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A frame of a few rows of fitted statistics: NumPy scalars become Python values, NaN becomes null."""
    return spark.createDataFrame([tuple(_py(v) for v in r) for r in rows], schema)
