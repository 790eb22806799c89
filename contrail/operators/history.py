"""Versions of keyed records with their periods of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_validity(df: DataFrame, key: str, moment: str) -> DataFrame:
    """The distinct rows of ``df`` with their ``version`` (from 1) and ``valid_to``, the key's next ``moment`` or null.

    Rows of one key and moment share a version. Moments are numbered on their
    own, one row for each however many records it has, and joined back.
    """
    in_order = Window.partitionBy(key).orderBy(moment)
    moments = df.select(key, moment).distinct().select(key, moment, F.row_number().over(in_order).alias("version"), F.lead(moment).over(in_order).alias("valid_to"))
    return df.distinct().join(moments, [key, moment]).select(*df.columns, "version", "valid_to")


def as_of(history: DataFrame, moment: str, at: Column) -> DataFrame:
    """The rows of ``with_validity`` that were valid at a time, without their validity columns."""
    return history.where((F.col(moment) <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("version", "valid_to")
