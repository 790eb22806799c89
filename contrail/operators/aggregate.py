"""Grouped reports: one generic grouped aggregate plus the small helpers reports share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_stats(
    df: DataFrame,
    keys: dict[str, Column],
    aggs: dict[str, Column],
    drop_null_keys: bool = True,
) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` with named key expressions.

    ``drop_null_keys`` drops rows with a null key before grouping, as the
    dashboard and batch reports do; SQL grouping (keeping a null group) is
    ``drop_null_keys=False``. Aggregation is partial map-side, so a key that
    holds a third of the rows is pre-combined in every task before the shuffle.
    """
    key_cols = [expr.alias(name) for name, expr in keys.items()]
    base = df
    if drop_null_keys:
        cond = None
        for expr in keys.values():
            c = expr.isNotNull()
            cond = c if cond is None else cond & c
        base = base.where(cond)
    return base.groupBy(*key_cols).agg(*[expr.alias(name) for name, expr in aggs.items()])


def share_of_total(grouped: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Each group's share of the column total.

    The total is one scalar aggregate over the grouped rows, brought back as
    a literal, so no join or single-partition window is needed.
    """
    total = grouped.agg(F.sum(count_col)).first()[0]
    if not total:
        return grouped.withColumn(share_col, F.lit(None).cast("double"))
    return grouped.withColumn(share_col, F.col(count_col) / F.lit(float(total)))


def running_total_small(df: DataFrame, partition: str, order: list[Column], value: str, out: str) -> DataFrame:
    """Running sum over a small, already aggregated table (e.g. frequency rows)."""
    w = Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))
