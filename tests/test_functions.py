"""Scalar helpers and the named-table sink."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from contrail.functions import scalars as S
from contrail.sources.sinks import save_table


def test_round_and_format(spark):
    # Made-up figures.
    df = spark.createDataFrame([(1234567.125, 0.12345, 2.5)], "a double, b double, c double")
    r = S.round_columns(df, 2).first()
    assert r["a"] == 1234567.12 and r["b"] == 0.12 and r["c"] == 2.5
    out = df.select(
        S.format_value(F.col("a"), "currency").alias("cur"),
        S.format_value(F.col("a"), "thousands").alias("th"),
        S.format_value(F.col("b"), "percent").alias("pct"),
        S.format_value(F.col("a"), "scientific").alias("sci"),
        S.format_value(F.col("b"), "fixed", 3).alias("fix"),
    ).first()
    assert out["cur"] == "$1,234,567"
    assert out["th"] == "1,234,567"
    assert out["pct"] == "12.35%"
    assert out["sci"] == "1.23e+06"
    assert out["fix"] == "0.123"


def test_month_number_and_labels(spark):
    df = spark.createDataFrame([("March",), ("MARCH",), ("Apr",), (None,)], "m string")
    got = [r[0] for r in df.select(S.month_number(F.col("m"))).collect()]
    assert got == [3, 3, None, None]
    bands = spark.createDataFrame([(49999.99,), (50000.0,), (200000.0,), (None,)], "x double")
    got = [r[0] for r in bands.select(S.bin_ranges(F.col("x"), S.REVENUE_BAND_EDGES, S.REVENUE_BAND_LABELS)).collect()]
    assert got == ["Venit mic", "Venit mediu", "Venit mare", None]


def test_save_table_registers_and_writes(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    save_table(df, "saved_numbers")
    assert spark.table("saved_numbers").count() == 2
    path = os.path.join(tempfile.mkdtemp(prefix="contrail-sink-"), "numbers")
    save_table(df.where("x > 1"), "saved_numbers", path)
    assert spark.table("saved_numbers").count() == 1
    assert spark.read.parquet(path).count() == 1
