"""Reading the flight tables from a data folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.scalars import parse_iso_date


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _present(data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if "://" not in path and not os.path.exists(path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; fails early with a clear message when it is absent."""
    return spark.read.parquet(_present(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """A value that changes whenever the files of a table do.

    It digests their paths, sizes and times as the file system lists them, so
    it also works for stores that only Spark reaches. No content is read.
    """
    files = spark.read.format("binaryFile").load(_present(data_dir, name))
    return tuple(files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def flight_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered flight records as stored: repeats, re-sends and dirt included."""
    return read_table(spark, data_dir, "flight_log")


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded raw flight table: every record as stored, with ``flight_date`` parsed.

    ``flight_date`` becomes a date when it is ``YYYY-MM-DD`` text and null
    otherwise; nothing else is changed.
    """
    df = flight_log(spark, data_dir)
    return df.withColumn("flight_date", parse_iso_date(F.col("flight_date")))


def city_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """City coordinate lookup: city, lat, lon."""
    return read_table(spark, data_dir, "city_coords")


def city_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """City role lookup: city, role."""
    return read_table(spark, data_dir, "city_roles")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files, one row per text line: file_name, line_no, line."""
    return read_table(spark, data_dir, "flight_export_lines")


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small CSV deliveries, one row per text line: file_name, delivered_at, line_no, line."""
    return read_table(spark, data_dir, "flight_deliveries")
