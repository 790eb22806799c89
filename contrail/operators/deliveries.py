"""What delivered CSV files change in the current flight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.relational import latest_per_key
from contrail.schema import EXPORT_COLUMNS
from contrail.sources.csv_import import import_deliveries

OUTCOMES = ["malformed", "no_id", "outdated", "added", "unchanged", "corrected"]


def audit_deliveries(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivered file, its lines by what became of them and its change to total revenue.

    Files count in order of arrival. A line older than the flight's record in
    the log changes nothing; every other one replaces the line before it or
    the log's record, so each line meets one earlier record only.
    """
    found = import_deliveries(lines)
    rejected = found.quarantine.select("file_name", F.when(F.col("reason") == "no flight id", "no_id").otherwise("malformed").alias("outcome"), F.lit(0.0).alias("change"))

    record = F.struct(*EXPORT_COLUMNS)
    delivered = found.rows.select("flight_id", "file_name", "line_no", "ingested_at", record.alias("new"))
    revised = log.join(delivered.select("flight_id").distinct(), "flight_id", "left_semi")
    stored = latest_per_key(revised, "flight_id", ["ingested_at", "batch_id"]).select("flight_id", F.col("ingested_at").alias("stored_at"), record.alias("stored"))
    both = delivered.join(stored, "flight_id", "left").withColumn("late", F.coalesce(F.col("stored_at") > F.col("ingested_at"), F.lit(False)))
    in_order = Window.partitionBy("flight_id", "late").orderBy("ingested_at", "file_name", "line_no")
    old = F.when(~F.col("late"), F.coalesce(F.lag("new").over(in_order), F.col("stored")))
    both = both.withColumn("old", old)
    outcome = F.when(F.col("late"), "outdated").when(F.col("old").isNull(), "added").when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("corrected")
    revenue = lambda side: F.coalesce(F.col(f"{side}.revenue_usd"), F.lit(0.0))
    compared = both.select("file_name", outcome.alias("outcome"), F.when(F.col("late"), 0.0).otherwise(revenue("new") - revenue("old")).alias("change"))

    headers = lines.where("line_no = 1").select("file_name", F.lit(None).cast("string").alias("outcome"), F.lit(0.0).alias("change"))
    return headers.unionByName(rejected).unionByName(compared).groupBy("file_name").agg(
        F.count("outcome").alias("lines"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES], F.sum("change").alias("revenue_change")
    )
