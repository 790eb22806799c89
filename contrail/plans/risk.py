"""Risk of delay for new flights, from a preparation and a model that are stored once and used without refitting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.classify import LogisticFit, fit_logistic_l2
from contrail.operators.prepare import Fence, LabelCodes, Scale, apply_clip, apply_fill, apply_label_codes, apply_scaler, as_measured, fit_scaler
from contrail.plans.classification import CANDIDATES, FEATURES, LABEL
from contrail.plans.dashboard import clean_table
from contrail.plans.ingest import import_flight_csv
from contrail.session import checkpoint_dir

MODEL = "feature string, coef double, intercept double, mean double, std_pop double, median double, lower_fence double, upper_fence double"


def store_delay_model(spark: SparkSession, data_dir: str, model_dir: str, features: list[str] = FEATURES, C: float = 1.0) -> None:
    """Learn the delay model from the whole flight log and write it, with its preparation, to ``model_dir``.

    ``features`` holds a row per feature: its coefficient, scale, median and
    fences; ``codes`` the category codes.
    """
    if bad := [f for f in features if f not in CANDIDATES]:
        raise ValueError(f"not candidate features: {bad}")
    table, prepared = clean_table(spark, data_dir, columns=[LABEL, *features])
    rows = table.dropna(subset=features)
    scales = fit_scaler(rows, features)
    fit = fit_logistic_l2(apply_scaler(rows, scales, "_z"), LABEL, [f + "_z" for f in features], C)
    found = []
    for name, coef in zip(features, fit.coef):
        fence = prepared.fences.get(name) or Fence(None, None, None, None)
        values = (coef, fit.intercept, scales[name].mean, scales[name].std_pop, prepared.medians.get(name), fence.lower, fence.upper)
        found.append((name, *[None if v is None else float(v) for v in values]))
    spark.createDataFrame(found, MODEL).coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/features")
    prepared.codes.to_frame(spark).write.mode("overwrite").parquet(f"{model_dir}/codes")


def score_delay_risk(flights: DataFrame, model_dir: str) -> DataFrame:
    """Add ``probability`` of delay to ``flights``, with the stored model alone.

    Missing numbers take the flight log's median. A category that the flight
    log lacks gives no probability. Rows do not influence one another.
    """
    spark = flights.sparkSession
    model = spark.read.parquet(f"{model_dir}/features").collect()
    codes = spark.read.parquet(f"{model_dir}/codes")
    categories = [r["feature"].removesuffix("_enc") for r in model if r["feature"].endswith("_enc")]
    measures = [r for r in model if not r["feature"].endswith("_enc")]
    out = as_measured(flights.select(F.struct("*").alias("_flight"), *categories, *[r["feature"] for r in measures]))
    out = apply_clip(apply_fill(out, {r["feature"]: r["median"] for r in measures}), {r["feature"]: Fence(None, None, r["lower_fence"], r["upper_fence"]) for r in measures})
    out = apply_label_codes(out, LabelCodes(large={c: codes.where(F.col("column_name") == c) for c in categories}))
    out = apply_scaler(out, {r["feature"]: Scale(r["mean"], r["std_pop"]) for r in model}, "_z")
    fit = LogisticFit([r["feature"] + "_z" for r in model], [r["coef"] for r in model], model[0]["intercept"], 0)
    return out.select("_flight.*", fit.probability().alias("probability"))


def delay_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of delay of every newly exported flight, by a model learnt from the flight log."""
    model_dir = f"{checkpoint_dir(spark).rstrip('/')}/delay-model-{uuid.uuid4().hex}"
    store_delay_model(spark, data_dir, model_dir)
    return score_delay_risk(import_flight_csv(spark, data_dir), model_dir).select("file_name", "line_no", "flight_id", "probability")
