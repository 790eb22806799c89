"""Batch delay model: reference-coded dummies, unpenalised logistic fit, stepwise selection, fit statistics.

Model: ``is_delayed`` (event 1) on flight duration, passengers and the class
effects route type, aircraft type and weather (reference = first sorted
level), over prepared rows with none of these missing. Class levels compare
with trailing blanks ignored, as the batch reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.frames import small_frame
from contrail.operators import logistic as L
from contrail.operators.prepare import LabelCodes, dummy_encode as dummy_encode_frame
from contrail.plans.batch import prepared
from contrail.session import for_passes
from contrail.sources.tables import table_version

LABEL = "is_delayed"
NUMERIC = ["flight_duration_minutes", "passengers"]
CLASSES = ["route_type", "aircraft_type", "weather_condition"]

_CACHE: dict[tuple, dict] = {}


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows usable by the model: label, numeric effects as doubles, trimmed class levels."""
    prep = prepared(spark, data_dir)
    return prep.select(
        "flight_id",
        "ingested_at",
        F.col(LABEL).cast("double").alias(LABEL),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        *[F.rtrim(c).alias(c) for c in CLASSES],
    ).dropna(subset=[*NUMERIC, *CLASSES])


def _setup(spark: SparkSession, data_dir: str) -> dict:
    key = (id(spark), data_dir, table_version(spark, data_dir, "flight_log"))
    if key in _CACHE:
        return _CACHE[key]
    rows = for_passes(model_rows(spark, data_dir))
    n = rows.count()
    design = L.Design(LABEL, NUMERIC, CLASSES, L.class_levels(rows, CLASSES))
    out = {"rows": rows, "n": n, "design": design}
    _CACHE[key] = out
    return out


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with one 0/1 column per non-reference level of route type, aircraft type and weather."""
    s = _setup(spark, data_dir)
    codes = LabelCodes(small={c: {lv: i for i, lv in enumerate(s["design"].levels[c])} for c in CLASSES})
    out, _ = dummy_encode_frame(s["rows"], CLASSES, codes, prefix_sep="=")
    return out


def logistic_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-model estimates with Wald tests, odds ratios and 95% limits, and per-effect Wald tests."""
    s = _setup(spark, data_dir)
    design = s["design"]
    fit = L.fit_logit(s["rows"], design, list(range(len(design.names))), s["n"])
    return small_frame(spark, L.parameter_rows(fit), L.PARAMETER_SCHEMA)


def _stepwise(spark: SparkSession, data_dir: str):
    s = _setup(spark, data_dir)
    if "stepwise" not in s:
        s["stepwise"] = L.stepwise(s["rows"], s["design"], s["n"])
    return s["stepwise"]


def logistic_stepwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step log of stepwise selection (score entry and Wald removal at 0.05)."""
    _, log = _stepwise(spark, data_dir)
    return small_frame(spark, log, L.STEP_SCHEMA)


def logistic_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit statistics of the selected model: -2 log L, AIC, SC, R-squares and global null tests."""
    s = _setup(spark, data_dir)
    fit, _ = _stepwise(spark, data_dir)
    return small_frame(spark, L.fit_statistics(s["rows"], s["design"], fit, s["n"]), L.FIT_STATS_SCHEMA)
