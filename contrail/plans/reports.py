"""Whole-run entry points: the dashboard's sections, the full dashboard and batch runs, and the export.

A section returns all of its tables in one long frame of
(section, table_name, row_json) rows, each row serialised with ``to_json``,
so one call hands back everything the section shows. The full runs first
import the CSV exports, stage the typed rows as a flight table in the
session's shared checkpoint folder, and then run every query over it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.frames import small_frame
from contrail.plans import batch, batch_models, classification, clustering, dashboard, network, profiling, regression
from contrail.schema import FLIGHT_COLUMNS
from contrail.session import checkpoint_dir
from contrail.sources.csv_import import BATCH_NA_TOKENS, import_flight_lines
from contrail.sources.tables import export_lines, read_table

Query = Callable[[SparkSession, str], DataFrame]

OVERVIEW: dict[str, Query] = {
    "kpi_summary": dashboard.kpi_summary,
    "status_share": dashboard.status_share,
    "monthly_revenue": dashboard.monthly_revenue,
    "revenue_by_aircraft": dashboard.revenue_by_aircraft,
}
DATA_QUALITY: dict[str, Query] = {
    "preview_rows": profiling.preview_rows,
    "table_profile": profiling.table_profile,
    "missing_report": profiling.missing_report,
    "describe_columns": profiling.describe_columns,
    "histogram": profiling.histogram,
    "density_estimate": profiling.density_estimate,
    "box_stats": profiling.box_stats,
    "outlier_report": profiling.outlier_report,
}
ANALYSIS: dict[str, Query] = {
    "route_type_month_stats": dashboard.route_type_month_stats,
    "distinct_months": dashboard.distinct_months,
    "aircraft_stats": dashboard.aircraft_stats,
    "top_routes_by_revenue": dashboard.top_routes_by_revenue,
    "delay_category_stats": dashboard.delay_category_stats,
    "delay_category_share": dashboard.delay_category_share,
    "weather_delay_rate": dashboard.weather_delay_rate,
    "correlation_matrix": dashboard.correlation_matrix,
}
MAP: dict[str, Query] = {
    "unmapped_cities": network.unmapped_cities,
    "city_points": network.city_points,
    "route_lines": network.route_lines,
    "route_vertices": network.route_vertices,
    "network_summary": network.network_summary,
    "top_mapped_routes_by_flights": network.top_mapped_routes_by_flights,
}
CLUSTERING: dict[str, Query] = {
    "kmeans_sweep": clustering.kmeans_sweep,
    "kmeans_fit_stats": clustering.kmeans_fit_stats,
    "kmeans_clusters": clustering.kmeans_clusters,
    "cluster_scatter": clustering.cluster_scatter,
    "cluster_profile": clustering.cluster_profile,
}
REGRESSION: dict[str, Query] = {
    "ols_fit_stats": regression.ols_fit_stats,
    "ols_coefficients": regression.ols_coefficients,
    "ols_residual_tests": regression.ols_residual_tests,
    "ols_predictions": regression.ols_predictions,
    "residual_histogram": regression.residual_histogram,
}
CLASSIFICATION: dict[str, Query] = {
    "split_sizes": classification.split_sizes,
    "classifier_metrics": classification.classifier_metrics,
    "classification_report": classification.classification_report,
    "confusion_matrix": classification.confusion_matrix,
    "roc_curve": classification.roc_curve,
    "delay_logistic_model": classification.delay_logistic_model,
}
DASHBOARD_SECTIONS = {
    "overview": OVERVIEW,
    "data_quality": DATA_QUALITY,
    "analysis": ANALYSIS,
    "map": MAP,
    "clustering": CLUSTERING,
    "regression": REGRESSION,
    "classification": CLASSIFICATION,
}
BATCH_TABLES: dict[str, Query] = {
    "flights_prep": batch.prep_flights_query,
    "intl_only": batch.international_flights,
    "international_frequencies": batch.international_frequencies,
    "aircraft_profile": batch.aircraft_profile,
    "flights_merged": batch.fleet_revenue_deviation,
    "sql_route_summary": batch.route_summary,
    "sql_join_demo": batch.fleet_join,
    "punctuality_report": batch.punctuality_report,
    "stats_by_route": batch.route_delay_stats,
    "describe_numeric": batch.describe_numeric,
    "correlate_with": batch.correlate_with,
    "ols_anova": regression.ols_anova,
    "ols_estimates": regression.ols_estimates,
    "ols_influence": regression.ols_influence,
    "logistic_mle": batch_models.logistic_mle,
    "logistic_stepwise": batch_models.logistic_stepwise,
    "logistic_fit_stats": batch_models.logistic_fit_stats,
    "clusters_out": clustering.kmeans_unscaled,
    "cluster_describe": clustering.cluster_describe,
    "cluster_diagnostics": clustering.cluster_diagnostics,
    "revenue_histogram_by_width": batch.revenue_histogram_by_width,
    "normal_density_curve": batch.normal_density_curve,
    "revenue_by_route_type": batch.revenue_by_route_type,
    "scatter_points": batch.scatter_points,
    "city_role": batch.city_role_departures,
}
# Result tables with one row per flight are written as multi-file datasets; the rest as one file.
ROW_LEVEL_TABLES = {"flights_prep", "intl_only", "flights_merged", "sql_join_demo", "ols_influence", "clusters_out", "scatter_points"}


def run_tables(spark: SparkSession, data_dir: str, section: str, tables: dict[str, Query]) -> DataFrame:
    """All tables of a section as (section, table_name, row_json) rows."""
    parts = [
        q(spark, data_dir).select(F.lit(section).alias("section"), F.lit(name).alias("table_name"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json"))
        for name, q in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def overview_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs, status shares, monthly revenue and revenue per aircraft."""
    dashboard.clean_table(spark, data_dir)  # one preparation for all tables
    return run_tables(spark, data_dir, "overview", OVERVIEW)


def data_quality_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw preview, types, missing values, descriptive statistics, histograms, densities, box plots, outliers."""
    return run_tables(spark, data_dir, "data_quality", DATA_QUALITY)


def analysis_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route type by month, aircraft statistics, top routes, delay categories, weather and correlations."""
    dashboard.clean_table(spark, data_dir)  # one preparation for all tables
    return run_tables(spark, data_dir, "analysis", ANALYSIS)


def map_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmapped-city warning, city points, route lines and vertices, network size, top mapped routes."""
    return run_tables(spark, data_dir, "map", MAP)


def clustering_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """k sweep (elbow and silhouette), final model statistics, labels for the scatter, cluster profile."""
    return run_tables(spark, data_dir, "clustering", CLUSTERING)


def regression_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model summary, coefficients, residual diagnostics, fitted values and residual histogram."""
    return run_tables(spark, data_dir, "regression", REGRESSION)


def classification_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes, accuracy and AUC, report, confusion matrix, ROC curve and coefficient importance."""
    return run_tables(spark, data_dir, "classification", CLASSIFICATION)


def _stage(spark: SparkSession, data_dir: str, na_tokens: list[str] | None, lookup: str) -> str:
    """Import the CSV exports and stage them, with a lookup table, as a data folder in shared storage."""
    lines = export_lines(spark, data_dir)
    result = import_flight_lines(lines) if na_tokens is None else import_flight_lines(lines, na_tokens)
    rows = result.rows
    typed = rows.select(
        *[
            F.date_format("flight_date", "yyyy-MM-dd").alias(c) if c == "flight_date" else F.col(c)
            for c in FLIGHT_COLUMNS[:21]
        ],
        F.lit(None).cast("long").alias("batch_id"),
        F.lit(None).cast("timestamp_ntz").alias("ingested_at"),
    )
    stage = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    typed.write.mode("overwrite").parquet(f"{stage}/flight_log.parquet")
    result.quarantine.write.mode("overwrite").parquet(f"{stage}/quarantine.parquet")
    read_table(spark, data_dir, lookup).write.mode("overwrite").parquet(f"{stage}/{lookup}.parquet")
    return stage


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole dashboard from the CSV exports: import, prepare, then every section's tables."""
    stage = _stage(spark, data_dir, None, "city_coords")
    dashboard.clean_table(spark, stage)  # one preparation for all sections
    parts = [run_tables(spark, stage, name, tables) for name, tables in DASHBOARD_SECTIONS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_results(spark: SparkSession, data_dir: str, out_dir: str, tables: dict[str, Query] = BATCH_TABLES) -> DataFrame:
    """Write every batch result under ``out_dir`` (one dataset per table, replacing an earlier run).

    Summary tables are written as a single file; tables with one row per
    flight stay split across tasks. Returns (table_name, path, n_rows).
    """
    manifest = []
    for name, q in tables.items():
        df = q(spark, data_dir)
        path = f"{out_dir.rstrip('/')}/{name}"
        (df if name in ROW_LEVEL_TABLES else df.coalesce(1)).write.mode("overwrite").parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return small_frame(spark, manifest, "table_name string, path string, n_rows bigint")


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch result of ``data_dir`` written to the shared report folder; returns the manifest."""
    return export_results(spark, data_dir, f"{checkpoint_dir(spark).rstrip('/')}/batch-report")


def batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch run from the CSV exports (only empty fields missing), exporting every result."""
    stage = _stage(spark, data_dir, BATCH_NA_TOKENS, "city_roles")
    return export_results(spark, stage, f"{stage}/report")
