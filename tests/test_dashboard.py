"""Dashboard preparation and reports against DuckDB and pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.plans import dashboard as Dsh
from contrail.schema import CATEGORY_COLUMNS, CLIPPED_MEASURES, MEASURES
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    ("kpi_summary", Dsh.kpi_summary, Dsh.KPI_SUMMARY_SQL, False),
    ("status_share", Dsh.status_share, Dsh.STATUS_SHARE_SQL, True),
    ("monthly_revenue", Dsh.monthly_revenue, Dsh.MONTHLY_REVENUE_SQL, True),
    ("revenue_by_aircraft", Dsh.revenue_by_aircraft, Dsh.REVENUE_BY_AIRCRAFT_SQL, False),
    ("route_type_month_stats", Dsh.route_type_month_stats, Dsh.ROUTE_TYPE_MONTH_STATS_SQL, True),
    ("aircraft_stats", Dsh.aircraft_stats, Dsh.AIRCRAFT_STATS_SQL, False),
    ("delay_category_stats", Dsh.delay_category_stats, Dsh.DELAY_CATEGORY_STATS_SQL, False),
    ("delay_category_share", Dsh.delay_category_share, Dsh.DELAY_CATEGORY_SHARE_SQL, True),
    ("weather_delay_rate", Dsh.weather_delay_rate, Dsh.WEATHER_DELAY_RATE_SQL, False),
    ("top_routes_by_revenue", Dsh.top_routes_by_revenue, Dsh.TOP_ROUTES_BY_REVENUE_SQL, True),
    ("correlation_matrix", Dsh.correlation_matrix, Dsh.CORRELATION_MATRIX_SQL, False),
    ("distinct_months", Dsh.distinct_months, Dsh.DISTINCT_MONTHS_SQL, True),
    ("label_dictionary", Dsh.label_dictionary, Dsh.LABEL_DICTIONARY_SQL, False),
    ("clean_flights", Dsh.clean_flights, Dsh.CLEAN_FLIGHTS_SQL, False),
    ("clean_fit_stats", Dsh.clean_fit_stats, Dsh.CLEAN_FIT_STATS_SQL, True),
]


@pytest.mark.parametrize("name,query,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql, ordered):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, ordered=ordered, rel=1e-8)


def test_fit_stats_match_pandas(spark, odd_dir):
    pdf = duck(odd_dir).execute("SELECT * FROM flight_log").fetchdf()
    got = {r["variable"]: r for r in Dsh.clean_fit_stats(spark, odd_dir).collect()}
    assert list(got) == MEASURES
    filled = {}
    for c in MEASURES:
        x = pdf[c].astype(float)
        med = x.median()
        assert math.isclose(got[c]["median"], med, rel_tol=1e-12)
        filled[c] = x.fillna(med)
    for c in CLIPPED_MEASURES:
        q1, q3 = filled[c].quantile(0.25), filled[c].quantile(0.75)
        assert math.isclose(got[c]["q1"], q1, rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(got[c]["q3"], q3, rel_tol=1e-12, abs_tol=1e-9)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(got[c]["lower_fence"], lo, rel_tol=1e-12, abs_tol=1e-9)
        filled[c] = filled[c].clip(lo, hi)
    for c in MEASURES:
        assert math.isclose(got[c]["mean"], filled[c].mean(), rel_tol=1e-9)
        assert math.isclose(got[c]["std_pop"], filled[c].std(ddof=0), rel_tol=1e-9)


def test_clean_table_codes_scales_and_flags(spark, odd_dir):
    table = Dsh.clean_flights(spark, odd_dir)
    n_raw = duck(odd_dir).execute("SELECT count(*) FROM flight_log").fetchone()[0]
    assert table.count() == n_raw
    assert table.where(F.col("revenue_usd").isNull()).count() == 0
    pdf = table.toPandas()
    for c in CATEGORY_COLUMNS:
        values = pdf[c].fillna("nan").astype(str)
        order = sorted(values.unique())
        want = values.map({v: i for i, v in enumerate(order)})
        assert (pdf[c + "_enc"].astype(int) == want).all(), c
    for c in MEASURES:
        z = pdf[c + "_scaled"].astype(float)
        assert abs(z.mean()) < 1e-9
        assert abs(z.std(ddof=0) - 1.0) < 1e-9
    assert ((pdf["on_time_status"] == "Delayed").astype(int) == pdf["is_delayed"]).all()
    nulls = pdf["departure_city"].isna() | pdf["arrival_city"].isna()
    assert pdf.loc[nulls, "route"].isna().all()


def test_clean_dates_parse_only_iso(spark, odd_dir):
    rows = Dsh.clean_flights(spark, odd_dir).select("flight_date").collect()
    raw = duck(odd_dir).execute(
        "SELECT count(*) FROM flight_log WHERE regexp_matches(flight_date, '^\\d{4}-\\d{2}-\\d{2}$') "
        "AND TRY_CAST(flight_date AS DATE) IS NOT NULL"
    ).fetchone()[0]
    assert sum(r[0] is not None for r in rows) == raw


def test_approx_preparation_within_rank_error(spark, odd_dir):
    pdf = duck(odd_dir).execute("SELECT * FROM flight_log").fetchdf()
    approx = Dsh.clean_flights_approx(spark, odd_dir)
    assert approx.count() == len(pdf)
    exact = {r["variable"]: r for r in Dsh.clean_fit_stats(spark, odd_dir).collect()}
    got = approx.agg(*[F.max(c).alias(c) for c in CLIPPED_MEASURES]).first()
    for c in CLIPPED_MEASURES:
        assert got[c] == pytest.approx(exact[c]["upper_fence"], rel=0.05)


def test_order_statistics_match_numpy(spark):
    from contrail.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    # Made-up values: a heavy tail, many ties and a few nulls.
    vals = np.concatenate([rng.lognormal(3, 2, 5000), np.zeros(3000), rng.integers(0, 5, 2000).astype(float)])
    rows = [(float(v),) for v in vals] + [(None,)] * 17
    df = spark.createDataFrame(rows, "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = exact_quantiles(df, {"x": F.col("x")}, probs)
    for p in probs:
        assert math.isclose(got[("x", p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_fractional_median_fills_whole_numbers(spark):
    """Made-up flights: half of the passenger counts are missing, the others have a median of 2.5."""
    from contrail.operators.prepare import clean_flights
    from contrail.schema import flight_log_schema

    names = flight_log_schema().fieldNames()
    counts = [1, 2, 3, 100, None, None, None, None]
    raw = spark.createDataFrame([[n if c == "passengers" else "F" if c == "flight_id" else None for c in names] for n in counts], flight_log_schema())
    table, fit = clean_flights(raw)
    assert dict(table.dtypes)["passengers"] == "double"
    assert sorted(r[0] for r in table.select("passengers").collect()) == [1, 2, 2.5, 2.5, 2.5, 2.5, 3, 100]
    assert fit.medians["seat_capacity"] is None


@pytest.mark.parametrize("missing", [0, 1, 4, 7, 40])
def test_quartiles_after_filling(spark, missing):
    from contrail.operators.quantiles import median_filled_quantiles

    rng = np.random.default_rng(missing)
    values = rng.integers(0, 30, 21 + missing % 2).astype(float).tolist() + [None] * missing
    df = spark.createDataFrame([(v,) for v in values], "x double")
    medians, got = median_filled_quantiles(df, {"x": F.col("x")}, ["x"], [0.25, 0.75])
    known = [v for v in values if v is not None]
    assert medians["x"] == np.median(known)
    filled = [np.median(known) if v is None else v for v in values]
    assert [got["x", p] for p in (0.25, 0.75)] == pytest.approx(np.quantile(filled, [0.25, 0.75]))
