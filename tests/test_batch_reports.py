"""Batch-report queries against DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import batch as B
from tests.conftest import assert_same_rows, duck

SQL_CASES = [
    ("route_summary", B.route_summary, B.ROUTE_SUMMARY_SQL, True),
    ("prep_flights", B.prep_flights_query, B.PREP_FLIGHTS_SQL, False),
    ("international_flights", B.international_flights, B.INTERNATIONAL_FLIGHTS_SQL, False),
    ("aircraft_profile", B.aircraft_profile, B.AIRCRAFT_PROFILE_SQL, False),
    ("fleet_revenue_deviation", B.fleet_revenue_deviation, B.FLEET_REVENUE_DEVIATION_SQL, False),
    ("fleet_join", B.fleet_join, B.FLEET_JOIN_SQL, False),
    ("international_frequencies", B.international_frequencies, B.INTERNATIONAL_FREQUENCIES_SQL, False),
    ("punctuality_report", B.punctuality_report, B.PUNCTUALITY_REPORT_SQL, True),
    ("route_delay_stats", B.route_delay_stats, B.ROUTE_DELAY_STATS_SQL, False),
    ("city_role_departures", B.city_role_departures, B.CITY_ROLE_DEPARTURES_SQL, False),
    ("revenue_by_route_type", B.revenue_by_route_type, B.REVENUE_BY_ROUTE_TYPE_SQL, False),
    ("describe_numeric", B.describe_numeric, B.DESCRIBE_NUMERIC_SQL, True),
    ("revenue_histogram_by_width", B.revenue_histogram_by_width, B.REVENUE_HISTOGRAM_BY_WIDTH_SQL, False),
    ("normal_density_curve", B.normal_density_curve, B.NORMAL_DENSITY_CURVE_SQL, False),
    ("scatter_points", B.scatter_points, B.SCATTER_POINTS_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, query, sql, ordered):
    assert_same_rows(query(spark, odd_dir), sql, odd_dir, ordered=ordered)


@pytest.mark.parametrize("name,query,sql,ordered", SQL_CASES[:4], ids=[c[0] for c in SQL_CASES[:4]])
def test_matches_sql_on_mid_scale(spark, mid_dir, name, query, sql, ordered):
    assert_same_rows(query(spark, mid_dir), sql, mid_dir, ordered=ordered)


def test_route_summary_keeps_only_busy_routes(spark, odd_dir):
    out = B.route_summary(spark, odd_dir)
    assert out.where(F.col("num_flights") < 3).count() == 0
    revenue = [r["total_revenue"] for r in out.collect()]
    present = [x for x in revenue if x is not None]
    assert present == sorted(present, reverse=True)


def test_correlate_with_matches_numpy(spark, odd_dir):
    import numpy as np

    out = {(r["with_variable"], r["variable"]): r for r in B.correlate_with(spark, odd_dir).collect()}
    assert len(out) == 10
    con = duck(odd_dir)
    df = con.execute("SELECT * FROM flight_log WHERE passengers > 0").fetchdf()
    for (w, v), r in out.items():
        sub = df[[w, v]].dropna().astype(float)
        want = np.corrcoef(sub[w], sub[v])[0, 1]
        assert r["n"] == len(sub)
        assert abs(r["r"] - want) < 1e-9
        assert 0.0 <= r["p_value"] <= 1.0


def test_prep_rules_on_built_rows(spark):
    # Made-up rows covering blanks, nulls and boundary values.
    rows = [
        ("A", " Karachi ", None, 10, 0, -5.0, 60000.0, None, "Minor ", "Delayed"),
        ("B", "", "", 5, 5, -1.0, 50000.0, 4.0, None, None),
        ("C", "X", "Y", 0, 10, 1.0, 1.0, 1.0, "None", "On Time"),
    ]
    schema = (
        "flight_id string, departure_city string, arrival_city string, passengers bigint, seat_capacity bigint, "
        "delay_minutes double, revenue_usd double, fuel_consumption_liters double, delay_category string, "
        "on_time_status string"
    )
    from contrail.operators.prepare import prep_flights

    out = {r["flight_id"]: r for r in prep_flights(spark.createDataFrame(rows, schema)).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["route"] == "Karachi"
    assert out["B"]["route"] is None
    assert out["A"]["load_ratio"] is None
    assert out["B"]["load_ratio"] == 1.0
    assert out["B"]["delay_log"] is None
    assert abs(out["A"]["composite_ops_index"] - 60000.0 ** 0.5) < 1e-9
    assert abs(out["B"]["composite_ops_index"] - (50000.0 ** 0.5 + 2.0)) < 1e-9
    assert out["A"]["delay_category_label"] == "Intarziere minora"
    assert out["B"]["delay_category_label"] == "Necunoscut"
    assert out["A"]["revenue_band"] == "Venit mediu"
    assert out["B"]["revenue_band"] == "Venit mediu"
    assert out["A"]["is_delayed"] == 1 and out["B"]["is_delayed"] == 0
    assert out["B"]["on_time_status_label"] == "Alt status"
