"""Unpenalised logistic fits and tests against closed forms."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from contrail.operators import logistic as L


def _rows(spark):
    # Made-up 2 x 2 table: x = 0 has 2 events in 10 rows, x = 1 has 7 in 10.
    rows = [(0.0, 1.0 if i < 2 else 0.0, "a") for i in range(10)] + [(1.0, 1.0 if i < 7 else 0.0, "b") for i in range(10)]
    return spark.createDataFrame(rows, "x double, y double, g string")


def test_two_by_two_closed_form(spark):
    df = _rows(spark)
    design = L.Design("y", ["x"], [], {})
    fit = L.fit_logit(df, design, [0, 1], 20)
    assert fit.beta[0] == pytest.approx(-1.386294, abs=1e-6)
    assert fit.beta[1] == pytest.approx(2.233592, abs=1e-6)
    se = fit.std_err
    assert se[0] == pytest.approx(0.790569, abs=1e-6)
    assert se[1] == pytest.approx(1.049376, abs=1e-6)
    assert -2 * fit.loglik == pytest.approx(22.225335, abs=1e-6)
    rows = {r[1]: r for r in L.parameter_rows(fit) if r[0] == "parameter"}
    assert rows["x"][8] == pytest.approx(9.333333, abs=1e-6)
    w, _ = L.wald_test(fit, [1])
    assert w == pytest.approx(4.530492, abs=1e-5)
    stats = {r[0]: r for r in L.fit_statistics(df, design, fit, 20)}
    assert stats["R-Square"][2] == pytest.approx(0.232802, abs=1e-6)
    assert stats["Max-rescaled R-Square"][2] == pytest.approx(0.311448, abs=1e-6)
    assert stats["Score"][3] == pytest.approx(5.050505, abs=1e-5)
    assert stats["Score"][5] == pytest.approx(0.024619, abs=1e-6)


def test_class_effect_matches_numeric_coding(spark):
    df = _rows(spark)
    design = L.Design("y", [], ["g"], {"g": ["a", "b"]})
    fit = L.fit_logit(df, design, [0, 1], 20)
    assert fit.beta[1] == pytest.approx(2.233592, abs=1e-6)


def test_many_levels_match_dense_fit(spark):
    # Made-up rows: 1,500 levels of eight rows, each level with both outcomes.
    rng = np.random.default_rng(4)
    level = np.repeat(np.arange(1500), 8)
    x = rng.normal(size=len(level))
    y = (rng.random(len(level)) < 1 / (1 + np.exp(-0.7 * x))).astype(float)
    y[::8], y[1::8] = 0.0, 1.0
    kind = rng.integers(0, 3, len(level))
    pdf = pd.DataFrame({"x": x, "y": y, "note": [f"n{v:04d}" for v in level], "kind": [f"k{v}" for v in kind]})
    levels = {c: sorted(pdf[c].unique()) for c in ("note", "kind")}
    design = L.Design("y", ["x"], ["note", "kind"], levels)
    fit = L.fit_logit(spark.createDataFrame(pdf).repartition(4).persist(), design, list(range(len(design.names))), len(pdf))

    X = np.column_stack([np.ones(len(x)), x, level[:, None] == np.arange(1, 1500), kind[:, None] == np.arange(1, 3)]).astype(float)
    beta = np.zeros(X.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-X @ beta))
        information = (X * (p * (1 - p))[:, None]).T @ X
        beta += np.linalg.solve(information, X.T @ (y - p))
    cov = np.linalg.inv(information)
    assert fit.converged
    np.testing.assert_allclose(fit.beta, beta, atol=1e-5)
    np.testing.assert_allclose(fit.std_err, np.sqrt(np.diag(cov)), rtol=1e-5)
    for effect in ("x", "note", "kind"):
        at = design.effect_columns(effect)
        assert L.wald_test(fit, at)[0] == pytest.approx(beta[at] @ np.linalg.solve(cov[np.ix_(at, at)], beta[at]), rel=1e-5)


def test_score_test_of_many_levels_matches_dense_form(spark):
    # Made-up rows whose outcome follows the level.
    pdf = pd.DataFrame({"g": [f"g{i % 7}" for i in range(210)], "x": [float(i % 11) for i in range(210)]})
    pdf["y"] = [float((i * i + i % 7) % 5 < 2) for i in range(210)]
    design = L.Design("y", ["x"], ["g"], {"g": sorted(pdf.g.unique())})
    fit = L.fit_logit(spark.createDataFrame(pdf), design, [0, 1], 210)
    X = np.column_stack([np.ones(210), pdf.x, pdf.g.to_numpy()[:, None] == np.array(design.levels["g"][1:])]).astype(float)
    p = 1 / (1 + np.exp(-X[:, :2] @ fit.beta[:2]))
    gradient = X.T @ (pdf.y.to_numpy() - p)
    want = gradient @ np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, gradient)
    assert L.score_test(fit, design.effect_columns("g")) == (pytest.approx(want, rel=1e-6), 6)


def test_stepwise_enters_significant_effect(spark):
    df = _rows(spark)
    design = L.Design("y", ["x"], [], {})
    fit, log = L.stepwise(df, design, 20)
    assert log[0][1] == "entered" and log[0][2] == "x"
    assert log[0][4] == pytest.approx(5.050505, abs=1e-5)
    assert 1 in fit.active


def test_batch_model_queries(spark, small_dir):
    from contrail.plans import batch_models as Q

    mle = Q.logistic_mle(spark, small_dir).collect()
    effects = {r["effect"] for r in mle if r["row_type"] == "effect"}
    assert effects == set(Q.NUMERIC + Q.CLASSES)
    steps = Q.logistic_stepwise(spark, small_dir).collect()
    assert all(r["action"] in ("entered", "removed") for r in steps)
    stats = {r["statistic"]: r for r in Q.logistic_fit_stats(spark, small_dir).collect()}
    assert stats["-2 Log L"]["with_covariates"] <= stats["-2 Log L"]["intercept_only"] + 1e-9
    dummies = Q.dummy_encode(spark, small_dir)
    assert any(c.startswith("weather_condition=") for c in dummies.columns)
