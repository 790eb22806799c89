"""Unpenalised logistic regression by Newton-Raphson, with score and Wald tests and stepwise selection.

Each Newton step is one pass over the rows: every task adds up the gradient
and information of its rows, Spark adds up the tasks, and the Spark driver
solves the system. The class effect with the most levels may have very many.
A row has one level, so the information among these levels is a diagonal:
one row of sums for each level holds all that is known of it, and eliminating
the levels first leaves a small system for the other columns. Time and memory
grow with the number of levels, not with its square. The same sums, taken for
every candidate column at once, give all score tests of a stepwise entry step.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import distributions as D

Z975 = 1.959963984540054


@dataclass
class Design:
    """Columns of the design: intercept, numeric effects, then each class effect's non-reference levels.

    ``wide`` are the columns of the class effect with the most levels, ``narrow`` all others.
    """

    label: str
    numeric: list[str]
    classes: list[str]
    levels: dict[str, list[str]]
    names: list[tuple[str, str | None]] = field(default_factory=list)  # (effect, level)

    def __post_init__(self):
        self.names = [("Intercept", None)] + [(c, None) for c in self.numeric]
        for c in self.classes:
            self.names += [(c, lv) for lv in self.levels[c][1:]]
        self.widest = max(self.classes, key=lambda c: len(self.levels[c]), default=None)
        is_wide = np.array([e == self.widest for e, _ in self.names])
        self.wide, self.narrow = np.flatnonzero(is_wide), np.flatnonzero(~is_wide)

    def effect_columns(self, effect: str) -> list[int]:
        return [i for i, (e, _) in enumerate(self.names) if e == effect]

    @property
    def effects(self) -> list[str]:
        return self.numeric + self.classes


@dataclass
class Information:
    """Information matrix of a design, without the zeros among its wide columns."""

    design: Design
    narrow: np.ndarray  # narrow x narrow
    cross: np.ndarray  # wide x narrow
    diagonal: np.ndarray  # wide

    def times(self, v: np.ndarray) -> np.ndarray:
        """The matrix times a vector over all columns."""
        out = np.empty(len(v))
        n, w = v[self.design.narrow], v[self.design.wide]
        out[self.design.narrow] = self.narrow @ n + w @ self.cross
        out[self.design.wide] = self.cross @ n + self.diagonal * w
        return out

    def _eliminated(self, columns):
        """For the system of ``columns``: chosen narrow columns, inverse diagonal, level means and the inverse of what is left."""
        chosen = np.zeros(len(self.design.names), dtype=bool)
        chosen[columns] = True
        n = np.flatnonzero(chosen[self.design.narrow])
        usable = chosen[self.design.wide] & (self.diagonal > 0)
        inverse = np.divide(1.0, self.diagonal, out=np.zeros_like(self.diagonal), where=usable)
        cross = self.cross[:, n]
        means = cross * inverse[:, None]
        return n, inverse, means, np.linalg.pinv(self.narrow[np.ix_(n, n)] - means.T @ cross, hermitian=True)

    def solve(self, columns, v: np.ndarray) -> np.ndarray:
        """x with (matrix restricted to ``columns``) x = v there, and 0 elsewhere."""
        n, inverse, means, rest = self._eliminated(columns)
        w = v[self.design.wide]
        out = np.zeros(len(v))
        x = rest @ (v[self.design.narrow[n]] - w @ means)
        out[self.design.narrow[n]] = x
        out[self.design.wide] = inverse * w - means @ x
        return out

    def variances(self, columns) -> np.ndarray:
        """Diagonal of the inverse of the matrix restricted to ``columns``; 0 elsewhere."""
        n, inverse, means, rest = self._eliminated(columns)
        out = np.zeros(len(self.design.names))
        out[self.design.narrow[n]] = np.diag(rest)
        out[self.design.wide] = inverse + np.einsum("ij,jk,ik->i", means, rest, means, optimize=True)
        return out


def class_levels(df: DataFrame, classes: list[str]) -> dict[str, list[str]]:
    """Sorted distinct levels of each class column (first = reference)."""
    out = {}
    for c in classes:
        out[c] = sorted(r[0] for r in df.select(c).distinct().collect())
    return out


def _pass(df: DataFrame, design: Design, beta: np.ndarray) -> tuple[float, np.ndarray, Information]:
    """Log-likelihood, gradient and information at ``beta`` over all rows (one Spark job)."""
    q = len(design.narrow)
    levels = len(design.wide) + 1
    sums = [f"v{k}" for k in range(q + 2)]

    def fn(batches):
        index = {c: pd.Index(design.levels[c]) for c in design.classes}
        by_level = np.zeros((levels, q + 2))  # gradient, weight, weighted narrow columns
        total = np.zeros((q, q + 2))  # gradient, log-likelihood (first row), information
        for pdf in batches:
            X = np.ones((len(pdf), q))
            X[:, 1 : 1 + len(design.numeric)] = pdf[design.numeric].to_numpy(dtype=float)
            at = 1 + len(design.numeric)
            for c in design.classes:
                if c != design.widest:
                    codes = index[c].get_indexer(pdf[c])
                    X[:, at : at + len(index[c]) - 1] = codes[:, None] == np.arange(1, len(index[c]))
                    at += len(index[c]) - 1
            level = index[design.widest].get_indexer(pdf[design.widest]) if design.widest else np.zeros(len(pdf), dtype=int)
            y = pdf[design.label].to_numpy(dtype=float)
            eta = X @ beta[design.narrow] + np.concatenate([[0.0], beta[design.wide]])[level]
            prob = 1.0 / (1.0 + np.exp(-eta))
            weight = prob * (1 - prob)
            weighted = X * weight[:, None]
            total[:, 0] += X.T @ (y - prob)
            total[0, 1] += np.sum(y * eta - np.logaddexp(0.0, eta))
            total[:, 2:] += weighted.T @ X
            for k, v in enumerate([y - prob, weight, *weighted.T]):
                by_level[:, k] += np.bincount(level, v, levels)
        seen = np.flatnonzero(by_level[1:].any(axis=1)) + 1
        out = pd.DataFrame(np.vstack([total, by_level[seen]]), columns=sums)
        out.insert(0, "at", np.concatenate([-1 - np.arange(q), seen - 1]))
        yield out

    parts = df.mapInPandas(fn, "at long, " + ", ".join(f"{v} double" for v in sums))
    got = parts.groupBy("at").agg(*[F.sum(v).alias(v) for v in sums]).toPandas().to_numpy(dtype=float)
    total, by_level = np.zeros((q, q + 2)), np.zeros((levels - 1, q + 2))
    at = got[:, 0].astype(int)
    total[-1 - at[at < 0]] = got[at < 0, 1:]
    by_level[at[at >= 0]] = got[at >= 0, 1:]
    gradient = np.zeros(len(beta))
    gradient[design.narrow], gradient[design.wide] = total[:, 0], by_level[:, 0]
    return float(total[0, 1]), gradient, Information(design, total[:, 2:], by_level[:, 2:], by_level[:, 1])


@dataclass
class LogitFit:
    """A fitted model: ``beta`` and ``std_err`` cover all design columns and are 0 where not ``active``."""

    design: Design
    active: list[int]
    beta: np.ndarray
    loglik: float
    std_err: np.ndarray
    n: int
    converged: bool
    iterations: int
    gradient: np.ndarray
    information: Information

    def has(self, effect: str) -> bool:
        """Whether the effect's columns are in the model."""
        return not set(self.active).isdisjoint(self.design.effect_columns(effect))


def fit_logit(df: DataFrame, design: Design, active: list[int], n: int, start: np.ndarray | None = None, max_iter: int = 50) -> LogitFit:
    """Maximum-likelihood fit on the ``active`` design columns (others held at 0), with step halving."""
    beta = np.zeros(len(design.names))
    if start is not None:
        beta[active] = start[active]
    ll, U, info = _pass(df, design, beta)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        step = info.solve(active, U)
        t = 1.0
        while True:
            trial = beta + t * step
            ll_new, U_new, info_new = _pass(df, design, trial)
            if ll_new >= ll - 1e-12 * abs(ll) or t < 1e-4:
                break
            t /= 2
        change = abs(ll_new - ll)
        beta, ll, U, info = trial, ll_new, U_new, info_new
        if change <= 1e-10 * (abs(ll) + 1e-6) or np.max(np.abs(t * step)) < 1e-10:
            converged = True
            break
    std_err = np.sqrt(np.maximum(info.variances(active), 0.0))
    return LogitFit(design, list(active), beta, ll, std_err, n, converged, it, U, info)


def score_test(fit: LogitFit, columns: list[int]) -> tuple[float, int]:
    """Score chi-square for adding ``columns`` to the model, at the fitted estimates."""
    return float(fit.gradient @ fit.information.solve([*fit.active, *columns], fit.gradient)), len(columns)


def wald_test(fit: LogitFit, columns: list[int]) -> tuple[float, int]:
    """Wald chi-square that the coefficients of ``columns`` are all 0."""
    b = np.zeros(len(fit.beta))
    b[columns] = fit.beta[columns]
    others = sorted(set(fit.active).difference(columns))
    # The inverse of the columns' covariance: their information less what the other columns explain.
    product = fit.information.times(b)
    return float(b @ product - product @ fit.information.solve(others, product)), len(columns)


def parameter_rows(fit: LogitFit) -> list[tuple]:
    """Per parameter: effect, level, df, estimate, SE, Wald chi-square, p, odds ratio and 95% limits."""
    rows = []
    for i in fit.active:
        effect, level = fit.design.names[i]
        b, s = float(fit.beta[i]), float(fit.std_err[i])
        w = (b / s) ** 2 if s > 0 else float("nan")
        p = D.chi2_sf(w, 1) if s > 0 else float("nan")
        is_or = effect != "Intercept"
        rows.append(
            (
                "parameter", effect, level, 1, b, s, w, p,
                math.exp(b) if is_or and b < 700 else None,
                math.exp(b - Z975 * s) if is_or and b - Z975 * s < 700 else None,
                math.exp(b + Z975 * s) if is_or and b + Z975 * s < 700 else None,
            )
        )
    for effect in fit.design.effects:
        if not fit.has(effect):
            continue
        w, dfree = wald_test(fit, fit.design.effect_columns(effect))
        rows.append(("effect", effect, None, dfree, None, None, w, D.chi2_sf(w, dfree), None, None, None))
    return rows


PARAMETER_SCHEMA = (
    "row_type string, effect string, level string, df int, estimate double, std_err double, "
    "wald_chisq double, p_value double, odds_ratio double, or_lower double, or_upper double"
)


def _least_needed(fit, design: Design, keep: str):
    """(effect, Wald statistic, degrees of freedom, p-value) of the least significant effect but ``keep``, if any."""
    tests = []
    for effect in design.effects:
        if fit.has(effect) and effect != keep:
            stat, freedom = wald_test(fit, design.effect_columns(effect))
            tests.append((effect, stat, freedom, D.chi2_sf(stat, freedom)))
    return max(tests, key=lambda t: t[3], default=None)


def stepwise(df: DataFrame, design: Design, n: int, slentry: float = 0.05, slstay: float = 0.05, max_steps: int = 50):
    """Stepwise selection: enter the most significant effect by score test, then remove by Wald test until all others are significant.

    A class effect's dummies enter and leave together. Stops when no effect
    enters or leaves, or when the effect just removed would enter again.
    Returns the final fit and the step log.
    """
    active = [0]
    fit = fit_logit(df, design, active, n)
    log = []
    last_removed = None
    for step in range(1, max_steps + 1):
        candidates = [e for e in design.effects if not fit.has(e)]
        best = None
        for e in candidates:
            cols = design.effect_columns(e)
            if not cols:
                continue
            stat, dfree = score_test(fit, cols)
            p = D.chi2_sf(stat, dfree)
            if best is None or p < best[3] or (p == best[3] and stat > best[1]):
                best = (e, stat, dfree, p)
        if best is None or best[3] >= slentry or best[0] == last_removed:
            break
        e, stat, dfree, p = best
        fit = fit_logit(df, design, sorted(fit.active + design.effect_columns(e)), n, fit.beta)
        log.append((step, "entered", e, dfree, stat, p, sum(map(fit.has, design.effects))))
        while worst := _least_needed(fit, design, keep=e):
            e2, w, d2, p2 = worst
            if p2 <= slstay:
                break
            fit = fit_logit(df, design, sorted(set(fit.active).difference(design.effect_columns(e2))), n, fit.beta)
            last_removed = e2
            log.append((step, "removed", e2, d2, w, p2, sum(map(fit.has, design.effects))))
    return fit, log


STEP_SCHEMA = "step int, action string, effect string, df int, chi_square double, p_value double, effects_in_model int"


def fit_statistics(df: DataFrame, design: Design, fit: LogitFit, n: int) -> list[tuple]:
    """-2 log L, AIC and SC with and without covariates, R-squares and the global null tests."""
    null = fit_logit(df, design, [0], n)
    k = len(fit.active)
    ll0, ll = null.loglik, fit.loglik
    r2 = 1 - math.exp(2 * (ll0 - ll) / n)
    r2_max = 1 - math.exp(2 * ll0 / n)
    lr = 2 * (ll - ll0)
    slopes = [c for c in fit.active if c != 0]
    score, _ = score_test(null, slopes) if slopes else (0.0, 0)
    wald, _ = wald_test(fit, slopes) if slopes else (0.0, 0)
    dfree = len(slopes)
    return [
        ("-2 Log L", -2 * ll0, -2 * ll, None, None, None),
        ("AIC", -2 * ll0 + 2, -2 * ll + 2 * k, None, None, None),
        ("SC", -2 * ll0 + math.log(n), -2 * ll + k * math.log(n), None, None, None),
        ("R-Square", None, r2, None, None, None),
        ("Max-rescaled R-Square", None, r2 / r2_max if r2_max > 0 else None, None, None, None),
        ("Likelihood Ratio", None, None, lr, dfree, D.chi2_sf(lr, dfree) if dfree else None),
        ("Score", None, None, score, dfree, D.chi2_sf(score, dfree) if dfree else None),
        ("Wald", None, None, wald, dfree, D.chi2_sf(wald, dfree) if dfree else None),
    ]


FIT_STATS_SCHEMA = (
    "statistic string, intercept_only double, with_covariates double, chi_square double, df int, p_value double"
)
