"""Medians, ridge fits and walk-forward backtests against direct NumPy computations."""

import datetime as dt

import numpy as np
import pytest
from dayline.operators.ridge import fit_ridge, stack_horizons, walk_forward_ridge


def _series(spark, n=80, seed=0):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    x2[rng.random(n) < 0.2] = np.nan
    y = 2 * x1 - np.nan_to_num(x2) + rng.normal(scale=0.1, size=n)
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), float(x1[i]), None if np.isnan(x2[i]) else float(x2[i]),
             float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "key string, date date, x1 double, x2 double, target_t3 double"), x1, x2, y


def _ridge(X, y, alpha=1.0):
    xm, ym = X.mean(0), y.mean()
    Xc = X - xm
    b = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ (y - ym))
    return b, ym - xm @ b


def test_ridge_fit_matches_closed_form(spark):
    df, x1, x2, y = _series(spark)
    model = fit_ridge(df, ["key"], ["x1", "x2"], (3,)).first()
    med = np.nanmedian(x2)
    b, c = _ridge(np.column_stack([x1, np.where(np.isnan(x2), med, x2)]), y)
    assert model["m_x2"] == pytest.approx(med)
    assert [model["b_x1"], model["b_x2"], model["intercept"]] == pytest.approx([b[0], b[1], c], abs=1e-9)


@pytest.mark.parametrize("gap", [False, True])
def test_walk_forward_matches_brute_force(spark, gap):
    df, x1, x2, y = _series(spark, n=40, seed=1)
    stacked = stack_horizons(df, ["key"], ["x1", "x2"], (3,))
    got = {r["date_input"]: r for r in walk_forward_ridge(stacked, ["key"], ["x1", "x2"], 10, 7, gap=gap).collect()}
    X = np.column_stack([x1, x2])
    expected = {}
    n = len(y)
    for i in range(10, n - 1, 7):
        end = i - 3 + 1 if gap else i
        med = np.nanmedian(X[:end], axis=0)
        b, c = _ridge(np.where(np.isnan(X[:end]), med, X[:end]), y[:end])
        for r in range(i, min(i + 7, n)):
            expected[dt.date(2024, 1, 1) + dt.timedelta(days=r)] = float(np.where(np.isnan(X[r]), med, X[r]) @ b + c)
    assert set(got) == set(expected)
    for d, v in expected.items():
        assert got[d]["y_hat"] == pytest.approx(v, abs=1e-9)
        assert got[d]["target_date"] == d + dt.timedelta(days=3)
