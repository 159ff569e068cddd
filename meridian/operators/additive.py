"""Additive trend + seasonality model fitted per series with NumPy.

The trend is piecewise linear with changepoints spread evenly over the first
80% of the history; seasonality is a Fourier series with a 24-hour (order 4)
and a 168-hour (order 3) period.  Coefficients come from one ridge-penalised
least-squares solve; the 80% interval is yhat +/- z * residual std.
"""

from __future__ import annotations

import numpy as np

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
DAILY_ORDER, WEEKLY_ORDER = 4, 3
CHANGEPOINT_PENALTY = 10.0
SEASONAL_PENALTY = 0.01
Z80 = 1.2815515655446004  # standard normal quantile at 0.9


def _fourier(hours: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        a = 2.0 * np.pi * k * hours / period
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols)


def fit_forecast(hours: np.ndarray, y: np.ndarray, future_hours: np.ndarray) -> dict[str, np.ndarray]:
    """Fit on (hours since epoch, y) and evaluate on history + future hours."""
    t0, t1 = hours.min(), hours.max()
    span = max(t1 - t0, 1.0)
    scale = max(float(np.max(np.abs(y))), 1e-12)
    ys = y / scale
    n_cp = min(N_CHANGEPOINTS, max(len(hours) - 2, 0))
    hist_t = (hours - t0) / span
    if n_cp > 0:
        cut = int(np.floor(CHANGEPOINT_RANGE * (len(hours) - 1)))
        idx = np.linspace(0, cut, n_cp + 1).round().astype(int)[1:]
        cps = np.unique(hist_t[np.sort(hours.argsort()[idx])])
    else:
        cps = np.empty(0)

    def design(h):
        t = (h - t0) / span
        trend = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in cps]
        return (np.column_stack(trend), _fourier(h, 24.0, DAILY_ORDER),
                _fourier(h, 168.0, WEEKLY_ORDER))

    tr, dl, wk = design(hours)
    X = np.hstack([tr, dl, wk])
    pen = np.concatenate([[0.0, 0.0], np.full(len(cps), CHANGEPOINT_PENALTY),
                          np.full(dl.shape[1] + wk.shape[1], SEASONAL_PENALTY)])
    beta = np.linalg.solve(X.T @ X + np.diag(pen) + 1e-9 * np.eye(X.shape[1]), X.T @ ys)
    resid = ys - X @ beta
    sigma = float(np.std(resid)) * scale

    all_h = np.concatenate([hours, future_hours])
    tr, dl, wk = design(all_h)
    nt, nd = tr.shape[1], dl.shape[1]
    trend = tr @ beta[:nt] * scale
    daily = dl @ beta[nt:nt + nd] * scale
    weekly = wk @ beta[nt + nd:] * scale
    terms = daily + weekly
    yhat = trend + terms
    return {"hours": all_h, "yhat": yhat, "yhat_lower": yhat - Z80 * sigma,
            "yhat_upper": yhat + Z80 * sigma, "trend": trend, "daily": daily,
            "weekly": weekly, "additive_terms": terms}
