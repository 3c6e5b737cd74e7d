"""Volatility model of every symbol's returns, fitted by maximum likelihood.

Returns follow an ARMA(1,1) mean and a GARCH(1,1) variance with an extra effect of falling
prices; their shocks follow a skewed Student t of mean 0 and variance 1. One task fits one
symbol. Its input is one close for each half hour, some 17,500 rows a year however often the
symbol trades. Mean and variance are linear recurrences, so many candidates are
computed at once along all of a symbol's returns.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PARAMETERS = ("mu", "ar1", "ma1", "omega", "alpha1", "beta1", "gamma1", "skew", "shape")
_SCHEMA = ("symbol string, number_of_returns long, " + ", ".join(f"{p} double" for p in PARAMETERS)
           + ", log_likelihood double, next_sigma double")

# Free coordinates stay within this distance of 0, which keeps estimates inside their limits.
_REACH = 16.0
# Returns times candidates computed in one piece.
_PIECE = 2_000_000


def symbol_volatility_fits(bars: DataFrame, min_returns: int = 200) -> DataFrame:
    """Estimates, log likelihood and next volatility of each symbol of ``bars`` (``symbol``,
    ``ts_bucket``, ``close``). Symbols with fewer than ``min_returns`` returns, or with
    equal returns only, have no row."""

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        returns = np.diff(np.log(group.sort_values("ts_bucket")["close"].to_numpy(float)))
        if len(returns) < min_returns or returns.min() == returns.max():
            return pd.DataFrame()
        return pd.DataFrame([(key[0], len(returns), *fit_returns(returns))])

    # A fixed number of partitions: fits are long work on few rows, which adaptive execution would put into one task.
    tasks = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    closes = bars.select("symbol", "ts_bucket", "close").repartition(tasks, "symbol")
    return closes.groupBy("symbol").applyInPandas(fit, _SCHEMA)


def fit_returns(returns: np.ndarray, searched: int = 256, refined: int = 5) -> tuple[float, ...]:
    """``PARAMETERS`` with the highest likelihood found, the log likelihood and the volatility
    after the last return. Of each kind of fixed starting points, ``searched`` are tried and
    the best ``refined`` improved; the result depends on the returns alone."""
    scale = returns.std(ddof=1)
    scaled = returns / scale

    def loss(points: np.ndarray) -> np.ndarray:
        size = max(1, _PIECE // len(scaled))
        parts = [-log_likelihood(scaled, _estimates(points[i:i + size]), 1.0)[0] for i in range(0, len(points), size)]
        return np.nan_to_num(np.concatenate(parts), nan=np.inf)

    def lowest(points: np.ndarray, count: int) -> np.ndarray:
        return points[np.argsort(loss(points), kind="stable")[:count]]

    starts = np.concatenate([lowest(kind, refined) for kind in _starting_points(scaled, searched)])
    hopeful, _ = _descend(loss, starts, rounds=20)
    points, losses = _descend(loss, lowest(hopeful, refined))
    best = _estimates(points[[losses.argmin()]])
    best[:, 0] *= scale
    best[:, 3] *= scale ** 2
    likelihood, variance = log_likelihood(returns, best, scale ** 2)
    return (*best[0].tolist(), float(likelihood[0]), math.sqrt(variance[0]))


def log_likelihood(returns: np.ndarray, estimates: np.ndarray, variance: float) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of ``returns`` and the variance after the last one, for each row of
    ``estimates`` (in the order of ``PARAMETERS``). ``variance`` is that of the first return."""
    mu, ar, ma, omega, alpha, beta, gamma, skew, shape = (c[:, None] for c in estimates.T)
    away = returns - mu
    shocks = away.copy()
    shocks[:, 1:] -= ar * away[:, :-1]
    shocks = _recurrence(shocks, -ma)
    drive = np.empty((len(estimates), len(returns) + 1))
    drive[:, 0] = variance
    drive[:, 1:] = omega + (alpha + gamma * (shocks < 0)) * shocks ** 2
    variances = _recurrence(drive, beta)
    now = variances[:, :-1]
    return (_log_density(shocks / np.sqrt(now), skew, shape) - np.log(now) / 2).sum(axis=1), variances[:, -1]


def _recurrence(values: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """x(t) = values(t) + factor * x(t-1) along each row, adding up spans that double."""
    step = 1
    while step < values.shape[1] and np.abs(factor).max() > 1e-30:
        values[:, step:] += factor * values[:, :-step]
        factor, step = factor ** 2, 2 * step
    return values


def _log_density(z: np.ndarray, skew: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Log density of the skewed Student t with mean 0 and variance 1."""
    ratio = np.array([[math.lgamma((s + 1) / 2) - math.lgamma(s / 2)] for s in shape[:, 0]])
    # Mean size of a symmetric shock, then mean and deviation of the skewed one before scaling.
    size = 2 * np.sqrt(shape - 2) / (shape - 1) * np.exp(ratio) / math.sqrt(math.pi)
    mean = size * (skew - 1 / skew)
    deviation = np.sqrt((1 - size ** 2) * (skew ** 2 + 1 / skew ** 2) + 2 * size ** 2 - 1)
    raw = z * deviation + mean
    raw = np.where(raw < 0, raw * skew, raw / skew)
    level = ratio - np.log(math.pi * (shape - 2)) / 2 + np.log(2 * deviation / (skew + 1 / skew))
    return level - (shape + 1) / 2 * np.log1p(raw ** 2 / (shape - 2))


def _estimates(points: np.ndarray) -> np.ndarray:
    """Estimates within their limits from free coordinates, for returns of variance 1."""
    x = np.clip(points, -_REACH, _REACH).T
    # Shares of persistence: half the effect of rises, half that of falls, the past variance, and a rest.
    shares = np.exp(x[4:7])
    rises, falls, past = shares / (1 + shares.sum(axis=0))
    return np.stack([
        x[0], (1 - 1e-9) * np.tanh(x[1]), (1 - 1e-9) * np.tanh(x[2]), 1e-6 + np.exp(x[3]), 2 * rises, past,
        2 * (falls - rises), 10 ** np.tanh(x[7]), 2.1 + 97.9 / (1 + np.exp(-x[8]))], axis=1)


def _starting_points(scaled: np.ndarray, count: int) -> list[np.ndarray]:
    """Fixed points spread over the plausible range of every coordinate, ``count`` of each kind:
    without memory in the mean, with any, and with a slow one of either sign whose two terms
    nearly cancel."""
    low = np.array([-0.1, -1.5, -1.5, -10.0, -3.0, -3.0, -2.0, -0.15, -5.0])
    high = np.array([0.1, 1.5, 1.5, 0.0, 3.0, 3.0, 6.0, 0.15, 1.0])
    points = low + (high - low) * np.random.default_rng(0).random((4, count, len(low)))
    points[:, :, 0] += np.median(scaled)
    points[0, :, 1:3] = 0.0
    for kind, sign in ((2, 1.0), (3, -1.0)):
        points[kind, :, 1:3] = (points[kind, :, 1:3] + 3.0) * [sign, -sign]
    return list(points)


def _descend(loss: Callable[[np.ndarray], np.ndarray], points: np.ndarray, rounds: int = 200,
             width: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Improve all ``points`` together by the BFGS method, with gradients from differences,
    until none gains 0.0001 in ten rounds."""
    count, size = points.shape
    moves = np.concatenate([np.eye(size), -np.eye(size)]) * width
    lengths = 4.0 * 0.4 ** np.arange(12)

    def gradient(at: np.ndarray) -> np.ndarray:
        around = loss((at[:, None] + moves).reshape(-1, size)).reshape(count, 2, size)
        return np.nan_to_num((around[:, 0] - around[:, 1]) / (2 * width), posinf=0.0, neginf=0.0)

    losses, slopes = loss(points), gradient(points)
    fresh = np.eye(size) / np.maximum(1.0, np.linalg.norm(slopes, axis=1))[:, None, None]
    inverse, before = fresh.copy(), losses
    for turn in range(1, rounds + 1):
        way = -np.einsum("kij,kj->ki", inverse, slopes)
        way *= np.minimum(1.0, 3.0 / np.maximum(np.linalg.norm(way, axis=1), 1e-300))[:, None]
        tried = np.clip(points[:, None] + lengths[:, None] * way[:, None], -_REACH, _REACH)
        found = loss(tried.reshape(-1, size)).reshape(count, -1)
        pick = found.argmin(axis=1)
        better = found[np.arange(count), pick] < losses
        moved = np.where(better[:, None], tried[np.arange(count), pick], points)
        losses = np.where(better, found[np.arange(count), pick], losses)
        new_slopes = gradient(moved)
        for k in range(count):
            step, change = moved[k] - points[k], new_slopes[k] - slopes[k]
            curve = step @ change
            if not better[k]:
                inverse[k] = np.eye(size) / max(1.0, np.linalg.norm(new_slopes[k]))
            elif curve > 1e-12:
                side = np.eye(size) - np.outer(step, change) / curve
                inverse[k] = side @ inverse[k] @ side.T + np.outer(step, step) / curve
        points, slopes = moved, new_slopes
        if turn % 10 == 0:
            if (before - losses).max() < 1e-4:
                break
            before = losses
    return points, losses
