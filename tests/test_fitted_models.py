"""Volatility fits and trade scores against plain loops, on made-up prices and trades."""

import datetime as dt
import math

import numpy as np
import pytest

from barwise.operators import scoring, volatility

TRUE = dict(zip(volatility.PARAMETERS, (0.0002, 0.3, -0.1, 2e-6, 0.05, 0.85, 0.08, 0.9, 6.0)))


def density(x, skew, shape):
    """Skewed Student t of mean 0 and variance 1, moments summed over a fine grid."""
    def raw(v):
        t = lambda y: (math.gamma((shape + 1) / 2) / math.gamma(shape / 2) / math.sqrt(math.pi * shape)
                       * (1 + y * y / shape) ** (-(shape + 1) / 2))
        return 2 / (skew + 1 / skew) * (t(v * skew) if v < 0 else t(v / skew))
    grid = np.sinh(np.linspace(-9, 9, 40001))
    weight = np.array([raw(v) for v in grid])
    mean = np.trapezoid(weight * grid, grid)
    deviation = math.sqrt(np.trapezoid(weight * (grid - mean) ** 2, grid))
    return [deviation * raw(mean + deviation * v) for v in x]


def loop(returns, p):
    """Log likelihood and next variance, one return at a time."""
    variance, before, shock, shocks, spread = np.var(returns, ddof=1), p["mu"], 0.0, [], []
    for r in returns:
        shock = r - p["mu"] - p["ar1"] * (before - p["mu"]) - p["ma1"] * shock
        shocks.append(shock / math.sqrt(variance))
        spread.append(variance)
        variance = p["omega"] + (p["alpha1"] + p["gamma1"] * (shock < 0)) * shock ** 2 + p["beta1"] * variance
        before = r
    return sum(math.log(d) - math.log(v) / 2 for d, v in zip(density(shocks, p["skew"], p["shape"]), spread)), variance


def simulated(count, seed=3):
    rng, out = np.random.default_rng(seed), []
    variance, before, shock = 4e-5, TRUE["mu"], 0.0
    for z in rng.standard_t(TRUE["shape"], count) / math.sqrt(1.5):
        last, shock = shock, math.sqrt(variance) * z
        before = TRUE["mu"] + TRUE["ar1"] * (before - TRUE["mu"]) + shock + TRUE["ma1"] * last
        out.append(before)
        variance = TRUE["omega"] + (TRUE["alpha1"] + TRUE["gamma1"] * (shock < 0)) * shock ** 2 + TRUE["beta1"] * variance
    return np.array(out)


def test_fits_equal_a_loop_and_beat_the_truth(spark):
    start = dt.datetime(2024, 1, 1)
    series = {"A": simulated(600), "few": simulated(150), "flat": np.zeros(300)}
    rows = [(s, start + dt.timedelta(minutes=30 * i), float(100 * math.exp(c)))
            for s, r in series.items() for i, c in enumerate(np.concatenate([[0.0], np.cumsum(r)]))]
    bars = spark.createDataFrame(rows[::-1], "symbol string, ts_bucket timestamp_ntz, close double")
    (row,) = volatility.symbol_volatility_fits(bars).collect()
    assert (row.symbol, row.number_of_returns) == ("A", 600)
    found = row.asDict()
    likelihood, variance = loop(series["A"], found)
    assert row.log_likelihood == pytest.approx(likelihood, abs=1e-3)
    assert row.next_sigma == pytest.approx(math.sqrt(variance), rel=1e-6)
    assert row.log_likelihood > loop(series["A"], TRUE)[0]
    # A search from many more starting points finds nothing better.
    assert volatility.fit_returns(series["A"], 1000, 15)[-2] < row.log_likelihood + 0.5
    assert abs(row.ar1) < 1 and abs(row.ma1) < 1 and row.omega >= np.var(series["A"], ddof=1) / 1e6
    assert min(row.alpha1, row.beta1) >= 0 and row.alpha1 + row.beta1 + row.gamma1 / 2 < 1


def plain_model(x, won):
    """Penalised logistic model by small steps of Newton's method."""
    b, penalty = np.zeros(4), np.diag([0.0, 1, 1, 1])
    for _ in range(400):
        p = 1 / (1 + np.exp(-x @ b))
        b -= 0.2 * np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, x.T @ (p - won) + penalty @ b)
    return b


def test_scores_learn_from_closed_trades_only(spark):
    rng, trades = np.random.default_rng(5), []
    for i in range(160):
        entry = dt.datetime(2024, 1, 1) + dt.timedelta(hours=7 * i)
        leave = dt.datetime(2024, 1, 22) if i == 50 else entry + dt.timedelta(hours=float(rng.integers(1, 90)))
        kind, momentum, squeeze = str(rng.choice(["long_entry", "short_entry"])), float(rng.normal()), int(rng.integers(3, 12))
        gain = float(0.0 if i == 60 else rng.normal() + (kind == "long_entry") - abs(momentum) / 2)
        trades.append((f"S{i % 3}", leave, entry, kind, gain, momentum, squeeze, 3.0))
    trades.append(("S0", dt.datetime(2024, 1, 9), None, None, None, None, None, None))  # closes no trade
    schema = ("symbol string, ts timestamp_ntz, entry_ts timestamp_ntz, entry_point string, log_return double, "
              "entry_momentum double, entry_squeeze_threshold int, entry_momentum_threshold double")
    got = scoring.trade_outcome_scores(spark.createDataFrame(trades[::-1], schema).repartition(5)).collect()
    assert len(got) == 160
    closed = trades[:-1]
    x = np.array([[1, abs(m) / t, s / 10, k == "long_entry"] for *_, k, _, m, s, t in closed], float)
    won = np.array([t[4] >= 0 for t in closed], float)
    rows = {(r.symbol, r.entry_ts): r for r in got}
    scored = 0
    for i, trade in enumerate(closed):
        row = rows[trade[0], trade[2]]
        monday = trade[2].date() - dt.timedelta(days=trade[2].weekday())
        known = np.array([t[1] < dt.datetime.combine(monday, dt.time()) for t in closed])
        assert (row.week, row.training_trades, row.won) == (monday, known.sum(), won[i])
        if len(set(won[known])) < 2:
            assert row.score is None
        else:
            scored += 1
            assert row.score == pytest.approx(1 / (1 + math.exp(-x[i] @ plain_model(x[known], won[known]))), abs=1e-8)
    assert scored > 100
    assert scoring.trade_outcome_scores(spark.createDataFrame([], schema)).collect() == []
