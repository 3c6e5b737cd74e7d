"""The portfolio curve and option trades against plain Python, on made-up trades."""

import datetime as dt
import math

import pytest

from barwise.operators import positions


def at(day, hour=12, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_portfolio_curve_equals_a_loop(spark):
    bars = [  # symbol, time, price, status
        ("A", at(1), 100.0, "long_entry"), ("A", at(1, 13), 110.0, "exit"), ("A", at(2), 100.0, "short_entry"),
        ("A", at(4), 125.0, "exit"), ("A", at(4, 13), 90.0, "exit"), ("A", at(5), 90.0, None),
        ("B", at(1), 50.0, None), ("B", at(4), 50.0, "long_entry"), ("B", at(4, 15), 60.0, "exit"),
        ("B", at(4, 16), 60.0, "long_entry"), ("B", at(4, 17), 30.0, "exit")]
    traded = spark.createDataFrame([(s, t, i // 3, p, e) for i, (s, t, p, e) in enumerate(bars)],
                                   "symbol string, ts timestamp_ntz, start_row long, close_price double, status_point string")
    returns = {1: (2, 1, (0.1 + 0) / 2), 2: (1, 0, 0.0), 4: (2, 3, (100 / 125 - 1 + 60 / 50 * 30 / 60 - 1) / 2), 5: (1, 0, 0.0)}
    equity, peak, want = 1.0, 1.0, []
    for day, (symbols, trades, change) in returns.items():
        equity *= 1 + change
        peak = max(peak, equity)
        want.append((symbols, trades, change, equity, 1 - equity / peak))
    got = positions.portfolio_curve(traded).orderBy("day").collect()
    assert [r.day.day for r in got] == list(returns)
    assert [list(r)[1:] for r in got] == [pytest.approx(w, abs=1e-12) for w in want]
    assert positions.portfolio_curve(traded.limit(0)).collect() == []


def priced(kind, spot, strike, rate, vol, years):
    if years <= 0:
        return max(spot - strike if kind == "call" else strike - spot, 0)
    if None in (rate, vol) or vol == 0:
        return None
    n = lambda x: (1 + math.erf(x / math.sqrt(2))) / 2
    d1, d2 = (math.log(spot / strike) + (rate + s * vol * vol * years) / (vol * math.sqrt(years)) for s in (0.5, -0.5))
    call = spot * n(d1) - strike * math.exp(-rate * years) * n(d2)
    return call if kind == "call" else strike * math.exp(-rate * years) * n(-d2) - spot * n(-d1)
