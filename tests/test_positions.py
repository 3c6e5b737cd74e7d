"""Walk-forward performance, open positions and the settings study against a single pass
over each symbol's bars."""

import datetime as dt
import math

import pandas as pd
import pytest

from barwise.operators import positions
from barwise.plans import catalog, strategy
from barwise.sources import read_table

ENTRIES = {"long_entry": 1, "short_entry": -1}


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    return catalog.strategy_frame(spark, f"{data_dir}/sf0.1")


def by_loop(bars, picks):
    """Traded bars per (symbol, start_row), closed trades, and each symbol's last event."""
    chosen = {(p.symbol, p.start_row): p for p in picks.itertuples()}
    traded, trades, last = {}, [], {}
    for symbol, part in bars.sort_values(["symbol", "ts"]).groupby("symbol"):
        before = None
        for bar in part.itertuples():
            key = (symbol, int(bar.n) // int(bar.batch_size) * int(bar.batch_size))
            if key not in chosen:
                continue
            traded[key] = traded.get(key, 0) + 1
            limit, length = chosen[key].momentum_threshold_centroid, chosen[key].squeeze_threshold_centroid
            momentum = None if bar.momentum is None else float(bar.momentum)
            status = None
            if bar.squeeze == "sqzOn" and before in ("sqzOff", "noSqz") and momentum and abs(momentum) <= limit:
                status = "long_entry" if (momentum > 0) != (bar.positive_momentum_side == "short") else "short_entry"
            elif before == "sqzOn" and (bar.squeeze != "sqzOn" or bar.cumulative_sqz_on == length):
                status = "exit"
            before = bar.squeeze
            if status:
                if status == "exit" and last.get(symbol, ("",))[0] in ENTRIES:
                    trades.append((*key, ENTRIES[last[symbol][0]] * math.log(bar.close_price / last[symbol][2])))
                last[symbol] = (status, bar.ts, bar.close_price)
    return traded, pd.DataFrame(trades, columns=["symbol", "start_row", "r"]), last


def test_performance_equals_one_pass(steps):
    got = strategy.performance(steps).toPandas().sort_values(["symbol", "start_row"])
    traded, trades, _ = by_loop(steps.rows.toPandas(), steps.selection.toPandas())
    assert {(r.symbol, r.start_row): r.traded_bars for r in got.itertuples()} == traded
    sums = trades.groupby(["symbol", "start_row"]).r.agg(["count", "sum", lambda r: (r >= 0).sum()])
    assert len(sums) > 20
    for row in got.itertuples():
        count, total, won = sums.loc[(row.symbol, row.start_row)] if (row.symbol, row.start_row) in sums.index else (0, 0.0, 0)
        assert (row.number_of_trades, row.number_of_positive_trades) == (count, won)
        assert row.log_return == pytest.approx(total, abs=1e-12)
    assert got.total_log_return.tolist() == pytest.approx(got.groupby("symbol").log_return.cumsum().tolist(), abs=1e-12)


def test_report_sums_performance_and_best_cells(steps):
    got = strategy.report(steps).toPandas().set_index("symbol")
    done = strategy.performance(steps).toPandas().groupby("symbol")[["number_of_trades", "log_return"]].sum()
    best = steps.summary.toPandas().groupby(["symbol", "row_index"]).cumulative_return.max()
    batches = set(map(tuple, steps.rows.select("symbol", "row_index").distinct().collect()))
    picks = [p for p in steps.selection.toPandas().itertuples() if (p.symbol, p.start_row) in batches]
    assert set(got.index) == {p.symbol for p in picks} and len(got)
    for symbol, row in got.iterrows():
        own = [best[symbol, p.row_index] for p in picks if p.symbol == symbol]
        assert row.batches == len(own) and row.in_sample_return == pytest.approx(sum(own))
        assert (row.number_of_trades, row.walk_forward_return) == pytest.approx(tuple(done.loc[symbol]), abs=1e-12)
        assert math.isnan(row.retained_share) if sum(own) <= 0 else row.retained_share == pytest.approx(
            row.walk_forward_return / sum(own))


def test_positions_equal_one_pass(steps):
    got = strategy.present_positions(steps).toPandas()
    bars = steps.bars.withColumnRenamed("close", "close_price").toPandas()
    traded, _, last = by_loop(bars, steps.selection.toPandas())
    assert set(got.symbol) == {s for s, _ in traded} and got.position.nunique() > 1
    for row in got.itertuples():
        status, ts, price = last.get(row.symbol, ("exit", None, None))
        latest = bars[bars.symbol == row.symbol].sort_values("ts").iloc[-1]
        assert (row.as_of, row.close_price) == (latest.ts, latest.close_price)
        assert row.start_row == max(start for s, start in traded if s == row.symbol)
        if status in ENTRIES:
            assert row.position == status.split("_")[0] and (row.entry_ts, row.entry_price) == (ts, price)
            assert row.unrealised_return == pytest.approx(ENTRIES[status] * math.log(latest.close_price / price), abs=1e-12)
        else:
            assert row.position == "flat" and pd.isna(row.entry_ts) and pd.isna(row.unrealised_return)


def bar_table(spark, states, closes, batch_size=2):
    """Made-up bars of one symbol, a minute apart, with momentum 1."""
    start, run, rows = dt.datetime(2024, 1, 1), 0, []
    for n, (state, close) in enumerate(zip(states, closes), 1):
        run = run + 1 if state == "sqzOn" else 0
        rows.append(("A", start + dt.timedelta(minutes=n), n, batch_size, float(close), state, 1.0, run, "long"))
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, n long, batch_size int, close_price double, "
                                       "squeeze string, momentum double, cumulative_sqz_on long, positive_momentum_side string")


def test_position_stays_open_over_batches_without_events(spark):
    states = ["noSqz", "noSqz", "sqzOn", "sqzOn", "sqzOn", "sqzOn", "sqzOn", "sqzOff", "noSqz"]
    bars = bar_table(spark, states, [10, 10, 20, 21, 22, 23, 24, 40, 50])
    picks = spark.createDataFrame([("A", k - 2, k, 14, 5.0, None, None) for k in (2, 4, 6, 8)],
                                  "symbol string, row_index long, start_row long, squeeze_threshold_centroid int, "
                                  "momentum_threshold_centroid double, squeeze_log_change double, momentum_log_change double")
    held = positions.open_positions(positions.traded_bars(bars.where("n < 8"), picks), bars.where("n < 8")).first()
    assert (held.position, held.entry_price, held.close_price, held.start_row) == ("long", 20.0, 24.0, 6)
    assert held.unrealised_return == pytest.approx(math.log(1.2))
    done = positions.threshold_change_performance(positions.traded_bars(bars, picks), picks).collect()
    assert {r.start_row: (r.traded_bars, r.number_of_trades) for r in done} == {2: (2, 0), 4: (2, 0), 6: (2, 0), 8: (2, 1)}
    assert sum(r.log_return for r in done) == pytest.approx(math.log(2))


def test_study_at_usual_settings_equals_report(spark, data_dir, steps):
    folder = f"{data_dir}/sf0.1"
    got = strategy.settings_study(catalog.clean_frame(spark, folder), read_table(spark, folder, "instruments"), (20,), (2.0, 2.5))
    usual = got.where("bb_mult = 2.0").drop("length", "bb_mult").toPandas().set_index("symbol").sort_index()
    want = strategy.report(steps).toPandas().set_index("symbol").sort_index()
    pd.testing.assert_frame_equal(usual, want, rtol=1e-9)
    assert got.where("bb_mult = 2.5").count() > 0
