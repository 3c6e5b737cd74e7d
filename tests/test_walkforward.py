"""Walk-forward trading, daily performance and the trade matrix against a
single sequential pass per symbol in pandas."""

import math

import pandas as pd
import pytest

from barwise.operators import walkforward
from barwise.plans import catalog


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = catalog.backtest_input(spark, folder)
    selection = catalog.selection_frame(spark, folder).cache()
    trades = walkforward.walk_forward_trades(rows, selection).cache()
    return rows, selection, trades


def _events_by_loop(rows: pd.DataFrame, picks: pd.DataFrame) -> pd.DataFrame:
    """Label every bar of a traded batch, then pair each exit with the symbol's
    previous event in time, whichever batch that event is in."""
    bars = rows.merge(picks, left_on=["symbol", "row_index"], right_on=["symbol", "start_row"])
    out = []
    for _, g in bars.sort_values(["symbol", "ts"]).groupby("symbol", sort=True):
        prev_event = None
        for r in g.itertuples(index=False):
            mom = None if r.momentum is None or pd.isna(r.momentum) else float(r.momentum)
            t, sq_t = r.momentum_threshold_centroid, r.squeeze_threshold_centroid
            status = None
            starts = r.squeeze == "sqzOn" and r.prev_squeeze in ("sqzOff", "noSqz") and mom is not None
            if starts and 0 < mom <= t:
                status = "short_entry" if r.positive_momentum_side == "short" else "long_entry"
            elif starts and -t <= mom < 0:
                status = "long_entry" if r.positive_momentum_side == "short" else "short_entry"
            elif (r.squeeze != "sqzOn" and r.prev_squeeze == "sqzOn") or (
                    r.squeeze == "sqzOn" and r.prev_squeeze == "sqzOn" and r.cumulative_sqz_on == sq_t):
                status = "exit"
            if status is None:
                continue
            ret, entry_ts = None, None
            if status == "exit" and prev_event is not None and prev_event[0] in ("long_entry", "short_entry"):
                ret = math.log(r.close_price / prev_event[1])
                ret = ret if prev_event[0] == "long_entry" else -ret
                entry_ts = prev_event[2]
            out.append((r.symbol, r.start_row, r.ts, status, r.close_price, ret, entry_ts))
            prev_event = (status, r.close_price, r.ts)
    return pd.DataFrame(out, columns=["symbol", "start_row", "ts", "status_point", "close_price",
                                      "log_return", "entry_ts"])


def _key(df):
    return df.sort_values(["symbol", "ts"]).reset_index(drop=True)


def test_walk_forward_trades_match_loop(chain):
    rows, selection, trades = chain
    cols = ["symbol", "row_index", "ts", "squeeze", "prev_squeeze", "momentum", "cumulative_sqz_on",
            "close_price", "positive_momentum_side"]
    want = _key(_events_by_loop(rows.select(*cols).toPandas(),
                                selection.select("symbol", "start_row", "squeeze_threshold_centroid",
                                                 "momentum_threshold_centroid").toPandas()))
    got = _key(trades.select("symbol", "start_row", "ts", "status_point", "close_price",
                             "log_return", "entry_ts").toPandas())
    assert len(got) > 0 and len(got) == len(want)
    assert (got["status_point"] == want["status_point"]).all()
    assert (got["start_row"] == want["start_row"]).all()
    a, b = got["log_return"].fillna(99.0), want["log_return"].fillna(99.0)
    assert ((a - b).abs() <= 1e-12).all()
    assert (got["entry_ts"].isna() == want["entry_ts"].isna()).all()
    assert (got["entry_ts"].dropna() == want["entry_ts"].dropna()).all()


def test_daily_performance_sums_trades(chain):
    _, _, trades = chain
    perf = walkforward.daily_performance(trades).toPandas()
    tr = trades.toPandas()
    tr["day"] = pd.to_datetime(tr["ts"]).dt.date
    # A day without trades adds nothing; the running total stays null until
    # the symbol's first trade, as a running SQL sum over nulls does.
    per_day = tr.groupby(["symbol", "day"])["log_return"].sum(min_count=1).reset_index()
    per_day["total"] = per_day["log_return"].fillna(0.0).groupby(per_day["symbol"]).cumsum()
    per_day["seen"] = per_day["log_return"].notna().groupby(per_day["symbol"]).cummax()
    per_day.loc[~per_day["seen"], "total"] = None
    merged = perf.merge(per_day, on=["symbol", "day"])
    assert len(merged) == len(perf) > 0
    a, b = merged["total_log_return"].fillna(99.0), merged["total"].astype(float).fillna(99.0)
    assert ((a - b).abs() <= 1e-9).all()
    assert (perf["number_of_positive_trades"] <= perf["number_of_trades"]).all()
    counts = tr.groupby(["symbol", "start_row", "day"])["log_return"].count().reset_index(name="n")
    merged = perf.merge(counts, on=["symbol", "start_row", "day"])
    assert len(merged) == len(perf) and (merged["n"] == merged["number_of_trades"]).all()


def test_trade_matrix_labels(chain, spark, data_dir):
    rows, selection, trades = chain
    matrix = walkforward.trade_matrix(rows, trades, selection).toPandas()
    assert len(matrix) == rows.count()
    tr = trades.toPandas()
    kept = tr[(tr["status_point"] != "exit") | tr["log_return"].notna()].sort_values(["symbol", "ts"])
    kept["label"] = kept.groupby("symbol")["log_return"].shift(-1)
    merged = matrix.merge(kept[["symbol", "ts", "label"]], on=["symbol", "ts"], suffixes=("", "_want"))
    a, b = merged["label"].fillna(99.0), merged["label_want"].fillna(99.0)
    assert len(merged) == len(kept) and ((a - b).abs() <= 1e-12).all()
    closed = matrix[matrix["log_return"] != 0]
    want_pnl = ((closed["log_return"].map(math.exp) - 1) * closed["close_price"] * 100 - 2).round(2)
    assert ((closed["pnl"] - want_pnl).abs() <= 0.0051).all()
