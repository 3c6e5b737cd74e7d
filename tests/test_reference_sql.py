"""Queries compared with their reference SQL (DuckDB) on the shared tables."""

import pytest

from barwise.plans import catalog
from barwise.plans.sql import load_sql
from tests.frames import diff, duck_connection

SMALL = [
    "clean_bars", "bar_quarantine", "late_arrivals_by_day", "bar_key_uniqueness_check",
    "instrument_config_check", "squeeze_indicator_table", "bollinger_keltner_bands",
    "momentum_oscillator", "squeeze_run_length", "cumulative_volume_buckets", "week_end_key",
    "batch_catalog", "batches_touched_by_late_bars", "squeeze_state_mix", "squeeze_screen_latest",
    "weekly_squeeze_summary", "threshold_grid", "signal_events", "trade_returns",
    "daily_ohlc_rollup", "daily_liquidity", "resample_bars_30min", "volume_clock_bars",
    "macro_forward_fill", "macro_staleness", "macro_panel_on_bars", "garch_next_estimates",
    "dominance_returns_join", "breadth_align_next", "breadth_duplicate_report", "date_spine",
    "breadth_feature_panel", "iv_clock_repair", "vol_bar_coverage", "time_to_maturity",
    "daily_strike_rate", "option_prices", "option_greeks", "pvalue_log_diff", "kalman_forecast",
    "kalman_regime_signal",
]

# The strategy chain needs several batches per symbol, which only the larger
# tables hold.
STRATEGY = [
    "batch_backtest_summary", "best_cell_per_batch", "cell_return_surface",
    "symbol_strategy_leaderboard", "backtest_return_zscore", "quantile_outcome_labels",
    "knn_grid_neighbours", "outcome_centroids", "strategy_centroid_sweep", "centroid_stability",
    "centroid_walk_forward_selection",
]


def _check(spark, folder, name):
    got = getattr(catalog, name)(spark, folder).toPandas()
    want = duck_connection(folder).execute(load_sql(name)).df()
    problems = diff(got, want, catalog.KEYS.get(name))
    assert not problems, "\n".join(problems[:10])
    return got


@pytest.mark.parametrize("name", STRATEGY)
def test_strategy_chain(spark, data_dir, name):
    got = _check(spark, f"{data_dir}/sf0.1", name)
    assert len(got) > 0
