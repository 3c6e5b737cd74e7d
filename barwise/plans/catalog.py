"""Named queries: each is a function of (spark, folder) returning a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. Queries that need a step more
than once store it when they are called; the rest runs when the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import (backtest, cleaning, features, grid, indicator, options, positions, reports, scoring,
                               series, smoothing, thresholds, volatility, walkforward)
from barwise.plans import jobs, strategy
from barwise.session import apply_conf, materialize, new_job_folder
from barwise.plans.table_store import Built, publish
from barwise.sources import read_table
from barwise.sources.tables import MACRO_SERIES

# Result keys of the queries (unique column sets of their output).
KEYS: dict[str, list[str]] = {
    "clean_bars": ["symbol", "ts"],
    "bar_quarantine": ["bar_id"],
    "late_arrivals_by_day": ["symbol", "day"],
    "bollinger_keltner_bands": ["symbol", "ts"],
    "momentum_oscillator": ["symbol", "ts"],
    "squeeze_indicator_table": ["symbol", "ts"],
    "squeeze_run_length": ["symbol", "ts"],
    "cumulative_volume_buckets": ["symbol", "ts"],
    "threshold_grid": ["symbol", "squeeze_threshold", "momentum_threshold"],
    "signal_events": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold", "ts"],
    "trade_returns": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold", "ts"],
    "batch_backtest_summary": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold"],
    "backtest_return_zscore": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold"],
    "quantile_outcome_labels": ["symbol", "row_index", "quantile", "point_id"],
    "approx_batch_outcome_labels": ["symbol", "row_index", "quantile", "point_id"],
    "knn_grid_neighbours": ["symbol", "row_index", "quantile", "knn", "target_id", "neighbour_id"],
    "outcome_centroids": ["symbol", "row_index", "quantile", "knn", "outcome"],
    "strategy_centroid_sweep": ["symbol", "row_index", "quantile", "knn", "outcome"],
    "centroid_walk_forward_selection": ["symbol", "row_index"],
    "walk_forward_trades": ["symbol", "ts"],
    "daily_strategy_performance": ["symbol", "day", "start_row"],
    "short_trade_matrix": ["symbol", "ts"],
    "best_cell_per_batch": ["symbol", "row_index"],
    "cell_return_surface": ["symbol", "squeeze_threshold", "momentum_threshold"],
    "symbol_strategy_leaderboard": ["symbol"],
    "centroid_stability": ["symbol", "quantile", "knn", "outcome"],
    "batch_catalog": ["symbol", "row_index"],
    "batches_touched_by_late_bars": ["symbol", "row_index"],
    "week_end_key": ["symbol", "ts"],
    "weekly_squeeze_summary": ["symbol", "week_end"],
    "squeeze_state_mix": ["symbol", "day", "squeeze"],
    "squeeze_screen_latest": ["symbol"],
    "macro_forward_fill": ["date"],
    "macro_staleness": ["date", "series"],
    "garch_next_estimates": ["date_index"],
    "breadth_align_next": ["indicator", "time"],
    "breadth_duplicate_report": ["indicator", "time"],
    "date_spine": ["date"],
    "breadth_feature_panel": None,
    "daily_ohlc_rollup": ["symbol", "day"],
    "daily_liquidity": ["symbol", "day"],
    "resample_bars_30min": ["symbol", "ts_bucket"],
    "volume_clock_bars": ["symbol", "bucket"],
    "dominance_returns_join": ["day"],
    "macro_panel_on_bars": ["symbol", "day"],
    "feature_matrix_daily": ["day"],
    "approx_return_quantiles": ["symbol", "p"],
    "instrument_config_check": ["symbol", "problem"],
    "bar_key_uniqueness_check": ["check", "key_text"],
    "iv_clock_repair": ["symbol", "ts"],
    "vol_bar_coverage": ["symbol", "date"],
    "time_to_maturity": ["symbol", "ts"],
    "daily_strike_rate": ["symbol", "date"],
    "option_prices": ["symbol", "ts"],
    "option_greeks": ["symbol", "ts"],
    "pvalue_log_diff": ["date_index"],
    "kalman_forecast": ["date_index"],
    "kalman_regime_signal": ["date_index"],
    "kde_weights": ["symbol", "day"],
    "kalman_kde_weights": ["date_index"],
    "threshold_change_performance": ["symbol", "start_row"],
    "walk_forward_symbol_report": ["symbol"],
    "open_position_sheet": ["symbol"],
    "indicator_settings_study": ["symbol", "length", "bb_mult"],
    "feature_return_correlation": ["symbol", "feature"],
    "regime_training_table": ["day"],
    "option_table": ["symbol", "ts"],
    "strategy_tables_build": ["table_name"],
    "stored_backtest_repair": ["symbol", "row_index"],
    "indicator_table_update": ["symbol"],
    "strategy_portfolio_curve": ["day"],
    "option_trade_backtest": ["symbol", "ts"],
    "symbol_volatility_fits": ["symbol"],
    "trade_outcome_scores": ["symbol", "ts"],
    "incremental_backtest_append": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold"],
    "pending_batches": ["symbol", "row_index"],
    "bar_restatement_upsert": ["symbol", "ts"],
    "bars_stream_ingest": ["symbol", "ts"],
    "streaming_daily_rollup": ["symbol", "day"],
    "squeeze_fire_alerts_stream": ["symbol", "ts"],
    "streaming_batch_backtest": ["symbol", "row_index", "squeeze_threshold", "momentum_threshold"],
}


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_conf(spark)
    return read_table(spark, folder, name)


def clean_frame(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_bars(_read(spark, folder, "price_bars"))


def stored_clean_frame(spark: SparkSession, folder: str) -> DataFrame:
    # Row numbering and rolling windows read the clean bars more than once:
    # store them once rather than repeat the de-duplication of raw deliveries.
    return materialize(clean_frame(spark, folder).select(*indicator.BAR_COLUMNS))


def indicator_frame(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    clean = stored_clean_frame(spark, folder) if clean is None else clean
    return indicator.squeeze_frame(clean, _read(spark, folder, "instruments"))


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid delivery of every (symbol, ts): writes the clean bar table
    partitioned by symbol and the quarantine, and checks (symbol, ts) unique."""
    out = new_job_folder(spark, "clean_bars")
    return jobs.clean_bar_job(spark, folder, out).bars


def bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that cannot be used, with the reason."""
    return cleaning.bar_quarantine(_read(spark, folder, "price_bars"))


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Late deliveries per symbol and day."""
    return cleaning.late_arrivals_by_day(_read(spark, folder, "price_bars"))


def bollinger_keltner_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Bollinger and Keltner bands of every clean bar."""
    return indicator.bollinger_keltner_bands(clean_frame(spark, folder))


def momentum_oscillator(spark: SparkSession, folder: str) -> DataFrame:
    """Squeeze momentum of every clean bar."""
    return indicator.momentum_oscillator(clean_frame(spark, folder))


def squeeze_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator table with batch numbers, the base of every backtest: checks
    the settings, writes the table partitioned by (symbol, row_index) and
    checks (symbol, ts) unique."""
    out = new_job_folder(spark, "indicator")
    clean = materialize(clean_frame(spark, folder).select(*indicator.BAR_COLUMNS))
    return jobs.indicator_job(spark, folder, out, clean=clean)


def squeeze_run_length(spark: SparkSession, folder: str) -> DataFrame:
    """Current squeeze-on run length and start of every bar."""
    return indicator.squeeze_run_length(indicator_frame(spark, folder))


def cumulative_volume_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Running volumes floored to bucket sizes."""
    return indicator.cumulative_volume_buckets(clean_frame(spark, folder))


def grid_frame(spark: SparkSession, folder: str) -> DataFrame:
    return grid.threshold_grid(_read(spark, folder, "instruments"))


def backtest_input(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    return materialize(indicator.backtest_rows(indicator_frame(spark, folder, clean)))


def events_frame(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.signal_events(backtest_input(spark, folder), grid_frame(spark, folder))


def returns_frame(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.trade_returns(events_frame(spark, folder))


def summary_frame(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    rows = backtest_input(spark, folder) if rows is None else rows
    events = backtest.signal_events(rows, grid_frame(spark, folder))
    return materialize(backtest.batch_backtest_summary(backtest.trade_returns(events), rows))


def threshold_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Squeeze-length x momentum threshold cells of every symbol."""
    return grid_frame(spark, folder).select("symbol", "squeeze_threshold", "momentum_threshold", "cell_id")


def signal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Entry and exit events per bar and threshold cell within each batch."""
    return events_frame(spark, folder)


def trade_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Events with the log return of the trade each exit closes."""
    return returns_frame(spark, folder)


def batch_backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trades, winners and summed log return per cell and batch."""
    return summary_frame(spark, folder)


def zscore_frame(spark: SparkSession, folder: str, summary: DataFrame | None = None) -> DataFrame:
    return thresholds.batch_zscore(summary if summary is not None else summary_frame(spark, folder))


def labels_frame(spark: SparkSession, folder: str, zscores: DataFrame | None = None) -> DataFrame:
    zs = zscores if zscores is not None else zscore_frame(spark, folder)
    return thresholds.quantile_outcome_labels(zs)


def neighbours_frame(spark: SparkSession, folder: str, zscores: DataFrame | None = None) -> DataFrame:
    zs = zscores if zscores is not None else zscore_frame(spark, folder)
    nearest = thresholds.nearest_cells(zs, grid_frame(spark, folder))
    return thresholds.knn_grid_neighbours(labels_frame(spark, folder, zs), nearest)


def centroids_frame(spark: SparkSession, folder: str, summary: DataFrame | None = None) -> DataFrame:
    zs = materialize(zscore_frame(spark, folder, summary))
    steps = _read(spark, folder, "instruments").select("symbol", "momentum_grid_step")
    return thresholds.outcome_centroids(neighbours_frame(spark, folder, zs), zs, steps)


def sweep_frame(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(centroids_frame(spark, folder).drop("members"))


def backtest_return_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's summed log return standardised within its batch."""
    return zscore_frame(spark, folder).select("symbol", "row_index", "point_id", "squeeze_threshold",
                                              "momentum_threshold", "scaled_return")


def quantile_outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """+1 / -1 / 0 label of every cell against its batch's percentiles, twenty quantiles."""
    return labels_frame(spark, folder)


def approx_batch_outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile labels from approximate (sketched) batch percentiles."""
    labels = thresholds.quantile_outcome_labels(zscore_frame(spark, folder), approx_accuracy=10_000)
    return labels.select("symbol", "row_index", "quantile", "point_id", "outcome")


def knn_grid_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest cells in threshold space with a nonzero label, k in 1..2."""
    return neighbours_frame(spark, folder, materialize(zscore_frame(spark, folder), "scores"))


def outcome_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Centroid thresholds per batch, quantile, k and outcome."""
    return centroids_frame(spark, folder)


def strategy_centroid_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The whole strategy sweep, from raw bars to centroids. Writes the
    indicator table (by symbol and batch), the backtest table (by symbol and
    batch) and the centroid table (by symbol), each computed once and read back
    by the step after it."""
    out = new_job_folder(spark, "strategy")
    jobs.require_valid_settings(spark, folder)
    rows = backtest_input(spark, folder)
    table = jobs.write_batches(rows.select("symbol", "ts", "close_price", "squeeze", "momentum",
                                           "cumulative_sqz_on", "row_index"), f"{out}/indicator")
    jobs.require_unique(table, ["symbol", "ts"], "indicator table")
    events = backtest.signal_events(rows, grid_frame(spark, folder))
    summary = jobs.write_batches(backtest.batch_backtest_summary(backtest.trade_returns(events), rows), f"{out}/backtest")
    return jobs.write_table(centroids_frame(spark, folder, summary).drop("members"),
                            f"{out}/centroids", ["symbol"], ["row_index"])


def selection_frame(spark: SparkSession, folder: str) -> DataFrame:
    return strategy_frame(spark, folder).selection


def trades_frame(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    return strategy_frame(spark, folder, clean).trades.select(*walkforward.TRADE_COLUMNS)


def centroid_walk_forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The centroid each batch hands to the next one, with its log change."""
    return selection_frame(spark, folder)


def walk_forward_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Events and trade returns of walk-forward trading."""
    return trades_frame(spark, folder)


def daily_strategy_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily walk-forward performance per symbol."""
    return walkforward.daily_performance(trades_frame(spark, folder))


def short_trade_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with its walk-forward event, label and P&L."""
    steps = strategy_frame(spark, folder)
    return walkforward.trade_matrix(steps.rows, steps.trades, steps.selection)


def best_cell_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Best threshold cell of every batch."""
    return reports.best_cell_per_batch(summary_frame(spark, folder))


def cell_return_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Mean backtest result of every threshold cell over all batches."""
    return reports.cell_return_surface(summary_frame(spark, folder))


def symbol_strategy_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols ranked by the summed return of their best cells."""
    return reports.symbol_strategy_leaderboard(reports.best_cell_per_batch(summary_frame(spark, folder)))


def centroid_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How often the centroid changes between consecutive batches."""
    return reports.centroid_stability(sweep_frame(spark, folder))


def batches_frame(spark: SparkSession, folder: str) -> DataFrame:
    return reports.numbered_batches(clean_frame(spark, folder), _read(spark, folder, "instruments"))


def batch_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Span and completeness of every fixed-size batch."""
    return reports.batch_catalog(batches_frame(spark, folder))


def batches_touched_by_late_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that received a bar after they had ended."""
    return reports.batches_touched_by_late_bars(batches_frame(spark, folder))


def week_end_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with the last bar time of its week."""
    return reports.week_end_key(clean_frame(spark, folder))


def weekly_squeeze_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly squeeze report per symbol."""
    return reports.weekly_squeeze_summary(indicator_frame(spark, folder))


def squeeze_state_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of squeeze states per symbol and day."""
    return reports.squeeze_state_mix(indicator_frame(spark, folder))


def squeeze_screen_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols currently in a long squeeze, ranked by momentum."""
    return reports.squeeze_screen_latest(indicator_frame(spark, folder), _read(spark, folder, "instruments"))


def macro_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Macro series dated a day later and carried forward."""
    return series.macro_forward_fill(_read(spark, folder, "macro_daily"))


def macro_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each macro series was last published."""
    return series.macro_staleness(_read(spark, folder, "macro_daily"))


def garch_next_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each volatility fit aligned with the next fit's estimates."""
    return series.garch_next_estimates(_read(spark, folder, "garch_fits"))


def breadth_align_next(spark: SparkSession, folder: str) -> DataFrame:
    """Breadth prints de-duplicated and aligned with the next print."""
    return series.breadth_align_next(_read(spark, folder, "breadth_quotes"))


def breadth_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Breadth prints sharing a time with another print."""
    return series.breadth_duplicate_report(_read(spark, folder, "breadth_quotes"))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from 2018-01-01 to the last dominance date."""
    dom = _read(spark, folder, "dominance_daily")
    return series.date_spine(spark, series.SPINE_START, series.last_date(dom, F.col("date")))


def breadth_feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spine with close and open of all seventeen aligned breadth series,
    written as a table."""
    out = new_job_folder(spark, "breadth_panel")
    return jobs.breadth_panel_job(spark, folder, out)


def daily_frame(spark: SparkSession, folder: str) -> DataFrame:
    return features.daily_ohlc_rollup(clean_frame(spark, folder))


def daily_ohlc_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One daily bar per symbol with volume and trade statistics."""
    return daily_frame(spark, folder)


def daily_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    """Taker-buy ratio and Kyle's lambda per symbol and day."""
    return features.daily_liquidity(daily_frame(spark, folder))


def resample_bars_30min(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars resampled to 30-minute buckets."""
    return features.resample_bars(clean_frame(spark, folder), 30)


def volume_clock_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars re-cut on a dollar-volume clock."""
    return features.volume_clock_bars(clean_frame(spark, folder))


def dominance_returns_join(spark: SparkSession, folder: str) -> DataFrame:
    """Hot instrument's daily returns with dominance and next-day sigma."""
    return features.dominance_returns_join(daily_frame(spark, folder), _read(spark, folder, "dominance_daily"),
                                           _read(spark, folder, "garch_sigma"))


def macro_panel_on_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars with the macro state known on their day."""
    return features.macro_panel_on_bars(daily_frame(spark, folder), macro_forward_fill(spark, folder))


def feature_matrix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily feature matrix of the hot instrument, from its own bars alone."""
    clean = materialize(clean_frame(spark, folder).where(F.col("symbol") == features.HOT_SYMBOL), "clean")
    daily = materialize(features.daily_ohlc_rollup(clean), "daily")
    return features.feature_matrix_daily(
        daily, features.daily_liquidity(daily), garch_next_estimates(spark, folder),
        _read(spark, folder, "dominance_daily"), macro_forward_fill(spark, folder),
        walkforward.daily_performance(trades_frame(spark, folder, clean)), _read(spark, folder, "garch_sigma"))


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched percentiles of one-bar log returns per symbol."""
    return features.approx_return_quantiles(clean_frame(spark, folder))


def instrument_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems in the per-symbol settings."""
    return features.instrument_config_check(_read(spark, folder, "instruments"),
                                            _read(spark, folder, "price_bars"))


def bar_key_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that break bar uniqueness in the raw deliveries."""
    return features.bar_key_uniqueness_check(_read(spark, folder, "price_bars"))


def repaired_iv(spark: SparkSession, folder: str) -> DataFrame:
    return options.iv_clock_repair(_read(spark, folder, "vol_bars"))


def iv_clock_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Implied-volatility bars with late-stamped days moved back an hour."""
    return repaired_iv(spark, folder).drop("shifted")


def vol_bar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: repaired volatility bars and how many meet a price bar."""
    return options.vol_bar_coverage(repaired_iv(spark, folder), clean_frame(spark, folder))


def time_to_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Years from every clean bar to its option expiry."""
    return options.time_to_maturity(clean_frame(spark, folder))


def strikes_frame(spark: SparkSession, folder: str) -> DataFrame:
    return options.daily_strike_rate(clean_frame(spark, folder), macro_forward_fill(spark, folder))


def daily_strike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily at-the-money strike and risk-free rate per symbol."""
    return strikes_frame(spark, folder)


def option_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Call and put prices of every bar with implied volatility."""
    return options.option_prices(clean_frame(spark, folder), repaired_iv(spark, folder),
                                 strikes_frame(spark, folder))


def option_greeks(spark: SparkSession, folder: str) -> DataFrame:
    """Finite-difference greeks of the call along each symbol's priced bars,
    written with all prices as the option table (partitioned by symbol)."""
    out = new_job_folder(spark, "options")
    return jobs.option_table_job(option_prices(spark, folder), out).select(
        "symbol", "ts", "call_close_price", "delta", "theta", "vega")


def pvalue_log_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Daily change of ln(1 + AR(1) p-value)."""
    return smoothing.pvalue_log_diff(_read(spark, folder, "garch_fits"))


def kalman_frame(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.kalman_forecast(pvalue_log_diff(spark, folder))


def kalman_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One-step Kalman forecasts of the p-value change series."""
    return kalman_frame(spark, folder).select("date_index", "y", "forecast")


def regime_frame(spark: SparkSession, folder: str) -> DataFrame:
    return smoothing.kalman_regime_signal(kalman_frame(spark, folder), dominance_returns_join(spark, folder))


def kalman_regime_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled cumulative forecast, regime and signed next-day return."""
    return regime_frame(spark, folder)


def kde_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling density weights of each symbol's daily log returns."""
    rets = features.daily_returns(daily_frame(spark, folder)).select("symbol", "day", "log_return")
    return smoothing.rolling_density_weights(rets, ["symbol"], "day", "log_return")


def kalman_kde_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The whole smoothing job per day: p-value change, regime, signed return and weight."""
    return smoothing_weights(pvalue_log_diff(spark, folder), dominance_returns_join(spark, folder))


def smoothing_weights(changes: DataFrame, returns: DataFrame) -> DataFrame:
    """Regime and density weight per day from p-value changes and daily returns."""
    changes, returns = materialize(changes, "changes"), materialize(returns, "returns")
    regime = smoothing.kalman_regime_signal(smoothing.kalman_forecast(changes), returns)
    joined = (materialize(regime, "regime").join(changes.select("date_index", "pvalue_ar1"), "date_index")
              .join(returns.select(F.col("day").alias("date_index"), "log_return", "dominance"), "date_index"))
    weighed = smoothing.rolling_density_weights(joined, [], "date_index", "adj_log_return")
    return weighed.select("date_index", "log_return", "pvalue_ar1", "dominance", "lead_log_return",
                          F.col("scaled").alias("kalman_filter"), "indicator", "adj_log_return", "weight")


def strategy_frame(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> strategy.Strategy:
    """The strategy of every symbol of ``clean``, by default all clean bars."""
    clean = materialize(clean_frame(spark, folder).select(*indicator.BAR_COLUMNS), "clean") if clean is None else clean
    instruments = _read(spark, folder, "instruments")
    return strategy.build_strategy(indicator.squeeze_frame(clean, instruments), instruments)


def threshold_change_performance(spark: SparkSession, folder: str) -> DataFrame:
    """How each newly chosen pair of thresholds traded on the following batch, stored as a table."""
    return materialize(strategy.performance(strategy_frame(spark, folder)), "threshold-change-performance")


def walk_forward_symbol_report(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward return of each symbol against the best cells in sample."""
    return strategy.report(strategy_frame(spark, folder))


def open_position_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Present position of each symbol with its entry and unrealised return."""
    return strategy.present_positions(strategy_frame(spark, folder))


def strategy_portfolio_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Daily equity and drawdown of the strategies of all symbols together."""
    return positions.portfolio_curve(strategy_frame(spark, folder).traded)


def option_trade_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward trades made with bought options, after premium and fees."""
    clean = materialize(clean_frame(spark, folder), "clean")
    strikes = options.daily_strike_rate(clean, macro_forward_fill(spark, folder))
    return options.option_trades(strategy_frame(spark, folder, clean).trades, repaired_iv(spark, folder), strikes)


def trade_outcome_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of every closed walk-forward trade to win, learnt from trades closed before its week."""
    return scoring.trade_outcome_scores(strategy_frame(spark, folder).trades)


def symbol_volatility_fits(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility model of each symbol's half-hour returns, stored as a table."""
    fits = volatility.symbol_volatility_fits(resample_bars_30min(spark, folder))
    return jobs.write_table(fits, new_job_folder(spark, "volatility_fits"))


def indicator_settings_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return that each window length and band width keeps out of sample."""
    clean = materialize(clean_frame(spark, folder).select(*indicator.BAR_COLUMNS), "clean")
    return strategy.settings_study(clean, _read(spark, folder, "instruments"))


def feature_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of daily macro, dominance and breadth features with next-day returns."""
    macro = features.long_features(macro_forward_fill(spark, folder), "date", MACRO_SERIES)
    market = features.long_features(_read(spark, folder, "dominance_daily"), "date", ("dominance", "market_cap"))
    breadth = features.daily_breadth(_read(spark, folder, "breadth_quotes")).select("day", "feature", "value")
    return features.feature_return_correlation(daily_frame(spark, folder), macro.union(market).union(breadth))


# Columns of the return model's training table, in order.
TRAINING_COLUMNS = ("day", "strategy_return", "quote_per_trade", "taker_ratio", "kyle_lambda", "fed_funds_rate",
                    "ten_year_inflation_rate", "dominance", "predicted_sigma", "pvalue_ar1", "scaled", "indicator",
                    "lead_return", "adj_return")


def training_frame(spark: SparkSession, folder: str, clean: DataFrame, traded: DataFrame) -> DataFrame:
    """Training rows from clean bars and traded bars of the hot instrument."""
    day = F.to_date("ts").alias("day")
    bars = clean.where(F.col("symbol") == features.HOT_SYMBOL)
    daily = materialize(features.daily_ohlc_rollup(bars), "daily")
    trades = positions.labelled_trades(traded.where(F.col("symbol") == features.HOT_SYMBOL)).groupBy(day).agg(
        F.coalesce(F.sum("log_return"), F.lit(0.0)).alias("strategy_return"))
    per_trade = bars.groupBy(day).agg(F.avg(F.col("quote_volume") / F.col("trades")).alias("quote_per_trade"))
    fits = garch_next_estimates(spark, folder).select(F.col("date_index").alias("day"), "pvalue_ar1")
    macro = macro_forward_fill(spark, folder).select(F.col("date").alias("day"), "fed_funds_rate", "ten_year_inflation_rate")
    days = features.dominance_returns_join(daily, _read(spark, folder, "dominance_daily"), _read(spark, folder, "garch_sigma"))
    for side in (trades, fits, macro, features.daily_liquidity(daily).drop("symbol"), per_trade):
        days = days.join(side, "day")
    return smoothing.regime_training_table(materialize(days, "training-days")).select(*TRAINING_COLUMNS)


def regime_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily training rows of the return model, stored as a table once days are unique."""
    clean = materialize(clean_frame(spark, folder).where(F.col("symbol") == features.HOT_SYMBOL), "clean")
    table = materialize(training_frame(spark, folder, clean, strategy_frame(spark, folder, clean).traded), "training")
    jobs.require_unique(table, ["day"], "training table")
    return table


def option_frame(spark: SparkSession, folder: str, clean: DataFrame) -> DataFrame:
    strikes = options.daily_strike_rate(clean, macro_forward_fill(spark, folder))
    return options.option_table(clean, repaired_iv(spark, folder), strikes)


def option_table(spark: SparkSession, folder: str) -> DataFrame:
    """Price and volatility bars, strike, rate, maturity, prices and greeks, stored by symbol."""
    out = new_job_folder(spark, "option_table")
    return jobs.write_table(option_frame(spark, folder, clean_frame(spark, folder)), out, ["symbol"], ["ts"])


def build_tables(spark: SparkSession, folder: str, place: str) -> list[Built]:
    """Build all tables of the project from the raw ones and publish them at ``place``,
    each after a check of its keys and each from the stored ones before it."""
    built: list[Built] = []

    def store(name: str, df: DataFrame) -> DataFrame:
        built.append(publish(df, place, name, KEYS[name]))
        return built[-1].rows

    clean = store("clean_bars", clean_frame(spark, folder))
    steps = strategy_frame(spark, folder, clean)
    store("squeeze_indicator_table", indicator.squeeze_indicator_table(steps.bars))
    summary = store("batch_backtest_summary", steps.summary)
    store("strategy_centroid_sweep", centroids_frame(spark, folder, summary).drop("members"))
    store("threshold_change_performance", strategy.performance(steps))
    store("option_table", option_frame(spark, folder, clean))
    macro = store("macro_forward_fill", macro_forward_fill(spark, folder))
    fits = store("garch_next_estimates", garch_next_estimates(spark, folder))
    store("breadth_feature_panel", series.breadth_feature_panel(spark, _read(spark, folder, "breadth_quotes")))
    store("regime_training_table", training_frame(spark, folder, clean, steps.traded))
    performance = store("daily_strategy_performance", walkforward.daily_performance(steps.trades))
    daily, sigma = materialize(features.daily_ohlc_rollup(clean), "daily"), _read(spark, folder, "garch_sigma")
    dominance = _read(spark, folder, "dominance_daily")
    store("feature_matrix_daily", features.feature_matrix_daily(
        daily, features.daily_liquidity(daily), fits, dominance, macro, performance, sigma))
    returns = features.dominance_returns_join(daily, dominance, sigma)
    store("kalman_kde_weights", smoothing_weights(pvalue_log_diff(spark, folder), returns))
    return built


def strategy_tables_build(spark: SparkSession, folder: str, place: str | None = None) -> DataFrame:
    """One row for each of the ten main tables built: rows, repeated keys and whether it
    was published. Tables go to ``place``, by default a new folder of the session's own."""
    built = build_tables(spark, folder, place or new_job_folder(spark, "tables"))
    return spark.createDataFrame([tuple(b[1:]) for b in built[:10]],
                                 "table_name string, row_count long, repeated_keys long, published boolean")
