"""The strategy from indicator rows to the thresholds traded, each step computed once.

Only the one sweep setting that is traded is computed. Every step is stored and handed on, so
that reports on the same strategy share it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators import backtest, grid, indicator, positions, reports, thresholds, walkforward
from barwise.operators.sequence import HALO, SEG, TOTAL
from barwise.params import IndicatorParams, LayoutParams, WalkForwardPick
from barwise.session import materialize


@dataclass(frozen=True)
class Strategy:
    """Stored steps of one strategy."""

    bars: DataFrame  # indicator of every clean bar, the last batch included
    rows: DataFrame  # the indicator table with the settings a backtest needs
    summary: DataFrame  # backtest of every cell and batch
    selection: DataFrame  # thresholds that each batch hands to the next

    @cached_property
    def traded(self) -> DataFrame:
        """Bars traded by the selection, stored on first use."""
        return materialize(positions.traded_bars(self.rows, self.selection), "traded")

    @cached_property
    def trades(self) -> DataFrame:
        """Entries and exits by the selection, stored on first use."""
        return materialize(walkforward.paired_events(self.rows, self.selection), "trades")


def build_strategy(frame: DataFrame, instruments: DataFrame, pick: WalkForwardPick = WalkForwardPick()) -> Strategy:
    """All steps from an indicator frame (``indicator.squeeze_frame``) on."""
    bars = materialize(frame, "indicator")
    rows = indicator.backtest_rows(bars)
    cells = grid.threshold_grid(instruments)
    returns = backtest.trade_returns(backtest.signal_events(rows, cells))
    summary = materialize(backtest.batch_backtest_summary(returns, rows), "summary")
    scores = materialize(thresholds.batch_zscore(summary), "scores")
    labels = thresholds.quantile_outcome_labels(scores, [pick.quantile])
    nearest = materialize(thresholds.nearest_cells(scores, cells, pick.knn), "nearest")
    neighbours = thresholds.knn_grid_neighbours(labels, nearest, [pick.knn])
    centroids = thresholds.outcome_centroids(neighbours, scores, instruments.select("symbol", "momentum_grid_step"))
    selection = materialize(walkforward.select_centroids(centroids, instruments, pick), "selection")
    return Strategy(bars, rows, summary, selection)


def performance(strategy: Strategy) -> DataFrame:
    """How each selection traded on the batch after it."""
    return positions.threshold_change_performance(strategy.traded, strategy.selection)


def report(strategy: Strategy) -> DataFrame:
    """Walk-forward return of each symbol against its best cells in sample."""
    return positions.symbol_report(performance(strategy), strategy.selection,
                                   reports.best_cell_per_batch(strategy.summary), strategy.rows)


def present_positions(strategy: Strategy) -> DataFrame:
    """Open positions, with the last batch traded too."""
    bars = strategy.bars.withColumnRenamed("close", "close_price")
    return positions.open_positions(positions.traded_bars(bars, strategy.selection), bars)


def settings_study(clean: DataFrame, instruments: DataFrame, lengths: tuple[int, ...] = (10, 20, 40),
                   widths: tuple[float, ...] = (1.5, 2.0, 2.5), layout: LayoutParams = LayoutParams()) -> DataFrame:
    """The symbol report for every window length and Bollinger band width.

    Rolling values are computed once for each length. A symbol under one setting then
    counts as a symbol of its own, so that everything after them runs once for all settings.
    """
    names, frames = [], []
    for length in lengths:
        rolled = indicator.rolling_bands(
            clean, IndicatorParams(bb_length=length, kc_length=length, momentum_length=length), layout)
        frames.append(rolled.withColumn("length", F.lit(length)).withColumn(
            "bb_mult", F.explode(F.array(*[F.lit(float(w)) for w in widths]))))
        names += [F.struct(F.lit(length).alias("length"), F.lit(float(w)).alias("bb_mult")) for w in widths]
    rolled = reduce(DataFrame.unionByName, frames)
    name = F.concat_ws("\x1f", "symbol", "length", "bb_mult")
    settings = instruments.withColumn("of", F.explode(F.array(*names))).select("*", "of.*").withColumn("name", name)
    renamed = rolled.withColumn("symbol", name).withColumn("raw_squeeze", indicator.squeeze_state(F.col("bb_mult")))
    own = settings.drop("symbol").withColumnRenamed("name", "symbol")
    renamed = renamed.select("symbol", "ts", "n", TOTAL, SEG, HALO, "close", "raw_squeeze", "momentum")
    strategy = build_strategy(indicator.frame_of_states(materialize(renamed, "rolled"), own), own)
    return report(strategy).withColumnRenamed("symbol", "name").join(
        settings.select("name", "symbol", "length", "bb_mult"), "name").select(
        "symbol", "length", "bb_mult", "batches", "number_of_trades", "walk_forward_return", "in_sample_return", "retained_share")
