"""Grid backtest per batch: signal events, trade returns, batch summaries.

Every bar of a batch is tested against every threshold cell of its symbol, but
the bars x cells product is never formed: only bars that can be an event are
joined to the cells they trigger (an entry meets the cells whose momentum
threshold covers its momentum, a release meets every cell, a run that reaches
length L meets the cells with squeeze threshold L). Per-cell sequences then
live in (symbol, batch, cell) partitions whose size is bounded by the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.indicator import NO_SQZ, SQZ_OFF, SQZ_ON
from barwise.params import SQUEEZE_THRESHOLDS

CELL = ["symbol", "row_index", "squeeze_threshold", "momentum_threshold"]
LONG_ENTRY, SHORT_ENTRY, EXIT = "long_entry", "short_entry", "exit"


def _entry_label(momentum: Column, short_side: Column) -> Column:
    """Entry label of a squeeze start: positive momentum goes long unless the
    symbol trades positive momentum short."""
    positive = F.when(short_side, F.lit(SHORT_ENTRY)).otherwise(F.lit(LONG_ENTRY))
    negative = F.when(short_side, F.lit(LONG_ENTRY)).otherwise(F.lit(SHORT_ENTRY))
    return F.when(momentum > 0, positive).otherwise(negative)


def candidate_bars(indicator_rows: DataFrame) -> DataFrame:
    """Bars that can be an event in some cell, with the previous state in the batch.

    ``indicator_rows`` needs symbol, ts, row_index, squeeze, momentum,
    cumulative_sqz_on, close_price and positive_momentum_side.
    """
    w = Window.partitionBy("symbol", "row_index").orderBy("ts")
    with_prev = indicator_rows.withColumn("prev", F.lag("squeeze").over(w))
    sq, prev = F.col("squeeze"), F.col("prev")
    starts = (sq == SQZ_ON) & prev.isin(SQZ_OFF, NO_SQZ) & (F.col("momentum") != 0)
    release = (sq != SQZ_ON) & (prev == SQZ_ON)
    run = (sq == SQZ_ON) & (prev == SQZ_ON)
    kind = (F.when(starts, F.lit("entry")).when(release, F.lit("release"))
            .when(run, F.lit("run")))
    return (with_prev.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select("symbol", "row_index", "ts", "close_price", "momentum", "cumulative_sqz_on",
                    "kind", (F.col("positive_momentum_side") == "short").alias("short_side")))


def signal_events(indicator_rows: DataFrame, grid: DataFrame) -> DataFrame:
    """Entry and exit events per (symbol, batch, cell), leading exits removed.

    One broadcast join of the candidate bars with their symbol's cells; the
    join condition keeps, per candidate, only the cells it triggers.
    """
    cands = candidate_bars(indicator_rows)
    first_sq, last_sq = SQUEEZE_THRESHOLDS[0], SQUEEZE_THRESHOLDS[-1]
    cands = cands.where((F.col("kind") != "run")
                        | F.col("cumulative_sqz_on").between(first_sq, last_sq))
    cells = grid.select("symbol", "squeeze_threshold", "momentum_threshold")
    mom = F.col("momentum").cast("double")
    kind = F.col("kind")
    hit = (((kind == "entry") & (F.abs(mom) <= F.col("momentum_threshold")))
           | (kind == "release")
           | ((kind == "run") & (F.col("squeeze_threshold") == F.col("cumulative_sqz_on"))))
    status = F.when(kind == "entry", _entry_label(mom, F.col("short_side"))).otherwise(F.lit(EXIT))
    events = (cands.join(cells, "symbol").where(hit)
              .select(*CELL, "ts", status.alias("status_point"), "close_price"))
    w = Window.partitionBy(*CELL).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    entries_so_far = F.count(F.when(F.col("status_point") != EXIT, 1)).over(w)
    return events.withColumn("_entries", entries_so_far).where(F.col("_entries") > 0).drop("_entries")


def trade_returns(events: DataFrame) -> DataFrame:
    """Each event with the log return of the trade it closes (exits after an entry)."""
    w = Window.partitionBy(*CELL).orderBy("ts")
    prev_status, prev_close, prev_ts = (F.lag(c).over(w) for c in ("status_point", "close_price", "ts"))
    is_exit = F.col("status_point") == EXIT
    ret = (F.when(is_exit & (prev_status == LONG_ENTRY), F.log(F.col("close_price") / prev_close))
           .when(is_exit & (prev_status == SHORT_ENTRY), -F.log(F.col("close_price") / prev_close)))
    out = events.select(*CELL, "ts", "status_point", ret.alias("log_return"), prev_ts.alias("_prev_ts"))
    return out.select(*CELL, "ts", "status_point",
                      F.when(F.col("log_return").isNotNull(), F.col("_prev_ts")).alias("entry_ts"),
                      "log_return")


def batch_finish(indicator_table: DataFrame) -> DataFrame:
    """Latest bar time of every (symbol, batch) of an indicator table."""
    return indicator_table.groupBy("symbol", "row_index").agg(F.max("ts").alias("finish_timestamp"))


def batch_backtest_summary(returns: DataFrame, indicator_table: DataFrame) -> DataFrame:
    """Trades, winners and summed log return per cell and batch (batch 0 excluded)."""
    trades = returns.where(F.col("log_return").isNotNull() & (F.col("row_index") > 0))
    summary = trades.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("number_of_trades"),
        F.count(F.when(F.col("log_return") >= 0, 1)).alias("number_of_positive_trades"),
        F.sum("log_return").alias("cumulative_return"))
    return summary.join(batch_finish(indicator_table), ["symbol", "row_index"])
