"""Walk-forward use of the sweep: pick a centroid per batch, trade the next
batch with it, and summarise the trades per day.

Positions carry across batch borders, so pairing an exit with its entry needs
the previous event of the symbol, whichever batch it is in. That lookup is
split by batch (see ``sequence.neighbour_row``) so a long series is never one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.backtest import EXIT, LONG_ENTRY, SHORT_ENTRY, _entry_label
from barwise.operators.indicator import NO_SQZ, SQZ_OFF, SQZ_ON
from barwise.operators.sequence import neighbour_row
from barwise.params import WalkForwardPick

# Batches per piece of work when looking up a neighbouring row by batch number.
_BATCHES_PER_BUCKET = 10_000


def _log_change(cur, prev):
    return F.when((cur > 0) & (prev > 0), F.log(cur / prev))


def select_centroids(sweep: DataFrame, instruments: DataFrame,
                     pick: WalkForwardPick = WalkForwardPick()) -> DataFrame:
    """One centroid per (symbol, batch) for the batch after it, with the log
    change of each threshold against the symbol's previous pick."""
    settings = instruments.select("symbol", "batch_size", "positive_momentum_side")
    chosen = sweep.join(settings, "symbol").where(
        (F.col("knn") == pick.knn) & (F.abs(F.col("quantile") - F.lit(pick.quantile)) < 1e-9)
        & (F.col("outcome") == F.when(F.col("positive_momentum_side") == "short",
                                      F.lit(pick.outcome_when_short))
           .otherwise(F.lit(pick.outcome_when_long))))
    bucket = F.floor(F.col("row_index") / (F.col("batch_size") * F.lit(_BATCHES_PER_BUCKET)))
    with_prev = neighbour_row(chosen, ["symbol"], "row_index", bucket,
                              ["squeeze_threshold_centroid", "momentum_threshold_centroid"])
    sq, mom = F.col("squeeze_threshold_centroid"), F.col("momentum_threshold_centroid")
    return with_prev.select(
        "symbol", "row_index", (F.col("row_index") + F.col("batch_size")).cast("long").alias("start_row"),
        sq, mom,
        _log_change(sq.cast("double"), F.col("prev_squeeze_threshold_centroid").cast("double"))
        .alias("squeeze_log_change"),
        _log_change(mom, F.col("prev_momentum_threshold_centroid")).alias("momentum_log_change"))


TRADE_COLUMNS = ("symbol", "start_row", "ts", "status_point", "squeeze_threshold_centroid",
                 "momentum_threshold_centroid", "close_price", "log_return", "entry_ts")


def walk_forward_trades(indicator_rows: DataFrame, selection: DataFrame) -> DataFrame:
    """``TRADE_COLUMNS`` of ``paired_events``."""
    return paired_events(indicator_rows, selection).select(*TRADE_COLUMNS)


def paired_events(indicator_rows: DataFrame, selection: DataFrame) -> DataFrame:
    """Events of every bar traded with the centroid picked on the batch before, with
    label, time, price, momentum and thresholds of the entry that an exit closes.

    ``indicator_rows`` are backtest rows (with ``prev_squeeze`` of the whole
    symbol). Entries and exits follow the backtest rules with the picked
    thresholds; an exit closes the symbol's previous event if that was an
    entry, even across a batch border.
    """
    picks = selection.select("symbol", F.col("start_row").alias("row_index"),
                             "squeeze_threshold_centroid", "momentum_threshold_centroid")
    bars = indicator_rows.join(picks, ["symbol", "row_index"])
    sq, prev = F.col("squeeze"), F.col("prev_squeeze")
    mom = F.col("momentum").cast("double")
    t, sq_t = F.col("momentum_threshold_centroid"), F.col("squeeze_threshold_centroid")
    starts = (sq == SQZ_ON) & prev.isin(SQZ_OFF, NO_SQZ) & (mom != 0) & (F.abs(mom) <= t)
    exits = (prev == SQZ_ON) & ((sq != SQZ_ON) | (F.col("cumulative_sqz_on") == sq_t))
    status = (F.when(starts, _entry_label(mom, F.col("positive_momentum_side") == "short"))
              .when(exits, F.lit(EXIT)))
    events = bars.withColumn("status_point", status).where(F.col("status_point").isNotNull())
    events = events.select("symbol", "row_index", "ts", "status_point", "close_price", "momentum",
                           "squeeze_threshold_centroid", "momentum_threshold_centroid")
    entry = {"ts": "entry_ts", "status_point": "entry_point", "close_price": "entry_close", "momentum": "entry_momentum",
             "squeeze_threshold_centroid": "entry_squeeze_threshold",
             "momentum_threshold_centroid": "entry_momentum_threshold"}
    paired = neighbour_row(events, ["symbol"], "ts", F.col("row_index"), list(entry))
    is_exit = F.col("status_point") == EXIT
    ratio = F.log(F.col("close_price") / F.col("prev_close_price"))
    ret = (F.when(is_exit & (F.col("prev_status_point") == LONG_ENTRY), ratio)
           .when(is_exit & (F.col("prev_status_point") == SHORT_ENTRY), -ratio))
    return paired.select(
        "symbol", F.col("row_index").alias("start_row"), "ts", "status_point",
        "squeeze_threshold_centroid", "momentum_threshold_centroid", "close_price",
        ret.alias("log_return"), *[F.when(ret.isNotNull(), F.col(f"prev_{c}")).alias(name) for c, name in entry.items()])


def daily_performance(trades: DataFrame) -> DataFrame:
    """Per symbol, traded batch and day: trades, winners, hit ratio, log return,
    running total over days and whether the thresholds changed that day."""
    day = F.to_date("ts")
    daily = trades.groupBy("symbol", "start_row", day.alias("day")).agg(
        F.count("log_return").alias("number_of_trades"),
        F.count(F.when(F.col("log_return") >= 0, 1)).alias("number_of_positive_trades"),
        F.sum("log_return").alias("_sum"),
        F.first("squeeze_threshold_centroid").alias("squeeze_threshold_centroid"),
        F.first("momentum_threshold_centroid").alias("momentum_threshold_centroid"))
    per_day = daily.groupBy("symbol", "day").agg(F.sum("_sum").alias("_day_sum"))
    running = per_day.select("symbol", "day", F.sum("_day_sum").over(
        Window.partitionBy("symbol").orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)).alias("total_log_return"))
    with_total = daily.join(running, ["symbol", "day"])
    ordered = with_total.withColumn("_order", F.struct("day", "start_row"))
    with_prev = neighbour_row(ordered, ["symbol"], "_order", F.year("day"), ["start_row"])
    trades_n = F.col("number_of_trades")
    return with_prev.select(
        "symbol", "day", "start_row", "squeeze_threshold_centroid", "momentum_threshold_centroid",
        F.when(trades_n > 0, (F.col("number_of_positive_trades") / trades_n).cast("decimal(10,2)"))
        .otherwise(F.lit(0).cast("decimal(10,2)")).alias("positive_trade_perc"),
        "number_of_trades", "number_of_positive_trades",
        F.when(trades_n == 0, F.lit(0.0)).otherwise(F.col("_sum")).alias("log_return"),
        "total_log_return",
        F.when(F.col("start_row") > F.col("prev_start_row"), 1).otherwise(0).alias("strategy_updated"))


def trade_matrix(indicator_rows: DataFrame, trades: DataFrame, selection: DataFrame) -> DataFrame:
    """Every bar with its walk-forward event, the next trade's return as label
    and the dollar P&L of the trade it closes (one contract of 100 units,
    2 units of cost)."""
    kept = trades.where((F.col("status_point") != EXIT) | F.col("log_return").isNotNull())
    labelled = neighbour_row(kept, ["symbol"], "ts", F.col("start_row"),
                             ["log_return"], direction="next", prefix="next_")
    events = labelled.select("symbol", "ts", "status_point", F.col("next_log_return").alias("label"),
                             F.col("log_return").alias("_ret"))
    picks = selection.select("symbol", F.col("start_row").alias("row_index"),
                             "squeeze_threshold_centroid", "momentum_threshold_centroid")
    bars = indicator_rows.join(picks, ["symbol", "row_index"], "left")
    joined = bars.join(events, ["symbol", "ts"], "left")
    r = F.col("_ret")
    return joined.select(
        "symbol", "ts", F.col("row_index").alias("start_row"), F.to_date("ts").alias("day"),
        "status_point", "label", "squeeze_threshold_centroid", "momentum_threshold_centroid",
        "close_price", "squeeze", "cumulative_sqz_on", "momentum",
        F.coalesce(r, F.lit(0.0)).alias("log_return"),
        F.when(r.isNotNull(), F.round((F.exp(r) - 1) * F.col("close_price") * 100 - 2, 2))
        .otherwise(F.lit(0.0)).alias("pnl"))
