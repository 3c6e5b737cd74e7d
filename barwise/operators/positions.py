"""Walk-forward positions: what each newly chosen pair of thresholds does on the batch
that follows, and which positions are open now.

A position lives on across batches, so a bar needs the traded bar before it and an exit the
event before it, in whatever batch. Both are looked up batch by batch with one
summary row for each batch (see ``sequence.neighbour_row``), so a symbol with very many
bars is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.backtest import EXIT, LONG_ENTRY, SHORT_ENTRY, _entry_label
from barwise.operators.indicator import NO_SQZ, SQZ_OFF, SQZ_ON
from barwise.operators.sequence import neighbour_row

POSITION = "case status_point when 'long_entry' then 'long' when 'short_entry' then 'short' else 'flat' end"


def traded_bars(bars: DataFrame, selection: DataFrame) -> DataFrame:
    """Bars whose ``start_row`` has a selection, with its thresholds and ``status_point``
    (entry, exit or null).

    ``bars`` are indicator rows numbered ``n`` = 1, 2, ... for each symbol; bar n
    belongs to start_row floor(n / batch_size) * batch_size. The state before a bar is
    that of the symbol's preceding traded bar.
    """
    start = (F.floor(F.col("n") / F.col("batch_size")) * F.col("batch_size")).cast("long")
    picks = selection.select("symbol", "start_row", "squeeze_threshold_centroid", "momentum_threshold_centroid")
    traded = bars.select("symbol", "ts", start.alias("start_row"), "close_price", "squeeze", "momentum",
                         "cumulative_sqz_on", "positive_momentum_side").join(picks, ["symbol", "start_row"])
    before = neighbour_row(traded, ["symbol"], "ts", F.col("start_row"), ["squeeze"])
    on, was_on = F.col("squeeze") == SQZ_ON, F.col("prev_squeeze") == SQZ_ON
    momentum = F.col("momentum").cast("double")
    entry = on & F.col("prev_squeeze").isin(SQZ_OFF, NO_SQZ) & (momentum != 0) & (
        F.abs(momentum) <= F.col("momentum_threshold_centroid"))
    leaves = was_on & (~on | (F.col("cumulative_sqz_on") == F.col("squeeze_threshold_centroid")))
    status = F.when(entry, _entry_label(momentum, F.col("positive_momentum_side") == "short")).when(leaves, F.lit(EXIT))
    return before.select("symbol", "ts", "start_row", "close_price", "squeeze_threshold_centroid",
                         "momentum_threshold_centroid", status.alias("status_point"))


def signed_return(status: Column, before: Column, after: Column) -> Column:
    """Log return of a position from one price to another, negated for a short one."""
    change = F.log(after / before)
    return F.when(status == LONG_ENTRY, change).when(status == SHORT_ENTRY, -change)


def labelled_trades(traded: DataFrame) -> DataFrame:
    """The labelled bars, with ``log_return`` where an exit closes the entry before it."""
    events = neighbour_row(traded.where("status_point is not null"), ["symbol"], "ts", F.col("start_row"),
                           ["status_point", "close_price"])
    return events.select("symbol", "ts", "start_row", "status_point", F.when(
        F.col("status_point") == EXIT,
        signed_return(F.col("prev_status_point"), F.col("prev_close_price"), F.col("close_price"))).alias("log_return"))


def threshold_change_performance(traded: DataFrame, selection: DataFrame) -> DataFrame:
    """One row for each selection that traded a bar: its change against the selection
    before, and the trades closed under it, with a running total."""
    bars = traded.groupBy("symbol", "start_row").agg(F.count("*").alias("traded_bars"))
    closed = labelled_trades(traded).where("log_return is not null").groupBy("symbol", "start_row").agg(
        F.count("*").alias("number_of_trades"), F.count(F.when(F.col("log_return") >= 0, 1)).alias("number_of_positive_trades"),
        F.sum("log_return").alias("log_return"))
    rows = selection.drop("row_index").join(bars, ["symbol", "start_row"]).join(closed, ["symbol", "start_row"], "left").fillna(
        0, ["number_of_trades", "number_of_positive_trades", "log_return"])
    so_far = Window.partitionBy("symbol").orderBy("start_row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("symbol", "start_row", "squeeze_threshold_centroid", "momentum_threshold_centroid",
                       "squeeze_log_change", "momentum_log_change", "traded_bars", "number_of_trades",
                       "number_of_positive_trades", "log_return", F.sum("log_return").over(so_far).alias("total_log_return"))


def portfolio_curve(traded: DataFrame) -> DataFrame:
    """Daily return of all symbols traded alike, its running product and the fall from its peak.

    A trade counts wholly for the day of its exit; a symbol without one earned nothing that
    day. Only the daily rows, as many as the calendar has days, are ordered in one task.
    """
    day = F.to_date("ts").alias("day")
    closed = labelled_trades(traded).where("log_return is not null").select("symbol", day, "log_return")
    bars = traded.select("symbol", day, F.lit(None).cast("double").alias("log_return"))
    earned = bars.union(closed).groupBy("symbol", "day").agg(
        F.count("log_return").alias("trades"), F.coalesce(F.sum("log_return"), F.lit(0.0)).alias("log_return"))
    days = earned.groupBy("day").agg(F.count("*").alias("symbols"), F.sum("trades").alias("number_of_trades"),
                                     F.avg(F.expm1("log_return")).alias("day_return"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curve = days.withColumn("equity", F.exp(F.sum(F.log1p("day_return")).over(so_far)))
    return curve.withColumn("drawdown", 1 - F.col("equity") / F.greatest(F.lit(1.0), F.max("equity").over(so_far)))


def symbol_report(performance: DataFrame, selection: DataFrame, best_cells: DataFrame, batches: DataFrame) -> DataFrame:
    """Per symbol, the walk-forward return beside that of the best cells in sample.

    A selection counts if a batch of ``batches`` (``symbol``, ``row_index``) starts where it
    trades. ``retained_share`` is null where the best cells gained nothing.
    """
    followed = batches.select("symbol", F.col("row_index").alias("start_row")).distinct()
    counted = selection.select("symbol", "row_index", "start_row").join(followed, ["symbol", "start_row"])
    learnt = counted.join(best_cells.select("symbol", "row_index", "cumulative_return"), ["symbol", "row_index"], "left")
    in_sample = learnt.groupBy("symbol").agg(F.count("*").alias("batches"),
                                             F.coalesce(F.sum("cumulative_return"), F.lit(0.0)).alias("in_sample_return"))
    traded = performance.groupBy("symbol").agg(F.sum("number_of_trades").alias("number_of_trades"),
                                               F.sum("log_return").alias("walk_forward_return"))
    both = in_sample.join(traded, "symbol", "left").fillna(0, ["number_of_trades", "walk_forward_return"])
    return both.select("symbol", "batches", "number_of_trades", "walk_forward_return", "in_sample_return", F.when(
        F.col("in_sample_return") > 0, F.col("walk_forward_return") / F.col("in_sample_return")).alias("retained_share"))


def open_positions(traded: DataFrame, bars: DataFrame) -> DataFrame:
    """Present position of every symbol with a traded bar, valued at its latest bar.

    The latest event decides, however many batches ago it was. Latest rows merge from
    partial results, so no symbol is brought together in one task.
    """
    thresholds = ["start_row", "squeeze_threshold_centroid", "momentum_threshold_centroid"]
    latest = traded.groupBy("symbol").agg(
        F.max_by(F.struct(*thresholds), "ts").alias("bar"),
        F.max_by(F.struct("status_point", "ts", "close_price"), F.when(F.col("status_point").isNotNull(), F.col("ts"))).alias("event"))
    prices = bars.groupBy("symbol").agg(F.max("ts").alias("as_of"), F.max_by("close_price", "ts").alias("close_price"))
    held = latest.select("symbol", "bar.*", F.col("event.status_point").alias("status_point"),
                         F.col("event.ts").alias("event_ts"), F.col("event.close_price").alias("event_price"))
    open_ = F.col("status_point").isin(LONG_ENTRY, SHORT_ENTRY)
    return held.join(prices, "symbol").select(
        "symbol", *thresholds, F.expr(POSITION).alias("position"), "as_of", "close_price",
        F.when(open_, F.col("event_ts")).alias("entry_ts"), F.when(open_, F.col("event_price")).alias("entry_price"),
        signed_return(F.col("status_point"), F.col("event_price"), F.col("close_price")).alias("unrealised_return"))
