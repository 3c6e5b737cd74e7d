"""Daily and resampled bars, liquidity measures, daily joins with the side
series, return distributions and data checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import safe_div
from barwise.functions.timefn import day_of_week_sun0
from barwise.operators.sequence import epoch_micros, forward_fill, neighbour_row, number_rows, running_sums
from barwise.operators.series import date_spine, last_date
from barwise.params import LayoutParams

# The crypto instrument whose market share and volatility fits are tracked.
HOT_SYMBOL = "ORBX-USD"


def _ohlc(ts: str = "ts") -> list[Column]:
    return [F.min_by("open", ts).alias("open"), F.max("high").alias("high"),
            F.min("low").alias("low"), F.max_by("close", ts).alias("close"),
            F.count(F.lit(1)).alias("bars")]


def daily_ohlc_rollup(clean: DataFrame) -> DataFrame:
    """One bar per symbol and day with volume and trade statistics."""
    g = clean.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        *_ohlc(), F.sum("volume").alias("volume"), F.sum("quote_volume").alias("quote_volume"),
        F.sum("trades").cast("long").alias("trades"), F.sum("taker_buy_quote").alias("taker_buy_quote"))
    return g.withColumn("avg_quote_per_trade", safe_div(F.col("quote_volume"), F.col("trades")))


def daily_liquidity(daily: DataFrame) -> DataFrame:
    """Taker-buy share of quote volume and Kyle's lambda (|open change| per trade)."""
    prev_open = F.lag("open").over(Window.partitionBy("symbol").orderBy("day"))
    return daily.select(
        "symbol", "day",
        safe_div(F.col("taker_buy_quote"), F.col("quote_volume")).alias("taker_ratio"),
        safe_div(F.abs(F.col("open") - prev_open), F.col("trades").cast("double")).alias("kyle_lambda"))


def bucket_start(ts: Column, minutes: int) -> Column:
    """``ts`` floored to a multiple of ``minutes`` from midnight (no zone)."""
    size = minutes * 60 * 1_000_000
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(size)) * F.lit(size)).cast("timestamp_ntz")


def resample_bars(clean: DataFrame, minutes: int = 30) -> DataFrame:
    """Bars of each symbol resampled to ``minutes``-minute buckets."""
    return clean.groupBy("symbol", bucket_start(F.col("ts"), minutes).alias("ts_bucket")).agg(
        *_ohlc(), F.sum("volume").alias("volume"))


def volume_clock_bars(clean: DataFrame, step: float = 1e7,
                      layout: LayoutParams = LayoutParams()) -> DataFrame:
    """One bar per fixed step of cumulative quote volume, per symbol."""
    numbered = number_rows(clean.select("symbol", "ts", "open", "high", "low", "close", "quote_volume"),
                           ["symbol"], "ts", layout.block_seconds)
    cum = running_sums(numbered, ["symbol"], "n",
                       {"_cum": F.coalesce(F.col("quote_volume"), F.lit(0.0))}, layout.segment_rows)
    bucket = F.floor(F.col("_cum") / F.lit(step)).cast("long")
    return cum.groupBy("symbol", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *_ohlc(),
        F.sum("quote_volume").alias("quote_volume")).select(
        "symbol", "bucket", "first_ts", "last_ts", "open", "high", "low", "close", "bars", "quote_volume")


def daily_returns(daily: DataFrame) -> DataFrame:
    """Log change of the daily close against the symbol's previous day present."""
    prev = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return daily.withColumn("log_return", F.when((F.col("close") > 0) & (prev > 0),
                                                 F.log(F.col("close") / prev)))


def next_sigma(sigma: DataFrame) -> DataFrame:
    """Volatility fit rows with the next row's sigma (the one-day-ahead forecast)."""
    nxt = neighbour_row(sigma, [], "date_index", F.year("date_index"), ["sigma"],
                        direction="next", prefix="next_")
    return nxt.withColumnRenamed("next_sigma", "predicted_sigma")


def dominance_returns_join(daily: DataFrame, dominance: DataFrame, sigma: DataFrame,
                           symbol: str = HOT_SYMBOL) -> DataFrame:
    """Daily log return of ``symbol`` with market dominance and next-day sigma."""
    rets = daily_returns(daily.where(F.col("symbol") == symbol))
    dom = dominance.select(F.col("date").alias("day"), "dominance")
    sig = next_sigma(sigma).select(F.col("date_index").alias("day"), "predicted_sigma")
    return rets.join(dom, "day").join(sig, "day").select("day", "log_return", "dominance", "predicted_sigma")


def as_of_daily(values: DataFrame, date_col: str, cols: list[str], end: dt.date | None) -> DataFrame:
    """Expand dated values to every calendar day up to ``end``: each day takes
    the row with the greatest date at or before it (an as-of lookup made an
    equi-join on the day)."""
    spark = values.sparkSession
    start = values.agg(F.min(date_col).alias("m")).first()["m"]
    stop = last_date(values, F.col(date_col))
    if start is None:
        return values.select(F.col(date_col).alias("day"), *cols).limit(0)
    if end is not None and end > stop:
        stop = end
    spine = date_spine(spark, start, stop).withColumnRenamed("date", "day")
    tagged = values.select(F.col(date_col).alias("day"), *cols,
                           F.lit(1).alias("_present"))
    joined = spine.join(tagged, "day", "left")
    marks = joined.select("day", *[F.when(F.col("_present").isNotNull(), F.struct(F.col(c).alias("v")))
                                   .alias(c) for c in cols])
    filled = forward_fill(marks, [], "day", F.year("day"), cols)
    return filled.select("day", *[F.col(c)["v"].alias(c) for c in cols])


def macro_panel_on_bars(daily: DataFrame, macro_ff: DataFrame) -> DataFrame:
    """Daily bars with the policy rate and inflation known on that day."""
    end = last_date(daily, F.col("day"))
    state = as_of_daily(macro_ff, "date", ["fed_funds_rate", "cpi_yoy"], end)
    joined = daily.select("symbol", "day", "close").join(state, "day", "left")
    cpi = F.col("cpi_yoy")
    return joined.select("symbol", "day", "close", "fed_funds_rate", "cpi_yoy",
                         F.when(cpi >= 2, 1).when(cpi < 2, -1).cast("int").alias("inflation_rate_factor"))


def feature_matrix_daily(daily: DataFrame, liquidity: DataFrame, garch_next: DataFrame,
                         dominance: DataFrame, macro_ff: DataFrame, performance: DataFrame,
                         sigma: DataFrame, symbol: str = HOT_SYMBOL) -> DataFrame:
    """Daily feature matrix of ``symbol``: microstructure, next-day volatility
    fit estimates, dominance, macro state, walk-forward performance of the day
    (zero when nothing traded), next-day sigma and day of week."""
    micro = (daily_returns(daily.where(F.col("symbol") == symbol))
             .join(liquidity.where(F.col("symbol") == symbol), ["symbol", "day"])
             .select("day", "open", "close", "log_return", "trades", "quote_volume",
                     "avg_quote_per_trade", "taker_ratio", "kyle_lambda"))
    fits = garch_next.withColumnRenamed("date_index", "day")
    dom = dominance.select(F.col("date").alias("day"), "dominance", "market_cap")
    macro = macro_ff.select(F.col("date").alias("day"), F.col("fed_funds_rate").alias("interest_rate"),
                            F.col("ten_year_inflation_rate").alias("inflation_rate"))
    perf = (performance.where(F.col("symbol") == symbol).groupBy("day")
            .agg(F.sum("log_return").alias("strategy_log_return"),
                 F.sum("number_of_trades").alias("strategy_trades"),
                 F.sum("number_of_positive_trades").alias("strategy_positive_trades")))
    sig = next_sigma(sigma).select(F.col("date_index").alias("day"), "mu", "predicted_sigma",
                                   F.col("skew").alias("sigma_skew"), F.col("shape").alias("sigma_shape"),
                                   "realized")
    m = micro.join(fits, "day").join(dom, "day").join(macro, "day").join(sig, "day")
    m = m.join(perf, "day", "left")
    infl = F.col("inflation_rate")
    return m.select(
        "*",
        F.when(infl >= 2, 1).otherwise(-1).alias("inflation_rate_factor"),
        day_of_week_sun0(F.col("day")).alias("day_of_week_number"),
    ).fillna(0, subset=["strategy_log_return", "strategy_trades", "strategy_positive_trades"])


# Percentiles reported for one-bar returns.
RETURN_PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def bar_returns(clean: DataFrame) -> DataFrame:
    """One-bar log returns of every clean bar after a symbol's first."""
    prev = neighbour_row(clean.select("symbol", "ts", "close"), ["symbol"], "ts", F.to_date("ts"),
                         ["close"])
    return prev.where(F.col("prev_close").isNotNull()).select(
        "symbol", "ts", F.log(F.col("close") / F.col("prev_close")).alias("r"))


def approx_return_quantiles(clean: DataFrame, percentiles=RETURN_PERCENTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Sketched percentiles of one-bar log returns per symbol (rank error about
    1/accuracy of the count), with the exact count."""
    rets = bar_returns(clean)
    g = rets.groupBy("symbol").agg(
        F.percentile_approx("r", F.array(*[F.lit(p) for p in percentiles]), accuracy).alias("_v"),
        F.count(F.lit(1)).alias("n_returns"))
    ps = F.array(*[F.lit(p) for p in percentiles])
    return g.select("symbol", F.posexplode(ps).alias("_i", "p"), "_v", "n_returns").select(
        "symbol", "p", F.element_at("_v", F.col("_i") + 1).alias("value"), "n_returns")


def instrument_config_check(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Problems of the per-symbol settings, one row per (symbol, problem)."""
    missing = (bars.select("symbol").distinct()
               .join(instruments.select("symbol"), "symbol", "left_anti")
               .select("symbol", F.lit("missing_settings").alias("problem")))
    start, stop, step = (F.col(f"momentum_grid_{c}") for c in ("start", "stop", "step"))
    bad_grid = instruments.where(step.isNull() | (step <= 0) | start.isNull() | stop.isNull()
                                 | (start > stop)).select("symbol", F.lit("bad_grid").alias("problem"))
    bad_batch = instruments.where(F.col("batch_size").isNull() | (F.col("batch_size") <= 0)).select(
        "symbol", F.lit("bad_batch").alias("problem"))
    dup = (instruments.groupBy("symbol").count().where(F.col("count") > 1)
           .select("symbol", F.lit("duplicate_symbol").alias("problem")))
    return missing.unionByName(bad_grid).unionByName(bad_batch).unionByName(dup).distinct()


def bar_key_uniqueness_check(bars: DataFrame) -> DataFrame:
    """Keys that break bar uniqueness: repeated bar_ids, and (symbol, ts)
    pairs held by more than one distinct bar_id."""
    by_id = bars.groupBy("bar_id").agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1).select(F.lit("bar_id").alias("check"),
                                          F.col("bar_id").cast("string").alias("key_text"), "occurrences")
    by_key = bars.groupBy("symbol", "ts").agg(F.countDistinct("bar_id").alias("occurrences")).where(
        F.col("occurrences") > 1).select(
        F.lit("symbol_ts").alias("check"),
        F.concat(F.col("symbol"), F.lit("|"), F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        .alias("key_text"), "occurrences")
    return by_id.unionByName(by_key)


def long_features(wide: DataFrame, date: str, names: Sequence[str]) -> DataFrame:
    """Columns of a daily table as rows of ``day``, ``feature`` and ``value``, nulls left out."""
    held = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in names]))
    return wide.select(F.col(date).alias("day"), held.alias("of")).select("day", "of.*").where("value is not null")


def daily_breadth(quotes: DataFrame) -> DataFrame:
    """Mean close of each breadth indicator and day as a feature; copies count once."""
    return quotes.distinct().groupBy(F.to_date("time").alias("day"), F.col("indicator").alias("feature")).agg(
        F.avg("close").alias("value")).where("value is not null")


def feature_return_correlation(daily: DataFrame, features: DataFrame, least_days: int = 3) -> DataFrame:
    """Pearson's coefficient of every feature with every symbol's next-day return, over
    the days that have both.

    Days of a pair are counted and summed before they are brought together, so the
    shuffle carries one row for each pair and task. Null if a side has one value only.
    """
    following = F.lead("close").over(Window.partitionBy("symbol").orderBy("day"))
    returns = daily.select("symbol", "day", F.log(following / F.col("close")).alias("next_return")).where("next_return is not null")
    value, change = F.col("value"), F.col("next_return")
    pairs = returns.join(features, "day").groupBy("symbol", "feature").agg(
        F.count("*").alias("days"), F.covar_pop(value, change).alias("_both"),
        F.stddev_pop(value).alias("_value"), F.stddev_pop(change).alias("_change"),
        ((F.min(value) < F.max(value)) & (F.min(change) < F.max(change))).alias("_varied"))
    coefficient = F.col("_both") / F.col("_value") / F.col("_change")
    return pairs.where(F.col("days") >= least_days).select("symbol", "feature", "days", F.when(
        F.col("_varied"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))).alias("correlation"))
