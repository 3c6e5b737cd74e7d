"""Squeeze indicator: bands, squeeze state, momentum, run length, batches.

Rolling statistics are computed per symbol over segments of consecutive rows
with a look-back halo (see ``sequence``), so a hot symbol is spread over many
tasks. Prices enter the means as decimals, so that means of two-decimal prices
round exactly (halves away from zero) before the bands compare them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.numeric import round_half_away
from barwise.operators.sequence import (HALO, SEG, TOTAL, carry_in, number_rows,
                                        running_sums, segment, segment_window)
from barwise.params import IndicatorParams, LayoutParams
from barwise.session import materialize

SQZ_ON, SQZ_OFF, NO_SQZ = "sqzOn", "sqzOff", "noSqz"
_KEYS = ["symbol"]
# What the indicator reads of a clean bar.
BAR_COLUMNS = ("symbol", "ts", "open", "high", "low", "close")


def _rolling(w: Window, length: int) -> Window:
    return w.rowsBetween(-(length - 1), 0)


# Prices enter rolling means as whole micro-units, so that means round exactly.
_MICRO = 1_000_000
_MICRO_PER_CENT = 10_000


def _micro(c: str) -> Column:
    return F.round(F.col(c) * F.lit(_MICRO), 0).cast("long")


def _cents_half_up(total: Column, count: Column) -> Column:
    """Mean of ``count`` non-negative micro-unit values in cents, halves up (exact)."""
    num = total * F.lit(2) + count * F.lit(_MICRO_PER_CENT)
    den = count * F.lit(2 * _MICRO_PER_CENT)
    return F.when(count > 0, F.floor(num / den)).cast("long")


def _mult_hundredths(mult: float) -> int:
    return int(round(mult * 100))


def rolling_bands(bars: DataFrame, p: IndicatorParams = IndicatorParams(),
                  layout: LayoutParams = LayoutParams()) -> DataFrame:
    """Per clean bar: ``n``, rolling values rounded to cents, bands, squeeze
    state before any session override, and momentum.

    Rounded values are whole cents (``*_c`` columns, long) and bands whole
    ten-thousandths (``*_u``), so that band comparisons are exact. Rows keep
    ``_seg``/``_halo``; use :func:`drop_halo` before anything else.
    """
    numbered = number_rows(bars.select(*BAR_COLUMNS),
                           _KEYS, "ts", layout.block_seconds)
    return bands_of_numbered(numbered, p, layout)


def bands_of_numbered(numbered: DataFrame, p: IndicatorParams, layout: LayoutParams) -> DataFrame:
    """``rolling_bands`` of bars that have their number ``n`` in the symbol's series."""
    seg = segment(numbered, "n", layout.segment_rows, p.halo)
    w = segment_window(_KEYS)
    close_m, high_m, low_m = _micro("close"), _micro("high"), _micro("low")
    bb, kc, mom = (_rolling(w, x) for x in (p.bb_length, p.kc_length, p.momentum_length))
    sums = seg.select(
        "*",
        F.sum(close_m).over(bb).alias("_s_bb"), F.count(close_m).over(bb).alias("_n_bb"),
        F.sum(close_m).over(kc).alias("_s_kc"), F.count(close_m).over(kc).alias("_n_kc"),
        F.sum(high_m - low_m).over(mom).alias("_s_rng"), F.count(close_m).over(mom).alias("_n_mom"),
        F.max(high_m).over(mom).alias("_hh_m"), F.min(low_m).over(mom).alias("_ll_m"),
        F.stddev_samp("close").over(bb).alias("_sd"),
    )
    one = F.lit(1)
    cents = sums.select(
        "*",
        _cents_half_up(F.col("_s_bb"), F.col("_n_bb")).alias("sma_c"),
        F.round(F.col("_sd") * F.lit(100) + F.lit(1e-7), 0).cast("long").alias("sd_c"),
        _cents_half_up(F.col("_s_kc"), F.col("_n_kc")).alias("kc_sma_c"),
        _cents_half_up(F.col("_s_rng"), F.col("_n_mom")).alias("rng_c"),
        _cents_half_up(F.col("_hh_m"), one).alias("hh_c"),
        _cents_half_up(F.col("_ll_m"), one).alias("ll_c"),
    )
    bbm, kcm = F.lit(_mult_hundredths(p.bb_mult)), F.lit(_mult_hundredths(p.kc_mult))
    banded = cents.select(
        "*",
        (F.col("sma_c") * 100 + bbm * F.col("sd_c")).alias("upper_bb_u"),
        (F.col("sma_c") * 100 - bbm * F.col("sd_c")).alias("lower_bb_u"),
        (F.col("kc_sma_c") * 100 + kcm * F.col("rng_c")).alias("upper_kc_u"),
        (F.col("kc_sma_c") * 100 - kcm * F.col("rng_c")).alias("lower_kc_u"),
        (F.col("close") - ((F.col("hh_c") + F.col("ll_c")) / F.lit(200.0)
                           + F.col("sma_c") / F.lit(100.0)) / F.lit(2.0)).alias("mom_x"),
        # Position inside the segment: the fitted value does not depend on the
        # origin of the x axis, and a small origin keeps the fit well conditioned.
        (F.col("n") - F.col(SEG) * F.lit(layout.segment_rows)).cast("double").alias("mom_t"),
    )
    fit = _rolling(w, p.momentum_length)
    fitted = (F.avg("mom_x").over(fit)
              + F.regr_slope("mom_x", "mom_t").over(fit) * (F.col("mom_t") - F.avg("mom_t").over(fit)))
    return banded.select(
        "*",
        squeeze_state(F.lit(p.bb_mult)).alias("raw_squeeze"),
        round_half_away(fitted, 2).cast("decimal(10,2)").alias("momentum"),
    )


def squeeze_state(bb_mult: Column) -> Column:
    """State of a row of ``rolling_bands`` for a Bollinger width, which may differ from
    the one its bands were made with."""
    middle, reach = F.col("sma_c") * 100, F.round(bb_mult * 100).cast("long") * F.col("sd_c")
    lower, upper = F.col("lower_kc_u"), F.col("upper_kc_u")
    return (F.when((middle - reach > lower) & (middle + reach < upper), F.lit(SQZ_ON))
            .when((middle - reach < lower) & (middle + reach > upper), F.lit(SQZ_OFF)).otherwise(F.lit(NO_SQZ)))


def band_decimal(units: Column) -> Column:
    """A band in ten-thousandths as decimal(12,2), halves away from zero."""
    return F.round(units.cast("decimal(18,0)") / F.lit(10_000), 2).cast("decimal(12,2)")


def drop_halo(df: DataFrame) -> DataFrame:
    """Remove the borrowed look-back rows and the segment tags."""
    return df.where(~F.col(HALO))


def in_session_edges(ts: Column) -> Column:
    """True at 09:30-09:59 and 15:30-15:59 on the bar clock."""
    return F.hour(ts).isin(9, 15) & (F.minute(ts) >= 30)


def squeeze_frame(clean: DataFrame, instruments: DataFrame,
                  p: IndicatorParams = IndicatorParams(),
                  layout: LayoutParams = LayoutParams()) -> DataFrame:
    """Indicator rows of every clean bar of a symbol with settings, before any
    batch is dropped: state after the session override, previous state and its
    run length, momentum, run length of the squeeze, batch number and settings."""
    return frame_of_states(rolling_bands(clean, p, layout), instruments)


def continued_frame(bars: DataFrame, starts: DataFrame, instruments: DataFrame,
                    p: IndicatorParams = IndicatorParams(), layout: LayoutParams = LayoutParams()) -> DataFrame:
    """The squeeze frame from a given day on, equal to those rows of a whole run.

    ``starts`` has one row per symbol: ``resume`` (first day wanted), ``offset`` (bars
    of the symbol that ``bars`` leaves out, all of them earlier) and ``open_run`` (number and
    time of the bar that began the squeeze still on before ``resume``, else null).
    ``bars`` must hold at least ``p.halo`` bars before that day, or all there are.
    """
    numbered = number_rows(bars.select(*BAR_COLUMNS), _KEYS, "ts", layout.block_seconds)
    placed = numbered.join(starts.select("symbol", "resume", "offset", "open_run"), "symbol").withColumns(
        {"n": F.col("n") + F.col("offset"), TOTAL: F.col(TOTAL) + F.col("offset")})
    rolled = bands_of_numbered(placed, p, layout)
    return frame_of_states(rolled.withColumn(HALO, F.col(HALO) | (F.to_date("ts") < F.col("resume"))), instruments)


def frame_of_states(rolled: DataFrame, instruments: DataFrame) -> DataFrame:
    """The squeeze frame from rows of ``rolling_bands``, look-back rows included. A column
    ``open_run`` names the start of a squeeze that was on before the symbol's first row."""
    earlier = ["open_run"] if "open_run" in rolled.columns else []
    settings = instruments.select("symbol", "asset_class", "batch_size", "session_close_override",
                                  "positive_momentum_side", "momentum_grid_step")
    with_settings = rolled.join(settings, "symbol")
    squeeze = (F.when(F.col("session_close_override") & in_session_edges(F.col("ts")), F.lit(SQZ_OFF))
               .otherwise(F.col("raw_squeeze")))
    w = segment_window(_KEYS)
    staged = with_settings.withColumn("squeeze", squeeze)
    prev = F.lag("squeeze").over(w)
    is_start = (F.col("squeeze") == SQZ_ON) & (prev.isNull() | (prev != SQZ_ON)) & ~F.col(HALO)
    marked = staged.select(
        "symbol", "ts", "n", TOTAL, SEG, HALO, "close", "squeeze", "momentum",
        *settings.columns[1:], *earlier, prev.alias("prev_squeeze"),
        F.when(is_start, F.struct(F.col("n").alias("n"), F.col("ts").alias("ts"))).alias("_start"))
    local = marked.withColumn(
        "_local_start", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # The carry reads these rows twice (rows and per-segment summary), so store
    # them once instead of repeating the rolling windows.
    carried = carry_in(materialize(drop_halo(local)), _KEYS, {"start": "_start"}, "max")
    last_start = F.greatest("carry_start", "_local_start", *earlier)
    on = F.col("squeeze") == SQZ_ON
    out = carried.select(
        "*",
        F.when(on, F.col("n") - last_start["n"] + 1).otherwise(F.lit(0)).cast("long")
        .alias("cumulative_sqz_on"),
        F.when(on, last_start["ts"]).alias("run_start"),
        F.when(F.col("prev_squeeze") == SQZ_ON, F.col("n") - last_start["n"]).cast("long").alias("prev_run"),
        (F.floor((F.col("n") - 1) / F.col("batch_size")) * F.col("batch_size")).cast("long")
        .alias("row_index"),
        (F.floor((F.col(TOTAL) - 1) / F.col("batch_size")) * F.col("batch_size")).cast("long")
        .alias("last_row_index"),
    )
    return out.drop(SEG, HALO, "_start", "_local_start", "carry_start", *earlier)


def drops_last_batch(asset_class: Column) -> Column:
    """Equity and etf symbols do not backtest their last, possibly partial batch."""
    return asset_class.isin("equity", "etf")


def squeeze_indicator_table(frame: DataFrame) -> DataFrame:
    """The indicator table: batches numbered, equity/etf last batch removed."""
    kept = frame.where(~drops_last_batch(F.col("asset_class"))
                       | (F.col("row_index") < F.col("last_row_index")))
    return kept.select("symbol", "ts", F.col("close").alias("close_price"), "squeeze", "momentum",
                       "cumulative_sqz_on", "row_index")


def bollinger_keltner_bands(clean: DataFrame, p: IndicatorParams = IndicatorParams(),
                            layout: LayoutParams = LayoutParams()) -> DataFrame:
    """Bollinger and Keltner bands of every clean bar."""
    rolled = drop_halo(rolling_bands(clean, p, layout))
    return rolled.select("symbol", "ts", *[band_decimal(F.col(f"{c}_u")).alias(c)
                                           for c in ("upper_bb", "lower_bb", "upper_kc", "lower_kc")])


def momentum_oscillator(clean: DataFrame, p: IndicatorParams = IndicatorParams(),
                        layout: LayoutParams = LayoutParams()) -> DataFrame:
    """Squeeze momentum of every clean bar."""
    return drop_halo(rolling_bands(clean, p, layout)).select("symbol", "ts", "momentum")


def squeeze_run_length(frame: DataFrame) -> DataFrame:
    """Length and start of the current squeeze-on run of every bar."""
    return frame.select("symbol", "ts", "squeeze", "cumulative_sqz_on", "run_start")


def cumulative_volume_buckets(clean: DataFrame, layout: LayoutParams = LayoutParams(),
                              dollar_step: float = 3e10, base_step: float = 1e6) -> DataFrame:
    """Running quote and base volume per symbol, floored to bucket sizes."""
    numbered = number_rows(clean.select("symbol", "ts", "quote_volume", "volume"),
                           _KEYS, "ts", layout.block_seconds)
    sums = running_sums(numbered, _KEYS, "n",
                        {"cum_quote": F.coalesce(F.col("quote_volume"), F.lit(0.0)),
                         "cum_base": F.coalesce(F.col("volume"), F.lit(0.0))},
                        layout.segment_rows)
    return sums.select(
        "symbol", "ts", "cum_quote", "cum_base",
        (F.floor(F.col("cum_quote") / F.lit(dollar_step)) * F.lit(dollar_step)).cast("double")
        .alias("dollar_bucket"),
        (F.floor(F.col("cum_base") / F.lit(base_step)) * F.lit(base_step)).cast("double")
        .alias("base_bucket"))


def backtest_rows(frame: DataFrame) -> DataFrame:
    """Indicator table rows with the settings the backtest needs."""
    kept = frame.where(~drops_last_batch(F.col("asset_class"))
                       | (F.col("row_index") < F.col("last_row_index")))
    return kept.select("symbol", "ts", F.col("close").alias("close_price"), "squeeze", "momentum",
                       "cumulative_sqz_on", "row_index", "n", "batch_size", "asset_class",
                       "positive_momentum_side", "momentum_grid_step", "prev_squeeze")
