"""Threshold grids of the backtest: squeeze lengths x momentum levels per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.params import SQUEEZE_THRESHOLDS

# Tolerance of the momentum grid's upper end.
GRID_STOP_TOLERANCE = 1e-9


def threshold_grid(instruments: DataFrame) -> DataFrame:
    """One row per (symbol, squeeze_threshold, momentum_threshold) with ``cell_id``.

    Momentum levels are start + i*step while <= stop + 1e-9, rounded to 6
    decimals. Symbols with a missing grid field, or a step that is not
    positive, get no grid. Also returns ``mom_index`` (i) and ``mom_levels``.
    """
    start, stop, step = (F.col(f"momentum_grid_{c}") for c in ("start", "stop", "step"))
    usable = instruments.where(start.isNotNull() & stop.isNotNull() & step.isNotNull() & (step > 0))
    upper = F.floor((stop + F.lit(GRID_STOP_TOLERANCE) - start) / step).cast("int") + F.lit(1)
    levels = (usable.select("symbol", start.alias("g_start"), stop.alias("g_stop"), step.alias("g_step"),
                            F.explode(F.sequence(F.lit(0), F.greatest(upper, F.lit(0)))).alias("mom_index"))
              .withColumn("value", F.col("g_start") + F.col("mom_index") * F.col("g_step"))
              .where(F.col("value") <= F.col("g_stop") + F.lit(GRID_STOP_TOLERANCE))
              .withColumn("momentum_threshold", F.round("value", 6)))
    counted = levels.withColumn("mom_levels", F.count(F.lit(1)).over(Window.partitionBy("symbol")))
    sq = F.explode(F.array(*[F.lit(s) for s in SQUEEZE_THRESHOLDS])).alias("squeeze_threshold")
    grid = counted.select("symbol", "momentum_threshold", "mom_index", "mom_levels", "g_step", sq)
    return grid.select(
        "symbol", F.col("squeeze_threshold").cast("int").alias("squeeze_threshold"),
        "momentum_threshold",
        ((F.col("squeeze_threshold") - F.lit(SQUEEZE_THRESHOLDS[0])) * F.col("mom_levels")
         + F.col("mom_index") + F.lit(1)).cast("int").alias("cell_id"),
        "mom_index", "mom_levels", F.col("g_step").alias("momentum_grid_step"))
