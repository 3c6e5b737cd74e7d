"""Daily side series: macro forward fill and staleness, volatility-fit
alignment, market-breadth de-duplication and alignment, date spine and the
wide breadth panel.

Whole-table orderings (by date) are split by year and stitched with a carry,
so even a long history never runs as one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.sequence import forward_fill, neighbour_row
from barwise.session import materialize
from barwise.sources.tables import GARCH_PARAMS, MACRO_SERIES

# The seventeen market-breadth indicators of the wide panel, in column order.
BREADTH_INDICATORS = (
    "adv_issues", "dec_issues", "adv_volume", "dec_volume", "new_highs", "new_lows",
    "above_ma50", "above_ma200", "tick_index", "trin_index", "up_volume_ratio", "breadth_osc",
    "put_call_ratio", "vol_term", "hi_lo_index", "bull_bear_pct", "summation_index",
)

# First day of the daily calendar that features are joined to.
SPINE_START = dt.date(2018, 1, 1)


def macro_forward_fill(macro: DataFrame, series=MACRO_SERIES) -> DataFrame:
    """Each macro row dated one day later, every series carried forward from
    its latest publication (no look-ahead)."""
    filled = forward_fill(macro, [], "date", F.year("date"), list(series))
    return filled.select(F.date_add("date", 1).alias("date"), *series)


def macro_staleness(macro: DataFrame, series=MACRO_SERIES) -> DataFrame:
    """Per date and series: the last publication date and days since."""
    marks = macro.select("date", *[F.when(F.col(c).isNotNull(), F.col("date")).alias(c) for c in series])
    filled = forward_fill(marks, [], "date", F.year("date"), list(series))
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("last_published"))
                                for c in series])).alias("s")
    long = filled.select("date", stack).select("date", "s.series", "s.last_published")
    return long.withColumn("days_stale", F.datediff("date", "last_published").cast("int"))


def garch_next_estimates(fits: DataFrame) -> DataFrame:
    """Each fit dated a day later with the next fit's estimates; errors,
    t-values and p-values pass through."""
    est = [f"estimate_{p}" for p in GARCH_PARAMS]
    nxt = neighbour_row(fits, [], "date_index", F.year("date_index"), est,
                        direction="next", prefix="predicted_")
    rest = [f"{s}_{p}" for s in ("se", "t", "pvalue") for p in GARCH_PARAMS]
    return nxt.select(F.date_add("date_index", 1).alias("date_index"),
                      *[F.col(f"predicted_{c}") for c in est], *rest)


def breadth_prints(quotes: DataFrame) -> DataFrame:
    """One print per (indicator, time) with its copy count; of copies, one with
    a close supplies the values when there is one, then the smallest
    (open, close) pair. The ordering key holds no nulls, so the choice does not
    depend on how an engine sorts missing values."""
    rank = F.struct(F.col("close").isNull().alias("no_close"), F.col("open").alias("o"),
                    F.coalesce(F.col("close"), F.lit(0.0)).alias("c"))
    return quotes.groupBy("indicator", "time").agg(
        F.min_by(F.struct("open", "close"), rank).alias("v"), F.count(F.lit(1)).alias("copies")
    ).select("indicator", "time", "v.open", "v.close", "copies")


def breadth_align_next(quotes: DataFrame) -> DataFrame:
    """Every print but the newest carries the next print's values; the newest
    time appears with its own values when it was printed twice or more."""
    prints = breadth_prints(quotes)
    nxt = neighbour_row(prints, ["indicator"], "time", F.year("time"), ["open", "close", "time"],
                        direction="next", prefix="next_")
    shifted = nxt.where(F.col("next_time").isNotNull()).select(
        "indicator", "time", F.col("next_open").alias("open"), F.col("next_close").alias("close"),
        F.lit(False).alias("is_newest"))
    newest = nxt.where(F.col("next_time").isNull() & (F.col("copies") >= 2)).select(
        "indicator", "time", "open", "close", F.lit(True).alias("is_newest"))
    return shifted.unionByName(newest)


def breadth_duplicate_report(quotes: DataFrame) -> DataFrame:
    """(indicator, time) pairs printed more than once, with distinct value pairs."""
    g = quotes.groupBy("indicator", "time").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct("open", "close")).alias("distinct_values"))
    return g.where(F.col("copies") > 1)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date | None) -> DataFrame:
    """Every calendar date from ``start`` to ``end`` inclusive (empty when end < start)."""
    days = -1 if end is None else (end - start).days
    return spark.range(0, max(days + 1, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def last_date(df: DataFrame, col) -> dt.date | None:
    """Largest date of a column (a one-value lookup)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def breadth_feature_panel(spark: SparkSession, quotes: DataFrame, start: dt.date = SPINE_START,
                          indicators=BREADTH_INDICATORS) -> DataFrame:
    """Daily spine left-joined to every aligned breadth series (close, open)."""
    aligned = materialize(breadth_align_next(quotes).withColumn("date", F.to_date("time")))
    end = last_date(quotes, F.to_date("time"))
    panel = date_spine(spark, start, end)
    for name in indicators:
        side = aligned.where(F.col("indicator") == name).select(
            "date", F.col("close").alias(f"{name}_close"), F.col("open").alias(f"{name}_open"))
        panel = panel.join(side, "date", "left")
    return panel.orderBy(F.col("date").desc())
