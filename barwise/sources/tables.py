"""Declared schemas of the input tables and a reader that uses them.

Reading with a declared schema avoids schema inference on large folders and
fails fast when a delivery changes its layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()

PRICE_BARS = T.StructType([
    T.StructField("bar_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
    T.StructField("volume", _D),
    T.StructField("quote_volume", _D),
    T.StructField("trades", T.IntegerType()),
    T.StructField("taker_buy_base", _D),
    T.StructField("taker_buy_quote", _D),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("feed", T.StringType()),
])

VOL_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", _D),
    T.StructField("high", _D),
    T.StructField("low", _D),
    T.StructField("close", _D),
])

INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("tick_size", _D),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("momentum_grid_start", _D),
    T.StructField("momentum_grid_stop", _D),
    T.StructField("momentum_grid_step", _D),
    T.StructField("positive_momentum_side", T.StringType()),
    T.StructField("session_close_override", T.BooleanType()),
])

# The twelve macro series, in table order.
MACRO_SERIES = (
    "fed_funds_rate", "ten_year_inflation_rate", "treasury_2y", "treasury_10y",
    "credit_spread_baa", "initial_claims", "m2_growth", "cpi_yoy",
    "unemployment_rate", "retail_sales_mom", "industrial_production", "gdp_growth",
)

MACRO_DAILY = T.StructType(
    [T.StructField("date", T.DateType())] + [T.StructField(c, _D) for c in MACRO_SERIES])

BREADTH_QUOTES = T.StructType([
    T.StructField("indicator", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", _D),
    T.StructField("close", _D),
])

DOMINANCE_DAILY = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("dominance", _D),
    T.StructField("market_cap", _D),
])

# Parameters of the daily volatility-model fit, in table order.
GARCH_PARAMS = ("mu", "ar1", "ma1", "omega", "alpha1", "beta1", "gamma1", "skew", "shape")
GARCH_STATS = ("estimate", "se", "t", "pvalue")

GARCH_FITS = T.StructType(
    [T.StructField("date_index", T.DateType())]
    + [T.StructField(f"{s}_{p}", _D) for s in GARCH_STATS for p in GARCH_PARAMS])

GARCH_SIGMA = T.StructType([
    T.StructField("date_index", T.DateType()),
    T.StructField("mu", _D),
    T.StructField("sigma", _D),
    T.StructField("skew", _D),
    T.StructField("shape", _D),
    T.StructField("realized", _D),
])

SCHEMAS: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "vol_bars": VOL_BARS,
    "instruments": INSTRUMENTS,
    "macro_daily": MACRO_DAILY,
    "breadth_quotes": BREADTH_QUOTES,
    "dominance_daily": DOMINANCE_DAILY,
    "garch_fits": GARCH_FITS,
    "garch_sigma": GARCH_SIGMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
