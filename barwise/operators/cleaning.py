"""Bar cleaning: latest delivery per key, validity checks, quarantine, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_COLS = ("open", "high", "low", "close")

# Columns of the clean bar table, in order.
CLEAN_COLUMNS = ("symbol", "ts", "bar_id", "open", "high", "low", "close", "volume",
                 "quote_volume", "trades", "taker_buy_base", "taker_buy_quote", "received_at")

# Reasons a delivery is quarantined, checked in this order.
QUARANTINE_REASONS = ("null_price", "non_positive_price", "high_below_low", "null_volume")


def invalid_price() -> Column:
    """True when a price is missing or not positive, or high is below low."""
    prices = [F.col(c) for c in PRICE_COLS]
    any_null = F.greatest(*[p.isNull().cast("int") for p in prices]) == 1
    any_nonpos = F.greatest(*[(p <= 0).cast("int") for p in prices]) == 1
    return any_null | any_nonpos | (F.col("high") < F.col("low"))


def latest_deliveries(raw: DataFrame, largest: Sequence[str] = ()) -> DataFrame:
    """One row per (symbol, ts): the delivery with the latest received_at, ties
    to the larger bar_id. Exact repeats collapse on the way (map-side). Each column
    is picked by itself, so that readers of a few columns scan and shuffle only
    those; one number that orders deliveries keeps the aggregation free of sorts. A
    missing received_at or bar_id comes before all others. Columns named in ``largest``
    keep the largest value of all deliveries instead."""
    arrival = F.coalesce(F.unix_micros(F.col("received_at").cast("timestamp")).cast("decimal(18,0)"),
                         F.lit("-" + "9" * 18).cast("decimal(18,0)"))
    number = F.coalesce(F.col("bar_id").cast("long"), F.lit(-2**63))
    order = (arrival * F.lit("2" + "0" * 19).cast("decimal(20,0)") + number).cast("decimal(38,0)")
    return raw.withColumn("_order", order).groupBy("symbol", "ts").agg(
        *[(F.max(c) if c in largest else F.max_by(c, "_order")).alias(c) for c in raw.columns if c not in ("symbol", "ts")])


def repair_trades(trades: Column) -> Column:
    """Trade count with null or 0 replaced by 1."""
    return F.when(trades.isNull() | (trades == 0), F.lit(1)).otherwise(trades).cast("int")


def clean_bars(raw: DataFrame) -> DataFrame:
    """Clean bar table: latest delivery per (symbol, ts), invalid ones removed,
    trades repaired. Unique in (symbol, ts)."""
    return keep_valid(latest_deliveries(raw))


def keep_valid(latest: DataFrame) -> DataFrame:
    """Clean bars from the latest deliveries: invalid ones removed, trades repaired."""
    kept = latest.where(~invalid_price())
    return kept.select(*[repair_trades(F.col("trades")).alias("trades") if c == "trades"
                         else F.col(c) for c in CLEAN_COLUMNS])


def quarantine_reason() -> Column:
    """First failed check of a delivery, or null when it passes all."""
    prices = [F.col(c) for c in PRICE_COLS]
    any_null = F.greatest(*[p.isNull().cast("int") for p in prices]) == 1
    any_nonpos = F.greatest(*[(p <= 0).cast("int") for p in prices]) == 1
    return (F.when(any_null, F.lit("null_price"))
            .when(any_nonpos, F.lit("non_positive_price"))
            .when(F.col("high") < F.col("low"), F.lit("high_below_low"))
            .when(F.col("volume").isNull(), F.lit("null_volume")))


def bar_quarantine(raw: DataFrame) -> DataFrame:
    """Every distinct delivery that fails a check, with the first reason."""
    flagged = raw.select("bar_id", "symbol", "ts", "feed", quarantine_reason().alias("reason"))
    failed = flagged.where(F.col("reason").isNotNull())
    # Rows with one bar_id are copies: keep one per bar_id.
    return failed.groupBy("bar_id").agg(
        F.first("symbol").alias("symbol"), F.first("ts").alias("ts"),
        F.first("feed").alias("feed"), F.first("reason").alias("reason"))


def delay_micros() -> Column:
    """Arrival delay of a delivery in microseconds."""
    return (F.unix_micros(F.col("received_at").cast("timestamp"))
            - F.unix_micros(F.col("ts").cast("timestamp")))


def late_arrivals_by_day(raw: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per (symbol, day of ts): distinct deliveries, late ones, and the largest delay."""
    once = raw.select("bar_id", "symbol", "ts", "received_at").dropDuplicates(["bar_id"])
    delay = delay_micros()
    return (once.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(delay > F.lit(late_after_seconds * 1_000_000), 1)).alias("late"),
                 F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def run_counts(raw: DataFrame, latest: DataFrame, kept: DataFrame) -> dict[str, int]:
    """Counts of a cleaning run from its stored tables: rows read, exact
    repeats, superseded deliveries, quarantined keys and kept bars. One
    aggregation over the raw table (by bar_id); the rest are counts of stored
    tables."""
    per_id = raw.groupBy("bar_id").agg(F.count(F.lit(1)).alias("copies"))
    totals = per_id.agg(F.sum("copies").alias("read"), F.count(F.lit(1)).alias("ids")).first()
    read, ids = int(totals["read"] or 0), int(totals["ids"] or 0)
    keys, kept_rows = latest.count(), kept.count()
    return {"read": read, "repeated": read - ids, "superseded": ids - keys,
            "quarantined": keys - kept_rows, "kept": kept_rows}
