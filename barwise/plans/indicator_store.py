"""The stored indicator table, brought up to date by deliveries of new, late and corrected bars.

Three tables lie at one place: the bars (see ``bar_store``), the indicator rows, and the
state of every symbol at the end of each day: how many bars it had, a digest of them and the
squeeze still on. Rows are partitioned by symbol and bars by day, so that files don't grow
with symbols times days.

An update looks only at the days delivered. Where the digest of a day has changed, the symbol
goes on from the state before that day, with just enough earlier bars for the rolling
windows, and its earlier rows are copied. Other symbols are neither computed nor written. The days of a delivery enter a journal
first, so an update that stops half-way is finished by the next one.

The settings of a symbol must stay the same; after a change, start at a new place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import indicator
from barwise.params import IndicatorParams, LayoutParams
from barwise.plans import incremental
from barwise.plans.bar_store import merge_deliveries, open_store
from barwise.plans.jobs import require_unique
from barwise.plans.storage import create_empty, read_if_exists
from barwise.session import materialize

DAY = ["symbol", "day"]
VALUES = ["close_price", "squeeze", "momentum", "cumulative_sqz_on", "row_index"]
_ROWS = ("ts timestamp_ntz, close_price double, squeeze string, momentum decimal(10,2), cumulative_sqz_on long, "
         "row_index long, n long, day date, symbol string")
_STATE = "day date, bars long, digest long, open_run struct<n: long, ts: timestamp_ntz>, symbol string"


def _open(spark: SparkSession, path: str, schema: str, partitions: list[str]) -> DataFrame:
    kind = spark.createDataFrame([], schema).schema
    if read_if_exists(spark, path, kind) is None:
        create_empty(spark, path, kind, partitions)
    return spark.read.schema(kind).parquet(path)


def _replace(df: DataFrame, path: str) -> None:
    """Write the symbols that ``df`` has rows of. A task writes a stretch of few symbols,
    and one with very many rows is spread over tasks."""
    (df.repartitionByRange("symbol", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(path))


def _row_limits(state: DataFrame, instruments: DataFrame, name: str) -> DataFrame:
    """Number of the last row that the table shows of each symbol."""
    totals = state.groupBy("symbol").agg(F.sum("bars").alias("_bars")).join(
        instruments.select("symbol", "asset_class", "batch_size"), "symbol")
    whole = F.floor((F.greatest("_bars", F.lit(1)) - 1) / F.col("batch_size")) * F.col("batch_size")
    shown = F.when(indicator.drops_last_batch(F.col("asset_class")), whole).otherwise(F.col("_bars"))
    return totals.select("symbol", shown.cast("long").alias(name))


def stored_indicator(spark: SparkSession, place: str, instruments: DataFrame) -> DataFrame:
    """The indicator table at ``place``, with the columns of ``indicator.squeeze_indicator_table``."""
    rows = _open(spark, f"{place}/indicator", _ROWS, ["symbol"]).where("ts is not null")
    limits = _row_limits(_open(spark, f"{place}/days", _STATE, ["symbol"]), instruments, "shown")
    return rows.join(limits, "symbol").where("n <= shown").select("symbol", "ts", *VALUES)


def _changed_days(bars: DataFrame, touched: DataFrame, state: DataFrame) -> DataFrame:
    """Touched days whose bars differ from those last computed, with count and digest."""
    now = bars.join(touched, DAY, "left_semi").groupBy(*DAY).agg(
        F.count("*").alias("bars"), F.bit_xor(F.xxhash64("ts", "high", "low", "close")).alias("digest"))
    found = touched.join(now, DAY, "left").fillna(0, ["bars"])
    old = state.select(*DAY, F.col("bars").alias("_bars"), F.col("digest").alias("_digest"))
    same = (F.col("bars") == F.coalesce("_bars", F.lit(0))) & F.col("digest").eqNullSafe(F.col("_digest"))
    return found.join(old, DAY, "left").where(~same).select(*DAY, "bars", "digest")


def _starts(changed: DataFrame, state: DataFrame, halo: int) -> DataFrame:
    """Where each changed symbol goes on: ``resume``, the day ``history`` from which its
    bars are read, the bars ``offset`` before that, all bars ``before`` ``resume``, and ``open_run``."""
    resume = changed.groupBy("symbol").agg(F.min("day").alias("resume"))
    later = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = state.join(resume, "symbol").where("day < resume").withColumn(
        "_read", F.coalesce(F.sum("bars").over(later), F.lit(0)) < halo)
    past = days.groupBy("symbol").agg(
        F.min(F.when(F.col("_read"), F.col("day"))).alias("history"),
        F.sum(F.when(~F.col("_read"), F.col("bars"))).alias("offset"), F.sum("bars").alias("before"),
        F.max_by("open_run", F.when(F.col("bars") > 0, F.col("day"))).alias("open_run"))
    return resume.join(past, "symbol", "left").withColumn("history", F.coalesce("history", "resume")).fillna(
        0, ["offset", "before"])


def _least_day(df: DataFrame, day: str) -> Column:
    """The first day as a constant, so that scans skip the partitions before it."""
    return F.lit(df.agg(F.min(day)).first()[0]).cast("date")


def _comparison(stored: DataFrame, rows: DataFrame, state: DataFrame, limits: DataFrame) -> DataFrame:
    """Rows added, removed, changed and kept per changed symbol, beyond its first ``same`` rows."""
    up_to = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    read = state.withColumn("_last", F.sum("bars").over(up_to)).join(limits, "symbol").where("_last > same")
    old = stored.where(F.col("day") >= _least_day(read, "day")).join(limits, "symbol").where("n > same")
    new = old.where("n <= before").select(rows.columns).union(rows).join(limits, "symbol").where(
        "n > same and n <= shown")
    sides = [side.select("symbol", "ts", F.struct(*VALUES).alias(name)) for side, name in (
        (old.where("n <= shown_before"), "old"), (new, "new"))]
    kept = F.col("old").eqNullSafe(F.col("new"))
    return sides[0].join(sides[1], ["symbol", "ts"], "full").groupBy("symbol").agg(
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~kept).alias("changed"),
        F.count_if(kept).alias("kept"), F.min(F.when(~kept, F.col("ts"))).alias("first_change"))


def update_indicator(spark: SparkSession, place: str, deliveries: DataFrame, instruments: DataFrame,
                     p: IndicatorParams = IndicatorParams(), layout: LayoutParams = LayoutParams()) -> DataFrame:
    """Merge raw deliveries into the bars at ``place`` and bring its indicator table up to date.

    Returns for each symbol of the table, before or after, how many rows were ``added``,
    ``removed``, ``changed`` and ``kept``, and the time of the first that wasn't kept.
    Deliveries may come in any order and repeatedly. An empty place starts a new table.
    """
    table, days = f"{place}/indicator", f"{place}/days"
    stored = _open(spark, table, _ROWS, ["symbol"]).where("ts is not null")
    state = materialize(_open(spark, days, _STATE, ["symbol"]), "days")
    delivered = deliveries.where("symbol is not null and ts is not null").select("symbol", F.to_date("ts").alias("day"))
    incremental.begin_run(delivered.distinct(), table)
    merge_deliveries(spark, f"{place}/bars", deliveries)

    runs = incremental.open_runs(spark, table)
    touched = spark.read.parquet(*runs).distinct().join(instruments.select("symbol"), "symbol", "left_semi")
    bars = open_store(spark, f"{place}/bars").where("valid")
    changed = materialize(_changed_days(bars.where(F.col("day") >= _least_day(touched, "day")), touched, state), "changed")
    starts = materialize(_starts(changed, state, p.halo), "starts")
    read = bars.where(F.col("day") >= _least_day(starts, "history")).join(
        starts.select("symbol", "history"), "symbol").where("day >= history")
    frame = indicator.continued_frame(read, starts, instruments, p, layout)
    rows = materialize(frame.select("ts", F.col("close").alias("close_price"), *VALUES[1:], "n", "symbol",
                                    F.to_date("ts").alias("day"), "run_start"), "indicator")
    require_unique(rows, ["symbol", "ts"], "indicator table")

    # The state of changed symbols: days before the change as they were, later ones anew.
    runs_on = rows.groupBy(*DAY).agg(F.max_by(F.when(F.col("run_start").isNotNull(), F.struct(
        (F.col("n") - F.col("cumulative_sqz_on") + 1).alias("n"), F.col("run_start").alias("ts"))), "n").alias("_run"))
    known = state.join(starts.select("symbol", "resume"), "symbol")
    later = known.where("day >= resume").select(*DAY, "bars", "digest").join(changed, DAY, "left_anti").unionByName(changed)
    columns = ["day", "bars", "digest", "open_run", "symbol"]
    new_state = materialize(known.where("day < resume").select(columns).unionByName(
        later.join(runs_on.withColumnRenamed("_run", "open_run"), DAY, "left").select(columns)), "days")

    everything = state.join(starts, "symbol", "left_anti").unionByName(new_state)
    limits = _row_limits(everything, instruments, "shown").join(
        _row_limits(state, instruments, "shown_before"), "symbol", "left").fillna(0, ["shown_before"]).join(
        starts.select("symbol", "before"), "symbol", "left").withColumn(
        "same", F.least("shown", "shown_before", "before"))
    limits = materialize(limits, "limits")
    counts = _comparison(stored, rows.drop("run_start"), state, limits.where("before is not null"))
    report = materialize(limits.join(counts, "symbol", "left").fillna(0, ["added", "removed", "changed", "kept"]).where(
        "shown > 0 or shown_before > 0").select("symbol", "added", "removed", "changed",
                                                (F.col("kept") + F.col("same")).alias("kept"), "first_change"), "report")

    # Each symbol gets one row without a time, which readers leave out, so that one that
    # lost all its bars is replaced too.
    earlier = stored.join(starts.select("symbol", "before"), "symbol").where("n <= before")
    mark = starts.select("symbol", F.lit(None).cast("timestamp_ntz").alias("ts"))
    _replace(earlier.select(stored.columns).unionByName(rows.select(stored.columns)).unionByName(
        mark, allowMissingColumns=True), table)
    _replace(new_state, days)
    for folder in runs:
        incremental.close_run(spark, table, folder)
    return report
