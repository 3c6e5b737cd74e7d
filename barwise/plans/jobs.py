"""Jobs that write their tables and check their data, not just return a frame.

Each job takes the folder of input tables and an output folder (a path in
shared storage), writes its tables there partitioned for the readers that
follow, runs the checks a data team relies on before publishing, and returns
the written table read back. Reading back cuts the lineage: later steps start
from the stored table instead of recomputing cleaning and windows, and a lost
executor does not send them back to the raw deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import cleaning, features, indicator, options, series
from barwise.session import apply_conf
from barwise.sources import read_table


class DataCheckError(RuntimeError):
    """A check that must pass before a table is published failed."""


def write_table(df: DataFrame, path: str, partitions: Sequence[str] = (),
                order: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet (partitioned by ``partitions``) and
    return the stored table with the same columns, order and types.

    With ``order``, rows are first range-partitioned by partition columns then
    ``order``: every task then holds a contiguous stretch of few partition
    values, so the table gets about one file per task instead of one per task
    and value, and a hot value (one symbol with a third of the rows) is split
    by ``order`` over many tasks instead of landing in one.
    """
    if partitions and order:
        df = df.repartitionByRange(*partitions, *order)
    # A rewrite replaces the whole table, partitions without new rows included.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_batches(df: DataFrame, path: str) -> DataFrame:
    """``write_table`` partitioned by (symbol, row_index). The size of a batch is bounded, so
    each is written whole by one task, and rows need not be computed twice to find ranges."""
    partitions = ["symbol", "row_index"]
    return write_table(df.repartition(*partitions), path, partitions)


def require_unique(df: DataFrame, keys: Sequence[str], what: str, shown: int = 10) -> None:
    """Fail when two rows of ``df`` share ``keys``."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    found = repeated.limit(shown).collect()
    if found:
        raise DataCheckError(f"{what}: keys {list(keys)} repeat, e.g. {[tuple(r) for r in found]}")


def require_empty(problems: DataFrame, what: str, shown: int = 10) -> None:
    """Fail when a check query returns any row."""
    found = problems.limit(shown).collect()
    if found:
        raise DataCheckError(f"{what}: {[tuple(r) for r in found]}")


@dataclass
class CleanRun:
    """Result of a clean-bar run: the stored tables and the counts of the run."""

    bars: DataFrame
    quarantine: DataFrame
    counts: dict[str, int]


def clean_bar_job(spark: SparkSession, folder: str, out: str) -> CleanRun:
    """Clean the raw deliveries of ``folder``: write the clean bar table
    (partitioned by symbol) to ``out``/bars, the invalid bars that left it with their
    reason to ``out``/quarantine, and the rows read, repeated, superseded, quarantined
    and kept to ``out``/counts; fail when the stored table repeats a (symbol, ts)."""
    apply_conf(spark)
    raw = read_table(spark, folder, "price_bars")
    latest = write_table(cleaning.latest_deliveries(raw), f"{out}/latest")
    bars = write_table(cleaning.keep_valid(latest), f"{out}/bars", ["symbol"], ["ts"])
    invalid = latest.where(cleaning.invalid_price()).select("bar_id", "symbol", "ts", "feed", cleaning.quarantine_reason().alias("reason"))
    quarantine = write_table(invalid, f"{out}/quarantine")
    require_unique(bars, ["symbol", "ts"], "clean bar table")
    counts = cleaning.run_counts(raw, latest, bars)
    write_table(spark.createDataFrame([tuple(counts.values())], ", ".join(f"{name} long" for name in counts)), f"{out}/counts")
    return CleanRun(bars, quarantine, counts)


def require_valid_settings(spark: SparkSession, folder: str) -> None:
    """Fail when the per-symbol settings have any problem (missing, bad grid,
    bad batch size, repeated symbol)."""
    problems = features.instrument_config_check(read_table(spark, folder, "instruments"),
                                                read_table(spark, folder, "price_bars"))
    require_empty(problems, "instrument settings")


def indicator_job(spark: SparkSession, folder: str, out: str, clean: DataFrame | None = None) -> DataFrame:
    """Write the squeeze indicator table partitioned by (symbol, row_index) to
    ``out``/indicator after the settings check, and check (symbol, ts) unique.
    ``clean`` is a stored clean bar table; without it the bars are cleaned first."""
    require_valid_settings(spark, folder)
    if clean is None:
        clean = clean_bar_job(spark, folder, f"{out}/clean").bars
    frame = indicator.squeeze_frame(clean, read_table(spark, folder, "instruments"))
    table = write_batches(indicator.squeeze_indicator_table(frame), f"{out}/indicator")
    require_unique(table, ["symbol", "ts"], "indicator table")
    return table


def breadth_panel_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the wide daily breadth panel to ``out``/breadth_panel."""
    apply_conf(spark)
    panel = series.breadth_feature_panel(spark, read_table(spark, folder, "breadth_quotes"))
    return write_table(panel, f"{out}/breadth_panel")


def option_table_job(priced: DataFrame, out: str) -> DataFrame:
    """Write the option table (prices and finite-difference greeks) partitioned by symbol."""
    return write_table(options.with_greeks(priced), f"{out}/options", ["symbol"], ["ts"])
