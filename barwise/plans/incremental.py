"""Incremental backtest load: append summaries of batches not yet stored.

The target table is partitioned by symbol and batch number. Each run reads the
per-symbol watermark (largest stored batch) and computes only newer batches. Its rows
are stored aside and entered in a journal before the first partition of the target is
written. A run that stops half-way leaves an open entry, and the next run writes all its
rows again before it reads any watermark, so no batch is lost or doubled.

A repair compares stored batches with current ones by content and writes only those that
differ. A batch that is gone leaves a row without cells in its partition, which
``stored_summaries`` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import backtest
from barwise.plans.storage import create_empty, read_if_exists
from barwise.session import materialize, new_job_folder

SUMMARY_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("squeeze_threshold", T.IntegerType()),
    T.StructField("momentum_threshold", T.DoubleType()),
    T.StructField("number_of_trades", T.LongType()),
    T.StructField("number_of_positive_trades", T.LongType()),
    T.StructField("cumulative_return", T.DoubleType()),
    T.StructField("finish_timestamp", T.TimestampNTZType()),
])
PARTITIONS = ["symbol", "row_index"]
CELL = [*PARTITIONS, "squeeze_threshold", "momentum_threshold"]
_JOURNAL = T.StructType([T.StructField("rows", T.StringType()), T.StructField("published", T.BooleanType())])


def watermarks(target: DataFrame) -> DataFrame:
    """Largest stored batch number per symbol."""
    return target.groupBy("symbol").agg(F.max("row_index").alias("watermark"))


def pending_batches(batches: DataFrame, target: DataFrame | None) -> DataFrame:
    """(symbol, row_index) of every batch above the symbol's watermark (0 when
    nothing is stored) up to its largest batch; batch 0 never appears."""
    distinct = batches.select("symbol", "row_index").distinct()
    if target is None:
        marks = distinct.select("symbol").distinct().withColumn("watermark", F.lit(0).cast("long"))
    else:
        marks = watermarks(target)
    joined = distinct.join(marks, "symbol", "left").withColumn(
        "watermark", F.coalesce(F.col("watermark"), F.lit(0)).cast("long"))
    return joined.where(F.col("row_index") > F.col("watermark")).select("symbol", "row_index", "watermark")


def stored_summaries(spark: SparkSession, target_path: str) -> DataFrame:
    """The summaries stored at ``target_path``; the table is created empty on first use."""
    found = read_if_exists(spark, target_path, SUMMARY_SCHEMA)
    if found is None:
        create_empty(spark, target_path, SUMMARY_SCHEMA, PARTITIONS)
        found = spark.read.schema(SUMMARY_SCHEMA).parquet(target_path)
    return found.where("squeeze_threshold is not null")


def open_runs(spark: SparkSession, target_path: str) -> list[str]:
    """Folders with the rows of runs that began to write the target and didn't end."""
    entries = read_if_exists(spark, _journal(target_path), _JOURNAL)
    if entries is None:
        return []
    left = entries.groupBy("rows").agg(F.max("published").alias("published")).where("not published")
    return [row["rows"] for row in left.collect()]


def begin_run(rows: DataFrame, target_path: str) -> str:
    """Store the rows of a run and enter them in the target's journal."""
    folder = new_job_folder(rows.sparkSession, "append")
    rows.write.parquet(folder)
    _enter(rows.sparkSession, target_path, folder, False)
    return folder


def finish_run(spark: SparkSession, target_path: str, folder: str) -> None:
    """Write all partitions of a run to the target, one file each, and close its entry."""
    (spark.read.schema(SUMMARY_SCHEMA).parquet(folder).repartition(*PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(target_path))
    close_run(spark, target_path, folder)


def close_run(spark: SparkSession, target_path: str, folder: str) -> None:
    """Enter in the target's journal that all of a run was written."""
    _enter(spark, target_path, folder, True)


def _journal(target_path: str) -> str:
    return target_path.rstrip("/") + "-journal"


def _enter(spark: SparkSession, target_path: str, folder: str, published: bool) -> None:
    entry = spark.createDataFrame([(folder, published)], _JOURNAL)
    entry.coalesce(1).write.mode("append").parquet(_journal(target_path))


def _typed(summary: DataFrame) -> DataFrame:
    return summary.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])


def resume(spark: SparkSession, target_path: str) -> DataFrame:
    """Finish runs that stopped and return the stored summaries."""
    for folder in open_runs(spark, target_path):
        finish_run(spark, target_path, folder)
    return stored_summaries(spark, target_path)


def append_new_batches(spark: SparkSession, summary: DataFrame, target_path: str,
                       full_refresh: bool = False) -> dict[str, int]:
    """Add to the table at ``target_path`` the summaries of batches above each
    symbol's watermark. Creates the table empty on first use; ``full_refresh``
    rebuilds it from ``summary``. Returns the number of rows written."""
    stored = resume(spark, target_path)
    if full_refresh:
        (_typed(summary).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*PARTITIONS).parquet(target_path))
        return {"written": stored_summaries(spark, target_path).count()}
    new = _typed(above_watermark(summary, stored))
    folder = begin_run(new, target_path)
    finish_run(spark, target_path, folder)
    return {"written": spark.read.schema(SUMMARY_SCHEMA).parquet(folder).count()}


def above_watermark(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of batches after the last one stored of their symbol."""
    joined = rows.join(watermarks(stored), "symbol", "left")
    return joined.where(F.col("row_index") > F.coalesce(F.col("watermark"), F.lit(0))).drop("watermark")


def append_backtest(spark: SparkSession, indicator_rows: DataFrame, cells: DataFrame, target_path: str) -> dict[str, int]:
    """Backtest the batches not stored yet, and no others, and add their summaries."""
    pending = materialize(above_watermark(indicator_rows, resume(spark, target_path)), "pending")
    returns = backtest.trade_returns(backtest.signal_events(pending, cells))
    return append_new_batches(spark, backtest.batch_backtest_summary(returns, pending), target_path)


def repair_batches(spark: SparkSession, current: DataFrame, target_path: str, tolerance: float = 1e-9) -> DataFrame:
    """Make the stored summaries equal ``current`` and tell what was done to each batch:
    ``action`` (added, removed, rewritten or kept), ``stored_cells`` and ``current_cells``.

    Returns may differ by ``tolerance`` before a batch counts as changed. Batches that
    are kept aren't written.
    """
    current = materialize(_typed(current), "current")
    values = [f.name for f in SUMMARY_SCHEMA.fields if f.name not in CELL]
    old, new = (side.select(*CELL, F.struct(*values).alias(name)) for side, name in (
        (resume(spark, target_path), "old"), (current, "new")))
    equal = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values if c != "cumulative_return"]
    near = F.abs(F.col("old.cumulative_return") - F.col("new.cumulative_return")) <= tolerance
    same = F.coalesce(equal[0] & equal[1] & equal[2] & near, F.lit(False))
    cells = old.join(new, CELL, "full").groupBy(*PARTITIONS).agg(
        F.count("old").alias("stored_cells"), F.count("new").alias("current_cells"), F.every(same).alias("_same"))
    actions = materialize(cells.select(*PARTITIONS, F.when(F.col("stored_cells") == 0, "added").when(
        F.col("current_cells") == 0, "removed").when(F.col("_same"), "kept").otherwise("rewritten").alias("action"),
        "stored_cells", "current_cells"), "actions")
    changed = current.join(actions.where("action in ('added', 'rewritten')"), PARTITIONS, "left_semi")
    gone = actions.where("action = 'removed'").select(*PARTITIONS, *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA.fields if f.name not in PARTITIONS])
    if not actions.where("action != 'kept'").isEmpty():
        finish_run(spark, target_path, begin_run(_typed(changed.unionByName(gone)), target_path))
    return actions
