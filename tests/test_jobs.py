"""Jobs that write tables: counts of a cleaning run, stored tables equal to the
lazy results, and the checks that stop a run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from barwise.operators import cleaning
from barwise.plans import catalog, jobs
from barwise.sources import read_table


def test_clean_bar_job_counts_and_tables(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    run = jobs.clean_bar_job(spark, folder, f"{scratch}/clean")
    lazy = cleaning.clean_bars(read_table(spark, folder, "price_bars"))
    assert run.bars.columns == lazy.columns
    assert run.bars.exceptAll(lazy).count() == 0 and lazy.exceptAll(run.bars).count() == 0
    c = run.counts
    raw = read_table(spark, folder, "price_bars")
    assert c["read"] == raw.count()
    assert c["read"] - c["repeated"] == raw.select("bar_id").distinct().count()
    assert c["kept"] == run.bars.count()
    assert c["quarantined"] + c["kept"] == raw.select("symbol", "ts").distinct().count()
    assert run.quarantine.where(F.col("reason").isNull()).count() == 0
    assert run.quarantine.count() == c["quarantined"] > 0
    assert run.quarantine.join(run.bars, ["symbol", "ts"]).count() == 0
    assert spark.read.parquet(f"{scratch}/clean/counts").first().asDict() == c


def test_indicator_job_writes_partitioned_table(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.01"
    table = jobs.indicator_job(spark, folder, f"{scratch}/ind")
    lazy = catalog.indicator.squeeze_indicator_table(catalog.indicator_frame(spark, folder))
    assert table.columns == lazy.columns
    assert table.exceptAll(lazy).count() == 0 and lazy.exceptAll(table).count() == 0
    stored = spark.read.parquet(f"{scratch}/ind/indicator")
    assert {"symbol", "row_index"} <= set(stored.columns)


def test_settings_problems_stop_the_indicator_job(spark, data_dir, scratch):
    # Made-up settings: a copy of the instruments with one symbol's grid step set to 0.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{data_dir}/sf0.001"
    read_table(spark, src, "price_bars").write.parquet(f"{folder}/price_bars.parquet")
    inst = read_table(spark, src, "instruments")
    first = inst.select("symbol").orderBy("symbol").first()["symbol"]
    bad = inst.withColumn("momentum_grid_step",
                          F.when(F.col("symbol") == first, F.lit(0.0)).otherwise(F.col("momentum_grid_step")))
    bad.write.parquet(f"{folder}/instruments.parquet")
    with pytest.raises(jobs.DataCheckError, match="bad_grid"):
        jobs.indicator_job(spark, folder, f"{scratch}/ind")


def test_require_unique_fails_on_repeats(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2)], "symbol string, n int")
    with pytest.raises(jobs.DataCheckError):
        jobs.require_unique(df, ["symbol", "n"], "made-up table")
    jobs.require_unique(df.dropDuplicates(), ["symbol", "n"], "made-up table")


def test_the_indicator_stores_only_the_columns_it_reads(spark, data_dir, monkeypatch):
    stored, materialize = [], catalog.materialize
    monkeypatch.setattr(catalog, "materialize", lambda df, *name: stored.append(df.columns) or materialize(df, *name))
    catalog.squeeze_indicator_table(spark, f"{data_dir}/sf0.001")
    assert stored == [["symbol", "ts", "open", "high", "low", "close"]]
