"""Incremental backtests that stop and go on, repairs, and checked table builds."""

import datetime as dt

import pytest

from barwise.plans import incremental, table_store

END = dt.datetime(2024, 1, 1)


def summary(spark, batches, value=0.5):
    """Made-up backtest summaries of two cells for each (symbol, batch)."""
    rows = [(s, b, sq, 0.1, 2, 1, value, END) for s, b in batches for sq in (7, 8)]
    return spark.createDataFrame(rows, incremental.SUMMARY_SCHEMA)


def batches(spark, path):
    return sorted((r.symbol, r.row_index) for r in incremental.stored_summaries(spark, path).collect())


def files(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_a_stopped_run_is_finished_by_the_next(spark, scratch):
    path = f"{scratch}/backtest"
    incremental.append_new_batches(spark, summary(spark, [("A", 5)]), path)
    # The run stops after its highest batch was published.
    incremental.begin_run(summary(spark, [("A", 10), ("A", 15), ("B", 5)]), path)
    (summary(spark, [("A", 15)]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*incremental.PARTITIONS).parquet(path))
    all_batches = [("A", 5), ("A", 10), ("A", 15), ("A", 20), ("B", 5)]
    assert incremental.append_new_batches(spark, summary(spark, all_batches), path) == {"written": 2}
    assert batches(spark, path) == sorted(all_batches * 2)
    assert incremental.append_new_batches(spark, summary(spark, all_batches), path) == {"written": 0}
    assert incremental.open_runs(spark, path) == []


def test_a_batch_is_written_to_one_file(spark, scratch):
    path = f"{scratch}/backtest"
    rows = summary(spark, [("A", 5), ("B", 5)]).repartition(4, "squeeze_threshold", "symbol")
    folder = incremental.begin_run(rows, path)
    incremental.finish_run(spark, path, folder)
    assert len(files(spark, path)) == 2 and batches(spark, path) == [("A", 5)] * 2 + [("B", 5)] * 2


def test_full_refresh_leaves_no_old_batch(spark, scratch):
    path = f"{scratch}/backtest"
    incremental.append_new_batches(spark, summary(spark, [("A", 5), ("B", 5)]), path)
    incremental.append_new_batches(spark, summary(spark, [("A", 10)]), path, full_refresh=True)
    assert batches(spark, path) == [("A", 10)] * 2


def test_repair_writes_changed_batches_only(spark, scratch):
    path = f"{scratch}/backtest"
    incremental.append_new_batches(spark, summary(spark, [("A", 5), ("A", 10), ("B", 5)]), path)
    before = files(spark, path)
    current = summary(spark, [("A", 5)], 0.5 + 1e-12).union(summary(spark, [("A", 10)], 0.7)).union(summary(spark, [("C", 5)]))
    done = {(r.symbol, r.row_index): (r.action, r.stored_cells, r.current_cells)
            for r in incremental.repair_batches(spark, current, path).collect()}
    assert done == {("A", 5): ("kept", 2, 2), ("A", 10): ("rewritten", 2, 2), ("B", 5): ("removed", 2, 0), ("C", 5): ("added", 0, 2)}
    assert {f for f in before if "A/row_index=5" in f} <= files(spark, path)
    assert batches(spark, path) == [("A", 5)] * 2 + [("A", 10)] * 2 + [("C", 5)] * 2
    after = files(spark, path)
    again = incremental.repair_batches(spark, current, path).collect()
    assert {r.action for r in again} == {"kept"} and len(again) == 3 and files(spark, path) == after


def test_a_failed_check_keeps_the_old_table(spark, scratch):
    first = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    assert table_store.open_table(spark, scratch, "t") is None
    assert table_store.publish(first, scratch, "t", ["k"]).published
    built = table_store.publish(first.union(first), scratch, "t", ["k"])
    assert (built.row_count, built.repeated_keys, built.published) == (4, 2, False)
    assert table_store.open_table(spark, scratch, "t").count() == 2
    assert table_store.publish(first.limit(1), scratch, "t", ["k"]).published
    assert table_store.open_table(spark, scratch, "t").count() == 1
    assert table_store.publish(first.union(first), scratch, "free", None).repeated_keys is None


@pytest.mark.parametrize("runs", [1, 2])
def test_tables_of_a_smaller_build_replace_a_larger_one(spark, scratch, runs):
    for size in range(3, 3 - runs, -1):
        table_store.publish(spark.range(size), scratch, "t", ["id"])
        assert table_store.open_table(spark, scratch, "t").count() == size
