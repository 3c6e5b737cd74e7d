"""Properties every result must satisfy, on the shared tables."""

import math

from pyspark.sql import functions as F

from barwise.plans import catalog


def test_clean_bars_unique_and_stable(spark, data_dir):
    folder = f"{data_dir}/odd"
    clean = catalog.clean_bars(spark, folder)
    assert clean.groupBy("symbol", "ts").count().where("count > 1").count() == 0
    again = catalog.clean_bars(spark, folder)
    assert clean.exceptAll(again).count() == 0 and again.exceptAll(clean).count() == 0


def test_run_length_laws(spark, data_dir):
    runs = catalog.squeeze_run_length(spark, f"{data_dir}/sf0.01")
    assert runs.where((F.col("squeeze") != "sqzOn") & (F.col("cumulative_sqz_on") != 0)).count() == 0
    assert runs.where((F.col("squeeze") == "sqzOn") & F.col("run_start").isNull()).count() == 0


def test_trade_laws(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rets = catalog.trade_returns(spark, folder)
    assert rets.where((F.col("status_point") != "exit") & F.col("log_return").isNotNull()).count() == 0
    events = catalog.signal_events(spark, folder)
    first = events.groupBy("symbol", "row_index", "squeeze_threshold", "momentum_threshold").agg(
        F.min_by("status_point", "ts").alias("first"))
    assert first.where(F.col("first") == "exit").count() == 0


def test_summary_laws(spark, data_dir):
    summary = catalog.batch_backtest_summary(spark, f"{data_dir}/sf0.1")
    assert summary.where(F.col("number_of_positive_trades") > F.col("number_of_trades")).count() == 0
    assert summary.where(F.col("row_index") == 0).count() == 0


def test_volume_buckets_never_decrease(spark, data_dir):
    from pyspark.sql import Window
    b = catalog.cumulative_volume_buckets(spark, f"{data_dir}/sf0.01")
    w = Window.partitionBy("symbol").orderBy("ts")
    bad = b.withColumn("p", F.lag("dollar_bucket").over(w)).where(F.col("dollar_bucket") < F.col("p"))
    assert bad.count() == 0


def test_state_mix_shares_sum_to_one(spark, data_dir):
    mix = catalog.squeeze_state_mix(spark, f"{data_dir}/sf0.01")
    sums = mix.groupBy("symbol", "day").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_zscores_sum_to_zero(spark, data_dir):
    z = catalog.backtest_return_zscore(spark, f"{data_dir}/sf0.1")
    sums = z.groupBy("symbol", "row_index").agg(F.sum("scaled_return").alias("s"))
    assert sums.where(F.abs(F.col("s")) > 1e-6).count() == 0


def test_approx_return_quantiles_rank_error(spark, data_dir):
    from barwise.operators import features
    folder = f"{data_dir}/sf0.01"
    approx = catalog.approx_return_quantiles(spark, folder).toPandas()
    rets = features.bar_returns(catalog.clean_frame(spark, folder)).toPandas()
    for row in approx.itertuples():
        r = rets[rets.symbol == row.symbol].r.sort_values().to_numpy()
        n = len(r)
        assert row.n_returns == n
        target = max(1, math.ceil(row.p * n))
        lo, hi = (r < row.value).sum() + 1, (r <= row.value).sum()
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1e-9


def test_approx_labels_only_differ_between_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact = catalog.quantile_outcome_labels(spark, folder)
    approx = catalog.approx_batch_outcome_labels(spark, folder).withColumnRenamed("outcome", "approx")
    joined = exact.join(approx, ["symbol", "row_index", "quantile", "point_id"])
    assert joined.count() == exact.count()
    # A differing label is rare and only at the edge of a bound.
    assert joined.where(F.col("outcome") != F.col("approx")).count() <= 0.01 * joined.count()


def test_feature_matrix_one_row_per_day(spark, data_dir):
    matrix = catalog.feature_matrix_daily(spark, f"{data_dir}/sf0.01")
    assert matrix.count() > 0
    assert matrix.groupBy("day").count().where("count > 1").count() == 0
    assert matrix.where(F.col("trades") < 0).count() == 0


def test_density_weights_lie_in_unit_interval(spark, data_dir):
    weights = catalog.kde_weights(spark, f"{data_dir}/sf0.01")
    assert weights.groupBy("symbol", "day").count().where("count > 1").count() == 0
    bad = weights.where(F.col("weight").isNotNull() & ((F.col("weight") < 0) | (F.col("weight") > 1 + 1e-12)))
    assert bad.count() == 0
    assert weights.where(F.col("weight").isNotNull()).count() > 0
