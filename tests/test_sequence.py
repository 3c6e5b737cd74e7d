"""Segmented sequence work equals one ordered pass."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators import indicator
from barwise.operators.sequence import forward_fill, neighbour_row, number_rows, running_sums
from barwise.params import LayoutParams


def _bars(spark, n_hot=300, n_cold=45, seed=7):
    # Made-up bars: a hot symbol with many rows and a small one.
    rnd = random.Random(seed)
    rows = []
    for sym, n in (("HOT", n_hot), ("COLD", n_cold)):
        price = 100.0
        t = dt.datetime(2024, 1, 1, 9, 30)
        for i in range(n):
            t += dt.timedelta(seconds=rnd.choice([20, 60, 3600, 86400]))
            price = max(1.0, price + rnd.choice([-0.5, -0.25, 0, 0.25, 0.5]))
            hi = price + rnd.choice([0, 0.01, 0.05, 0.1])
            lo = price - rnd.choice([0, 0.01, 0.05, 0.1])
            rows.append((sym, t, price, hi, lo, price, float(rnd.randint(0, 9)) if i % 7 else None))
    schema = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double"
    return spark.createDataFrame(rows, schema)


def test_number_rows_matches_row_number(spark):
    bars = _bars(spark)
    got = number_rows(bars, ["symbol"], "ts", block_seconds=600).select("symbol", "ts", "n")
    want = bars.select("symbol", "ts", F.row_number().over(Window.partitionBy("symbol").orderBy("ts")).alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_rolling_bands_independent_of_layout(spark):
    bars = _bars(spark)
    small = LayoutParams(block_seconds=600, segment_rows=41)
    cols = ["symbol", "ts", "n", "sma_c", "sd_c", "rng_c", "upper_bb_u", "lower_kc_u", "raw_squeeze", "momentum"]
    a = indicator.drop_halo(indicator.rolling_bands(bars, layout=small)).select(*cols)
    b = indicator.drop_halo(indicator.rolling_bands(bars)).select(*cols)
    assert a.count() == b.count() == bars.count()
    assert a.exceptAll(b).count() == 0


def test_squeeze_frame_independent_of_layout(spark):
    bars = _bars(spark)
    inst = spark.createDataFrame(
        [("HOT", "crypto", 50, False, "short", 10.0), ("COLD", "equity", 20, True, "long", 0.05)],
        "symbol string, asset_class string, batch_size int, session_close_override boolean, "
        "positive_momentum_side string, momentum_grid_step double")
    cols = ["symbol", "ts", "squeeze", "prev_squeeze", "cumulative_sqz_on", "run_start", "row_index",
            "last_row_index"]
    a = indicator.squeeze_frame(bars, inst, layout=LayoutParams(600, 57)).select(*cols)
    b = indicator.squeeze_frame(bars, inst).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_running_sums_and_neighbours(spark):
    bars = number_rows(_bars(spark), ["symbol"], "ts", 600)
    sums = running_sums(bars, ["symbol"], "n", {"cum": F.coalesce(F.col("volume"), F.lit(0.0))}, 17)
    w = Window.partitionBy("symbol").orderBy("ts")
    want = bars.select("symbol", "ts", F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).over(w).alias("cum"))
    assert sums.select("symbol", "ts", "cum").exceptAll(want).count() == 0
    prev = neighbour_row(bars, ["symbol"], "ts", F.floor(F.col("n") / 13), ["close"])
    want_prev = bars.select("symbol", "ts", F.lag("close").over(w).alias("prev_close"))
    assert prev.select("symbol", "ts", "prev_close").exceptAll(want_prev).count() == 0
    nxt = neighbour_row(bars, ["symbol"], "ts", F.floor(F.col("n") / 13), ["close"], "next", "next_")
    want_next = bars.select("symbol", "ts", F.lead("close").over(w).alias("next_close"))
    assert nxt.select("symbol", "ts", "next_close").exceptAll(want_next).count() == 0


def test_forward_fill_matches_pandas(spark):
    rnd = random.Random(3)
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(900)]
    rows = [(d, rnd.random() if rnd.random() < 0.05 else None) for d in days]
    df = spark.createDataFrame(rows, "date date, v double")
    got = forward_fill(df, [], "date", F.year("date"), ["v"]).toPandas().sort_values("date")
    want = pd.DataFrame(rows, columns=["date", "v"]).ffill()
    assert got["v"].fillna(-1).tolist() == want["v"].fillna(-1).tolist()
