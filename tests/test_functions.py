"""Column functions and the smoothing kernels against independent computations."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.functions.numeric import erf, round_half_away
from barwise.operators.cleaning import latest_deliveries


def test_erf_matches_math(spark):
    xs = [x / 37.0 for x in range(-300, 301)] + [0.0, 1e-9, -7.5, 9.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = df.select("x", erf(F.col("x")).alias("e")).collect()
    for row in got:
        if row.x is None:
            assert row.e is None
        else:
            assert abs(row.e - math.erf(row.x)) < 1e-13


def test_round_half_away(spark):
    df = spark.createDataFrame([(2.675,), (-0.125,), (1.005,), (0.0,)], "x double")
    got = [r.r for r in df.select(round_half_away(F.col("x"), 2).alias("r")).collect()]
    assert got == [2.68, -0.13, 1.01, 0.0]


def _kalman_loop(ys, q, h):
    a, p, out = 0.0, 0.0, []
    for y in ys:
        out.append(a)
        f = p + h
        k = p / f
        a = a + k * (y - a)
        p = p - p * p / f + q
    return out


def test_deliveries_without_arrival_time_are_kept(spark):
    at = pd.Timestamp("2021-01-01").to_pydatetime()
    rows = [("A", 1, 5, None, 1.0), ("B", 1, None, at, 2.0), ("C", 1, None, None, 3.0), ("D", 1, 9, None, 4.0), ("D", 1, 2, at, 5.0)]
    df = spark.createDataFrame(rows, "symbol string, ts long, bar_id long, received_at timestamp, close double")
    assert {r.symbol: r.close for r in latest_deliveries(df).collect()} == {"A": 1.0, "B": 2.0, "C": 3.0, "D": 5.0}
