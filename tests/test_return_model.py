"""Inputs of the return model: feature correlations, training table and option table."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from barwise.operators import features
from barwise.plans import catalog, jobs


def test_correlation_equals_a_plain_loop(spark, data_dir):
    draw = np.random.default_rng(4)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(60)]
    daily = pd.DataFrame([(s, d, float(draw.uniform(10, 20)) if s != "FLAT" else 5.0)
                          for s in ("A", "B", "FLAT") for d in days if draw.random() < 0.8], columns=["symbol", "day", "close"])
    wide = pd.DataFrame({"date": days, "x": draw.normal(size=60), "big": draw.normal(size=60) * 1e9, "same": 0.1,
                         "rare": [1.0, 2.0] + [None] * 58})
    wide.loc[::7, "x"] = None
    long = features.long_features(spark.createDataFrame(wide.astype(object).where(wide.notna(), None), "date date, x double, big double, same double, rare double"),
                                  "date", ["x", "big", "same", "rare"])
    got = features.feature_return_correlation(spark.createDataFrame(daily), long).toPandas().set_index(["symbol", "feature"])
    seen = 0
    for symbol, part in daily.groupby("symbol"):
        change = np.log(part.close.shift(-1) / part.close)
        for name in ("x", "big", "same", "rare"):
            both = pd.DataFrame({"r": change.to_numpy(), "v": wide.set_index("date")[name].reindex(part.day).to_numpy(float)}).dropna()
            if len(both) < 3:
                assert (symbol, name) not in got.index
                continue
            row, seen = got.loc[(symbol, name)], seen + 1
            assert row.days == len(both)
            if symbol == "FLAT" or name == "same":
                assert math.isnan(row.correlation)
            else:
                assert row.correlation == pytest.approx(np.corrcoef(both.r, both.v)[0, 1], abs=1e-12)
    assert seen == len(got)


def test_breadth_copies_count_once(spark):
    at = dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc)
    quotes = spark.createDataFrame([("a", at, 1.0, 2.0), ("a", at, 1.0, 2.0), ("a", at, 1.0, 5.0), ("a", at, 1.0, None)],
                                   "indicator string, time timestamp, open double, close double")
    assert [r.value for r in features.daily_breadth(quotes).collect()] == [3.5]


def test_training_table_on_stored_bars(spark, data_dir):
    table = catalog.regime_training_table(spark, f"{data_dir}/sf0.1")
    assert table.columns == list(catalog.TRAINING_COLUMNS) and table.count() > 10
    jobs.require_unique(table, ["day"], "training table")
