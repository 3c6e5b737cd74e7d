"""Updates of the stored indicator table against whole runs over the same deliveries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwise.operators import cleaning, indicator
from barwise.params import LayoutParams
from barwise.plans import incremental, indicator_store
from barwise.sources import read_table
from barwise.sources.tables import PRICE_BARS

# Segments of a few dozen bars, so that updates go on inside and across them.
LAYOUT = LayoutParams(segment_rows=60)
START = dt.datetime(2024, 1, 1, 9, 30)


@pytest.fixture(scope="module")
def instruments(spark, data_dir):
    """Made-up settings: an equity that leaves out its last batch, and a coin."""
    own = read_table(spark, f"{data_dir}/sf0.001", "instruments").limit(1)
    return own.withColumn("of", F.explode(F.array(*[F.struct(F.lit(s).alias("s"), F.lit(a).alias("a")) for s, a in (
        ("EQ", "equity"), ("COIN", "crypto"))]))).withColumns({
            "symbol": F.col("of.s"), "asset_class": F.col("of.a"), "batch_size": F.lit(25).cast("int"),
            "session_close_override": F.lit(False)}).drop("of")


def deliveries(spark, symbol, numbers, first_id=0, close=None, arrival=0):
    """Made-up bars, 30 a day; calm and lively stretches take turns."""
    rows = []
    for i in numbers:
        ts = START + dt.timedelta(days=i // 30, minutes=i % 30)
        price = close if close is not None else 100 + (i * 7919 % 13) * (0.02 if i // 45 % 2 else 0.5)
        bar = dict(bar_id=first_id + i, symbol=symbol, ts=ts, open=price, high=abs(price) + 0.4, low=abs(price) - 0.4,
                   close=price, volume=1.0, quote_volume=1.0, trades=1, taker_buy_base=0.5, taker_buy_quote=0.5,
                   received_at=ts + dt.timedelta(seconds=arrival), feed="f")
        rows.append(tuple(bar[f.name] for f in PRICE_BARS.fields))
    return spark.createDataFrame(rows, PRICE_BARS)


def whole(raw, instruments):
    return table(indicator.squeeze_indicator_table(indicator.squeeze_frame(cleaning.clean_bars(raw), instruments, layout=LAYOUT)))


def table(df):
    return sorted(map(tuple, df.select("symbol", "ts", *indicator_store.VALUES).collect()))


def expected_report(before, after):
    old, new = ({r[:2]: r for r in side} for side in (before, after))
    out = {}
    for key in old.keys() | new.keys():
        at = 0 if key not in old else 1 if key not in new else 2 if old[key] != new[key] else 3
        counts = out.setdefault(key[0], [0, 0, 0, 0, None])
        counts[at] += 1
        if at < 3:
            counts[4] = min(filter(None, (counts[4], key[1])))
    return {s: tuple(c) for s, c in out.items()}


def files(spark, place):
    return {r[0] for r in spark.read.parquet(f"{place}/indicator").select("_metadata.file_path").distinct().collect()}


def test_every_update_equals_a_whole_run(spark, scratch, instruments):
    late = [3, 97]
    steps = [
        deliveries(spark, "EQ", [i for i in range(160) if i not in late]).union(deliveries(spark, "COIN", range(130))),
        deliveries(spark, "EQ", [*late, *range(160, 190)]),  # late and new bars
        # A correction, a day that loses all its bars, and a batch that goes with parts of two days.
        deliveries(spark, "COIN", [70], 1000, 104.0, 60).union(deliveries(spark, "COIN", range(120, 130), 2000, -1.0, 60))
        .union(deliveries(spark, "EQ", range(150, 190), 3000, -1.0, 60)),
    ]
    seen, before = None, []
    for step in steps:
        seen = step if seen is None else seen.union(step)
        written = files(spark, scratch) if before else set()
        report = indicator_store.update_indicator(spark, scratch, step, instruments, layout=LAYOUT)
        after = whole(seen, instruments)
        assert table(indicator_store.stored_indicator(spark, scratch, instruments)) == after
        assert {r.symbol: tuple(r[1:]) for r in report.collect()} == expected_report(before, after)
        delivered = {r.symbol for r in step.select("symbol").distinct().collect()}
        assert all(any(f"symbol={s}/" in f for s in delivered) for f in written - files(spark, scratch))
        before = after
    written = files(spark, scratch)
    again = indicator_store.update_indicator(spark, scratch, seen, instruments, layout=LAYOUT).collect()
    assert {r.symbol: tuple(r[1:]) for r in again} == expected_report(before, before)
    assert files(spark, scratch) == written


def test_a_stopped_update_is_finished_by_the_next(spark, scratch, instruments, monkeypatch):
    first, second = (deliveries(spark, "COIN", r) for r in (range(100), range(100, 110)))
    with monkeypatch.context() as patch:
        patch.setattr(indicator_store, "require_unique", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            indicator_store.update_indicator(spark, scratch, first, instruments, layout=LAYOUT)
    indicator_store.update_indicator(spark, scratch, second, instruments, layout=LAYOUT)
    assert table(indicator_store.stored_indicator(spark, scratch, instruments)) == whole(first.union(second), instruments)
    assert incremental.open_runs(spark, f"{scratch}/indicator") == []


def test_folders_do_not_grow_with_days(spark, scratch, instruments):
    rows = deliveries(spark, "COIN", range(200)).union(deliveries(spark, "EQ", range(200)))
    indicator_store.update_indicator(spark, scratch, rows, instruments, layout=LAYOUT)
    assert len({f.rsplit("/", 1)[0] for f in files(spark, scratch)}) == 2
