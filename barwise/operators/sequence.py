"""Per-symbol sequence work that never puts one symbol into one task.

A symbol's bars form one long ordered sequence. Windows partitioned by symbol
alone would hand a hot symbol (possibly a third of all rows) to a single task.
Instead:

* rows are numbered in two passes: counts per (symbol, time block), a prefix
  sum over the small counts table, then row numbers inside each block;
* rolling windows run over segments of ``segment_rows`` consecutive rows,
  each segment also receiving the last ``halo`` rows of its predecessor, so
  every kept row sees its full look-back;
* running values (sums, last marker) are computed inside segments and the
  value carried in from earlier segments comes from a small per-segment
  summary.

All three give the same result as a single ordered pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
HALO = "_halo"
TOTAL = "_total"


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp with or without zone (UTC session)."""
    return F.unix_micros(ts.cast("timestamp"))


def number_rows(df: DataFrame, keys: Sequence[str], order: str = "ts",
                block_seconds: int = 3600, n_col: str = "n") -> DataFrame:
    """Add ``n`` = 1, 2, ... per key in ``order``, and ``_total`` = rows of the key.

    ``order`` must be unique within a key.
    """
    keys = list(keys)
    block = F.floor(epoch_micros(F.col(order)) / F.lit(block_seconds * 1_000_000)).cast("long")
    tagged = df.withColumn("_blk", block)
    counts = tagged.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "_blk",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*keys)).alias(TOTAL))
    inner = Window.partitionBy(*keys, "_blk").orderBy(order)
    return (tagged.join(offsets, [*keys, "_blk"])
            .withColumn(n_col, F.col("_off") + F.row_number().over(inner))
            .drop("_blk", "_off"))


def segment(df: DataFrame, n_col: str, segment_rows: int, halo: int = 0) -> DataFrame:
    """Tag rows with ``_seg`` = floor((n-1)/segment_rows); copy the last ``halo``
    rows of each segment into the next one with ``_halo`` = true."""
    if halo >= segment_rows:
        raise ValueError("halo must be smaller than segment_rows")
    seg = F.floor((F.col(n_col) - 1) / F.lit(segment_rows)).cast("long")
    if halo <= 0:
        return df.withColumn(SEG, seg).withColumn(HALO, F.lit(False))
    tail = ((F.col(n_col) - 1) % F.lit(segment_rows)) >= F.lit(segment_rows - halo)
    copies = F.when(tail, F.array(seg, seg + 1)).otherwise(F.array(seg))
    return df.withColumn(SEG, F.explode(copies)).withColumn(HALO, F.col(SEG) != seg)


def segment_window(keys: Sequence[str], n_col: str = "n") -> Window:
    """Ordered window over one segment of one key."""
    return Window.partitionBy(*keys, SEG).orderBy(n_col)


def carry_in(df: DataFrame, keys: Sequence[str], cols: dict[str, str],
             how: str) -> DataFrame:
    """Join to every row the ``how`` ('sum' or 'max') of each column over all
    earlier segments of its key, as ``carry_<name>`` (null when none).

    ``cols`` maps a result name to a column of ``df``; halo rows must already
    be removed.
    """
    keys = list(keys)
    agg = {"sum": F.sum, "max": F.max}[how]
    summary = df.groupBy(*keys, SEG).agg(*[agg(c).alias(name) for name, c in cols.items()])
    before = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, SEG, *[agg(name).over(before).alias(f"carry_{name}")
                                          for name in cols])
    return df.join(carried, [*keys, SEG], "left")


def running_sums(df: DataFrame, keys: Sequence[str], n_col: str, cols: dict[str, Column],
                 segment_rows: int) -> DataFrame:
    """Add running sums (in ``n`` order, per key) of the given expressions."""
    keys = list(keys)
    seg = segment(df, n_col, segment_rows)
    w = segment_window(keys, n_col).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.select("*", *[F.sum(e).over(w).alias(f"_local_{name}") for name, e in cols.items()],
                       *[e.alias(f"_value_{name}") for name, e in cols.items()])
    joined = carry_in(local, keys, {name: f"_value_{name}" for name in cols}, "sum")
    out = joined.select("*", *[(F.coalesce(F.col(f"carry_{name}"), F.lit(0.0))
                                + F.col(f"_local_{name}")).alias(name) for name in cols])
    drop = [SEG, HALO] + [f"{p}{name}" for name in cols for p in ("_local_", "_value_", "carry_")]
    return out.drop(*drop)


def neighbour_row(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                  cols: Sequence[str], direction: str = "previous",
                  prefix: str = "prev_") -> DataFrame:
    """Attach the previous (or next) row's ``cols`` within ``keys`` in ``order``.

    Work is split by ``bucket`` (a column that never decreases along
    ``order``): inside a bucket a plain lag/lead, and the first (last) row of a
    bucket takes the last (first) row of the nearest earlier (later) non-empty
    bucket from a one-row-per-bucket summary. A key with very many rows thus
    never lands in a single task.
    """
    keys = list(keys)
    tagged = df.withColumn("_bkt", bucket)
    w = Window.partitionBy(*keys, "_bkt").orderBy(order)
    payload = F.struct(*[F.col(c).alias(c) for c in cols])
    if direction == "previous":
        edge = F.max_by(payload, F.col(order))
        shift = F.lag
    else:
        edge = F.min_by(payload, F.col(order))
        shift = F.lead
    summary = tagged.groupBy(*keys, "_bkt").agg(edge.alias("_edge"))
    sw = Window.partitionBy(*keys).orderBy("_bkt")
    carried = summary.select(*keys, "_bkt", shift("_edge").over(sw).alias("_carry"))
    local = tagged.select("*", *[shift(c).over(w).alias(f"_in_{c}") for c in cols],
                          shift(F.lit(1)).over(w).alias("_has"))
    joined = local.join(carried, [*keys, "_bkt"], "left")
    out = joined.select("*", *[F.when(F.col("_has").isNotNull(), F.col(f"_in_{c}"))
                               .otherwise(F.col("_carry")[c]).alias(f"{prefix}{c}") for c in cols])
    return out.drop("_bkt", "_carry", "_has", *[f"_in_{c}" for c in cols])


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                 cols: Sequence[str], suffix: str = "") -> DataFrame:
    """Replace each of ``cols`` by its latest non-null value at or before the
    row (in ``order`` within ``keys``), null before the first one.

    Split by ``bucket`` (non-decreasing along ``order``): a running last
    non-null inside the bucket, and the value carried from the nearest earlier
    bucket that had one, taken from a one-row-per-bucket summary.
    """
    keys = list(keys)
    tagged = df.withColumn("_bkt", bucket)
    w = (Window.partitionBy(*keys, "_bkt").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, 0))
    summary = tagged.groupBy(*keys, "_bkt").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}")
          for c in cols])
    sw = (Window.partitionBy(*keys).orderBy("_bkt")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*keys, "_bkt", *[F.last(f"_last_{c}", ignorenulls=True).over(sw)
                                              .alias(f"_carry_{c}") for c in cols])
    local = tagged.select(*[F.col(c) for c in tagged.columns if c not in cols], *cols,
                          *[F.last(c, ignorenulls=True).over(w).alias(f"_run_{c}") for c in cols])
    joined = local.join(carried, [*keys, "_bkt"], "left")
    filled = joined.select(
        *[F.col(c) for c in df.columns if c not in cols],
        *[F.coalesce(F.col(f"_run_{c}"), F.col(f"_carry_{c}")).alias(f"{c}{suffix}") for c in cols],
        *([F.col(c) for c in cols] if suffix else []))
    return filled
