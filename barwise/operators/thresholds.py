"""From batch summaries to chosen thresholds: z-scores, quantile labels,
nearest neighbours in threshold space and outcome centroids.

All groups here are one batch of one symbol, whose size is bounded by the
threshold grid, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.params import SQUEEZE_THRESHOLDS, SWEEP_K, SWEEP_QUANTILES
from barwise.session import materialize

BATCH = ["symbol", "row_index"]
# Tolerance of the comparisons against batch percentiles: values that equal a
# percentile in exact arithmetic may differ from it by a few ulps.
LABEL_TOLERANCE = 1e-9
# Decimal type of momentum thresholds (6 decimals) for exact distances.
THRESHOLD_DEC = "decimal(18,6)"


def batch_zscore(summary: DataFrame, squeeze_limit: int = 17) -> DataFrame:
    """Standardised summed return of each cell within its batch; batches whose
    sample deviation is null or 0 are dropped. ``point_id`` numbers cells."""
    cells = summary.where(F.col("squeeze_threshold") < squeeze_limit)
    w = Window.partitionBy(*BATCH)
    ordered = Window.partitionBy(*BATCH).orderBy("squeeze_threshold", "momentum_threshold")
    stats = cells.select(
        "*", F.avg("cumulative_return").over(w).alias("_mean"),
        F.stddev_samp("cumulative_return").over(w).alias("_sd"),
        F.row_number().over(ordered).cast("int").alias("point_id"))
    kept = stats.where(F.col("_sd").isNotNull() & (F.col("_sd") != 0))
    return kept.select(*BATCH, "point_id", "squeeze_threshold", "momentum_threshold",
                       ((F.col("cumulative_return") - F.col("_mean")) / F.col("_sd")).alias("scaled_return"),
                       "finish_timestamp")


def _quantile_table(quantiles: Sequence[float]) -> tuple[list[float], list[float]]:
    lower = [round(q, 2) for q in quantiles]
    upper = [round(1 - q, 2) for q in quantiles]
    return lower, upper


def _bounds(zscores: DataFrame, quantiles: Sequence[float], approx_accuracy: int | None) -> DataFrame:
    """Per batch and quantile q: lower (q) and upper (1-q) percentiles of scaled_return."""
    lower, upper = _quantile_table(quantiles)
    points = F.array(*[F.lit(p) for p in lower + upper])
    if approx_accuracy is None:
        pct = F.percentile(F.col("scaled_return"), points)
    else:
        pct = F.percentile_approx(F.col("scaled_return"), points, approx_accuracy)
    per_batch = zscores.groupBy(*BATCH).agg(pct.alias("_p"))
    m = len(lower)
    qs = F.array(*[F.lit(q).cast("double") for q in lower])
    return per_batch.select(
        *BATCH, F.posexplode(qs).alias("_i", "quantile"), "_p").select(
        *BATCH, "quantile",
        F.element_at("_p", F.col("_i") + 1).alias("lower_quantile"),
        F.element_at("_p", F.col("_i") + 1 + m).alias("upper_quantile"))


def _outcome(z: Column, lo: Column, hi: Column, tol: float) -> Column:
    return (F.when(z >= hi - F.lit(tol), F.lit(1)).when(z <= lo + F.lit(tol), F.lit(-1))
            .otherwise(F.lit(0)).cast("int"))


def quantile_outcome_labels(zscores: DataFrame, quantiles: Sequence[float] = SWEEP_QUANTILES,
                            approx_accuracy: int | None = None) -> DataFrame:
    """Label every cell +1 / -1 / 0 against its batch's percentiles for each q.

    With ``approx_accuracy`` the percentiles come from the mergeable
    approximate sketch (bounds are data values; comparisons are then exact).
    """
    bounds = _bounds(zscores, quantiles, approx_accuracy)
    tol = LABEL_TOLERANCE if approx_accuracy is None else 0.0
    joined = zscores.join(bounds, BATCH)
    return joined.select(
        *BATCH, "quantile", "point_id",
        _outcome(F.col("scaled_return"), F.col("lower_quantile"), F.col("upper_quantile"), tol)
        .alias("outcome"),
        "lower_quantile", "upper_quantile")


# --- nearest neighbours --------------------------------------------------

# Lattice offsets examined before falling back to the whole grid: every
# offset at most as far as the FIRST_RING-th nearest one.
FIRST_RING = 24


def _lattice(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Cells with integer lattice coordinates and the shape of their grid."""
    shape = grid.select("symbol", "momentum_threshold", "mom_index", "mom_levels",
                        "momentum_grid_step").dropDuplicates(["symbol", "momentum_threshold"])
    return cells.join(shape, ["symbol", "momentum_threshold"]).select(
        "*", F.col("momentum_threshold").cast(THRESHOLD_DEC).alias("_mom_d"))


def _offsets(lattice: DataFrame) -> DataFrame:
    """All non-zero lattice offsets of each grid shape with their squared
    distance, and the ring (1 = near, 2 = rest) they belong to."""
    shapes = lattice.select("mom_levels", "momentum_grid_step").distinct()
    n_sq = len(SQUEEZE_THRESHOLDS)
    di = F.explode(F.sequence(F.lit(-(n_sq - 1)), F.lit(n_sq - 1))).alias("di")
    with_di = shapes.select("*", di)
    with_dj = with_di.select("*", F.explode(F.sequence(-(F.col("mom_levels") - 1),
                                                       F.col("mom_levels") - 1)).alias("dj"))
    step_d = F.col("momentum_grid_step").cast(THRESHOLD_DEC)
    offs = with_dj.where((F.col("di") != 0) | (F.col("dj") != 0)).select(
        "mom_levels", "momentum_grid_step", "di", "dj",
        (F.col("di") * F.col("di") + (F.col("dj") * step_d) * (F.col("dj") * step_d)).alias("d2"))
    near = Window.partitionBy("mom_levels", "momentum_grid_step").orderBy("d2")
    ranked = offs.withColumn("_r", F.row_number().over(near))
    radius = (ranked.where(F.col("_r") <= FIRST_RING)
              .groupBy("mom_levels", "momentum_grid_step").agg(F.max("d2").alias("_radius")))
    return (offs.join(radius, ["mom_levels", "momentum_grid_step"])
            .withColumn("ring", F.when(F.col("d2") <= F.col("_radius"), 1).otherwise(2))
            .drop("_radius"))


def _candidates(targets: DataFrame, lattice: DataFrame, offsets: DataFrame) -> DataFrame:
    """Cells of the same batch lying at the given offsets from each target."""
    shape = ["mom_levels", "momentum_grid_step"]
    moved = targets.join(offsets, shape).select(
        *BATCH, "target_id", "_sq", "_mom_d",
        (F.col("_sq") + F.col("di")).alias("squeeze_threshold"),
        (F.col("_j") + F.col("dj")).alias("mom_index"))
    others = lattice.select(*BATCH, "squeeze_threshold", "mom_index",
                            F.col("point_id").alias("neighbour_id"),
                            F.col("_mom_d").alias("_nb_mom_d"))
    found = moved.join(others, [*BATCH, "squeeze_threshold", "mom_index"])
    dsq = (F.col("squeeze_threshold") - F.col("_sq")).cast(THRESHOLD_DEC)
    dmom = F.col("_nb_mom_d") - F.col("_mom_d")
    return found.select(*BATCH, "target_id", "neighbour_id", (dsq * dsq + dmom * dmom).alias("d2"))


def nearest_cells(zscores: DataFrame, grid: DataFrame, k_max: int = max(SWEEP_K)) -> DataFrame:
    """For every cell of a batch its ``k_max`` nearest other cells (Euclidean
    distance on the unscaled thresholds, ties by smaller point_id), with rank.

    Candidates come from the lattice offsets of a small first ring; a target
    with fewer than ``k_max`` cells inside that ring (so its nearest cells may
    lie further out) is searched again over the whole grid. The result is the
    exact k nearest, without forming all pairs of a batch.
    """
    lattice = _lattice(zscores.select(*BATCH, "point_id", "squeeze_threshold", "momentum_threshold"),
                       grid)
    offsets = _offsets(lattice)
    targets = lattice.select(*BATCH, F.col("point_id").alias("target_id"),
                             F.col("squeeze_threshold").alias("_sq"), F.col("mom_index").alias("_j"),
                             "_mom_d", "mom_levels", "momentum_grid_step")
    tw = Window.partitionBy(*BATCH, "target_id")
    first = _candidates(targets, lattice, offsets.where(F.col("ring") == 1))
    # Both the rows kept and the targets searched again come from this one search.
    first = materialize(first.withColumn("_found", F.count(F.lit(1)).over(tw)), "first-ring")
    resolved = first.where(F.col("_found") >= k_max).drop("_found")
    done = resolved.select(*BATCH, "target_id").distinct()
    rest = targets.join(done, [*BATCH, "target_id"], "left_anti")
    second = _candidates(rest, lattice, offsets)
    cands = resolved.unionByName(second)
    order = Window.partitionBy(*BATCH, "target_id").orderBy("d2", "neighbour_id")
    ranked = cands.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k_max).select(
        *BATCH, "target_id", "neighbour_id", "rank", F.sqrt(F.col("d2").cast("double")).alias("distance"))


def knn_grid_neighbours(labels: DataFrame, nearest: DataFrame,
                        ks: Sequence[int] = SWEEP_K) -> DataFrame:
    """For each (batch, quantile, k, target) the k nearest cells whose label is
    not 0, with rank, distance and label."""
    k_table = F.explode(F.array(*[F.lit(k) for k in ks])).alias("knn")
    per_k = nearest.select("*", k_table).where(F.col("rank") <= F.col("knn"))
    nb_labels = labels.select(*BATCH, "quantile", F.col("point_id").alias("neighbour_id"), "outcome")
    joined = per_k.join(nb_labels, [*BATCH, "neighbour_id"])
    return joined.where(F.col("outcome") != 0).select(
        *BATCH, "quantile", F.col("knn").cast("int").alias("knn"), "target_id", "neighbour_id",
        "rank", "distance", "outcome")


def momentum_centroid(mean: Column, step: Column) -> Column:
    """Round a mean momentum threshold by the grid rule of its symbol.

    Grids stepped by 10 round to tens; by 0.05 to tenths; by 0.03 up to the
    next multiple of 0.03 after rounding to hundredths; other steps to the
    nearest multiple of the step.
    """
    m = mean.cast("decimal(24,10)")
    by_tens = F.round(m / F.lit(10), 0) * F.lit(10)
    by_tenths = F.round(m / F.lit(10), 2) * F.lit(10)
    by_threes = F.ceil(F.round(m * F.lit(100), 0) / F.lit(3)) * F.lit(3) / F.lit(100)
    by_step = F.round(m / step.cast("decimal(24,10)"), 0) * step.cast("decimal(24,10)")
    return (F.when(step == 10, by_tens).when(step == 0.05, by_tenths)
            .when(step == 0.03, by_threes).otherwise(by_step)).cast("double")


def outcome_centroids(neighbours: DataFrame, zscores: DataFrame, grid_steps: DataFrame) -> DataFrame:
    """Mean thresholds of the target cells whose kept neighbours carry each outcome."""
    members = neighbours.select(*BATCH, "quantile", "knn", "outcome", "target_id").distinct()
    cells = zscores.select(*BATCH, F.col("point_id").alias("target_id"), "squeeze_threshold",
                           F.col("momentum_threshold").cast(THRESHOLD_DEC).alias("_mom_d"),
                           "finish_timestamp")
    joined = members.join(cells, [*BATCH, "target_id"]).join(grid_steps, "symbol")
    grouped = joined.groupBy(*BATCH, "quantile", "knn", "outcome").agg(
        F.avg(F.col("squeeze_threshold").cast("decimal(10,0)")).alias("_sq_mean"),
        F.avg("_mom_d").alias("_mom_mean"),
        F.count(F.lit(1)).alias("members"),
        F.first("momentum_grid_step").alias("_step"),
        F.max("finish_timestamp").alias("finish_timestamp"))
    return grouped.select(
        *BATCH, "quantile", "knn", "outcome",
        F.round("_sq_mean", 0).cast("int").alias("squeeze_threshold_centroid"),
        momentum_centroid(F.col("_mom_mean"), F.col("_step")).alias("momentum_threshold_centroid"),
        "members", "finish_timestamp")
