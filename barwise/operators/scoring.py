"""Chance of a trade to win, from a logistic model that learns only from earlier trades.

Every week has a model of its own, fitted to all trades closed before it. The models of all weeks
are improved together: one pass over the stored trades adds up what each week's Newton step
needs, and only those sums, a few numbers a week, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.backtest import LONG_ENTRY
from barwise.session import materialize

_INPUTS = ["momentum_share", "squeeze_level", "is_long"]
_SIZE = len(_INPUTS) + 1
_SUMS = [f"s{i}" for i in range(1 + _SIZE + _SIZE ** 2)]
# The weight of the squared coefficients; the constant is free.
_PENALTY = np.array([0.0, 1.0, 1.0, 1.0])


def trade_outcome_scores(trades: DataFrame) -> DataFrame:
    """One row for each closed trade of ``trades`` (``walkforward.paired_events``), with its score:
    the chance to win, by the trades closed before the Monday of its entry's week. It is null
    while those trades lack winners or losers."""
    day = F.to_date("entry_ts")
    rows = materialize(trades.where(F.col("log_return").isNotNull()).select(
        "symbol", "ts", "entry_ts", F.date_sub(F.next_day(day, "Mon"), 7).alias("week"),
        F.next_day(F.to_date("ts"), "Mon").alias("known_from"), (F.col("log_return") >= 0).cast("int").alias("won"),
        (F.abs(F.col("entry_momentum").cast("double")) / F.col("entry_momentum_threshold")).alias("momentum_share"),
        (F.col("entry_squeeze_threshold") / 10).cast("double").alias("squeeze_level"),
        (F.col("entry_point") == LONG_ENTRY).cast("double").alias("is_long")), "closed-trades")
    models = _weekly_models(rows)
    margin = F.col("constant") + sum(F.col(f"by_{x}") * F.col(x) for x in _INPUTS)
    return rows.join(models, "week", "left").select(
        "symbol", "ts", "entry_ts", "week", "training_trades", "won", (1 / (1 + F.exp(-margin))).alias("score"))


def _weekly_models(rows: DataFrame) -> DataFrame:
    """Number of training trades and coefficients (null if there are none) of each week with an entry."""
    closed = rows.groupBy("known_from").agg(F.count("won").alias("trades"), F.sum("won").alias("winners")).collect()
    weeks = sorted(r.week for r in rows.select("week").distinct().collect())
    known = [[r for r in closed if r.known_from <= week] for week in weeks]
    trades = np.array([sum(r.trades for r in before) for before in known], float)
    winners = np.array([sum(r.winners for r in before) for before in known], float)
    fitted = np.flatnonzero((winners > 0) & (winners < trades))
    start = np.zeros((len(fitted), _SIZE))
    start[:, 0] = np.log(winners[fitted] / (trades - winners)[fitted])
    found = dict(zip(fitted.tolist(), _fit(rows, [weeks[i] for i in fitted], start).tolist()))
    names = ["constant", *[f"by_{x}" for x in _INPUTS]]
    return rows.sparkSession.createDataFrame(
        [(week, int(trades[i]), *found.get(i, [None] * _SIZE)) for i, week in enumerate(weeks)],
        "week date, training_trades long, " + ", ".join(f"{name} double" for name in names))


def _fit(rows: DataFrame, weeks: list, start: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Coefficients of each week by Newton's method, halving steps that don't lower the loss."""
    best, tried, step = start, start, np.zeros_like(start)
    lowest = np.full(len(weeks), np.inf)
    for _ in range(rounds if weeks else 0):
        loss, slope, curve = _weekly_sums(rows, weeks, tried)
        loss += (_PENALTY * tried ** 2).sum(axis=1) / 2
        # Close to the minimum a loss may differ in its last digits only.
        lower = loss <= lowest + 1e-12 * np.abs(loss)
        best, lowest = np.where(lower[:, None], tried, best), np.where(lower, loss, lowest)
        newton = -np.linalg.solve(curve + np.diag(_PENALTY), (slope + _PENALTY * tried)[:, :, None])[:, :, 0]
        step = np.where(lower[:, None], newton, step / 2)
        if np.abs(step).max() < 1e-10:
            return best
        tried = best + step
    return best


def _weekly_sums(rows: DataFrame, weeks: list, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, its slope and its curvature over each week's training trades."""
    starts = np.array(weeks, "datetime64[D]")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(starts), len(_SUMS)))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                x = np.column_stack([np.ones(len(part)), part[_INPUTS].to_numpy(float)])
                won = part["won"].to_numpy(float)
                used = part["known_from"].to_numpy("datetime64[D]") <= starts[:, None]
                margin = coefficients @ x.T
                chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                sums[:, 0] += (used * (np.logaddexp(0, margin) - won * margin)).sum(axis=1)
                sums[:, 1:1 + _SIZE] += (used * (chance - won)) @ x
                sums[:, 1 + _SIZE:] += (used * chance * (1 - chance)) @ (x[:, :, None] * x[:, None]).reshape(len(x), -1)
        yield pd.DataFrame(sums, columns=_SUMS).assign(place=range(len(starts)))

    parts = rows.select("known_from", "won", *_INPUTS).mapInPandas(
        add_up, ", ".join(f"{s} double" for s in _SUMS) + ", place long")
    total = parts.groupBy("place").agg(*[F.sum(s).alias(s) for s in _SUMS]).orderBy("place").drop("place").collect()
    sums = np.array([tuple(r) for r in total])
    return sums[:, 0], sums[:, 1:1 + _SIZE], sums[:, 1 + _SIZE:].reshape(-1, _SIZE, _SIZE)
