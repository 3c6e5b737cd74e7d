"""Parameters of the indicator, backtest and sweep operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# Sweep quantiles: 0.01 .. 0.20 in steps of 0.01.
SWEEP_QUANTILES = tuple(round(i / 100, 2) for i in range(1, 21))
# Neighbour counts swept by the strategy job.
SWEEP_K = (1, 2)
# Squeeze-length thresholds of every grid: 7 .. 16 bars.
SQUEEZE_THRESHOLDS = tuple(range(7, 17))


@dataclass(frozen=True)
class IndicatorParams:
    """Window lengths and band multipliers of the squeeze indicator."""

    bb_length: int = 20
    kc_length: int = 20
    momentum_length: int = 20
    bb_mult: float = 2.0
    kc_mult: float = 1.5

    @property
    def halo(self) -> int:
        """Rows a segment must borrow from its predecessor.

        Momentum regresses a windowed value over a second window, so a row
        looks back up to twice the longest window; one more row feeds the lag
        of the squeeze state.
        """
        return 2 * max(self.bb_length, self.kc_length, self.momentum_length)


@dataclass(frozen=True)
class LayoutParams:
    """How per-symbol sequences are cut into bounded pieces of work.

    ``block_seconds`` is the time span counted in one pass when numbering rows;
    ``segment_rows`` is the number of consecutive rows one rolling-window task
    handles. Neither changes results, only task sizes.
    """

    block_seconds: int = 3600
    segment_rows: int = 200_000


@dataclass(frozen=True)
class WalkForwardPick:
    """Which sweep row is traded walk-forward: k, quantile, outcome by side."""

    knn: int = 1
    quantile: float = 0.02
    outcome_when_short: int = 1
    outcome_when_long: int = -1


@dataclass(frozen=True)
class KalmanParams:
    """Noise variances of the scalar random-walk Kalman filter."""

    q: float = 0.0001
    h: float = 0.01


@dataclass(frozen=True)
class DensityParams:
    """Window and power-transform exponent of the density weights."""

    window: int = 30
    power: float = 0.5
