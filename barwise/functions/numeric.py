"""Numeric column expressions: rounding, guarded division, the error function."""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F

# Added before rounding a double so that values that are a half in exact
# arithmetic but land one ulp below it in floating point round away from zero.
ROUNDING_NUDGE = 1e-9


def round_half_away(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    return F.round(col + F.signum(col) * F.lit(ROUNDING_NUDGE), digits)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is null or zero."""
    return F.when(den != 0, num / den)


# The error function is a polynomial on each short stretch of its axis, up to where it is 1 to
# double precision.
_ERF_LIMIT, _ERF_STRETCH, _ERF_DEGREE = 6.0, 0.25, 13


def _erf_terms() -> list[list[float]]:
    """For each power, its factor on every stretch, in the distance from the middle."""
    half = _ERF_STRETCH / 2
    rows = []
    for k in range(int(_ERF_LIMIT / _ERF_STRETCH)):
        middle = (k + 0.5) * _ERF_STRETCH
        fitted = chebyshev.chebinterpolate(lambda x, m=middle: [math.erf(m + half * v) for v in x], _ERF_DEGREE)
        rows.append(chebyshev.cheb2poly(fitted) / half ** np.arange(_ERF_DEGREE + 1))
    return np.array(rows).T.tolist()


def erf(x: Column) -> Column:
    """Error function as a Spark expression, to about 1e-15."""
    size = F.least(F.abs(x), F.lit(_ERF_LIMIT - 1e-12))
    stretch = F.floor(size / F.lit(_ERF_STRETCH))
    away = size - (stretch + F.lit(0.5)) * F.lit(_ERF_STRETCH)
    value = F.lit(0.0)
    for factors in reversed(_erf_terms()):
        value = value * away + F.get(F.array(*[F.lit(f) for f in factors]), stretch.cast("int"))
    return F.when(F.isnan(x), x).otherwise(F.signum(x) * value)


def norm_cdf(x: Column) -> Column:
    """Standard normal distribution function (1 + erf(x / sqrt 2)) / 2."""
    return (F.lit(1.0) + erf(x / F.lit(math.sqrt(2.0)))) / F.lit(2.0)
