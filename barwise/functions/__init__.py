"""Column functions shared by the operators."""

from barwise.functions.numeric import erf, norm_cdf, round_half_away, safe_div

__all__ = ["erf", "norm_cdf", "round_half_away", "safe_div",
           ]
