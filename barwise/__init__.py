"""barwise: market-signal analytics as Spark DataFrame jobs.

Price bars are cleaned, turned into squeeze and momentum indicators, backtested
over grids of thresholds per fixed-size batch, labelled by batch quantiles,
summarised by nearest-neighbour centroids and traded walk-forward. Daily side
series (macro, breadth, dominance, volatility fits) are aligned into feature
panels; options are priced from implied volatility; Kalman and kernel-density
weights smooth a daily signal. Every operator is a function from DataFrames to
a DataFrame; Spark plans and executes.
"""

__all__ = ["session", "params"]
