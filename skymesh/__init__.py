"""skymesh: multi-catalog positional cross-matching on Spark DataFrames.

Given detections from several sky surveys, skymesh decides which rows describe
the same physical object by grouping nearby positions into clusters that hold
at most one detection per catalog. Everything runs as Spark joins,
aggregations and windows, so the work spreads over a cluster and grows with
the data.
"""

__version__ = "0.1.0"
