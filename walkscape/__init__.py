"""walkscape: building-level urban analytics on Spark.

Operators take DataFrames of raw building records and return DataFrames:
service-coverage gaps, descriptive statistics, cluster profiles, composite
attractiveness indices, stored tree models with per-building explanations,
nearest-neighbour graphs and spatial autocorrelation.  Every statistic is
computed by Spark jobs (aggregations, joins, windows), so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
