"""feedlens: product analytics for feed and messenger event logs, on Spark.

The library turns raw feed and message events into user-day tables,
demographic slices, daily KPIs, audience shares, week-over-week
comparisons and interquartile-fence anomaly alerts, in batch and with
Structured Streaming.  Every operator is a function from DataFrames to a
lazy DataFrame built from Spark's own expressions, so Catalyst pushes
filters and column selections into the scans and the work is spread over
the cluster's shuffles.
"""

__version__ = "0.1.0"
