"""strata: batch and streaming medallion jobs for title, profile and review exports on Spark.

Raw exports land in a bronze layer, are typed, deduplicated and checked in a silver layer, and
are summarised in a gold layer. Every step is a DataFrame transformation, so Catalyst plans it and
the work runs on executors; only table replacement and stream control touch the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
