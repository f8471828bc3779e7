"""Spark-native reconciliation of till shift reports against bank statements.

The library answers one business question at any scale: per day and payment
type, how much money should have reached the bank according to the tills,
and how much did. Every step is a DataFrame transform that Spark plans,
partitions and shuffles; only the small rule, rate and calendar dimensions
are read on the driver, and always behind a size check.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
