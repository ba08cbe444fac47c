"""quarry: pattern mining, live-chat analytics and model jobs on Spark.

Operators take DataFrames and return DataFrames or small fitted models; the
jobs in :mod:`quarry.plans` bind them to tables stored as Parquet.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
