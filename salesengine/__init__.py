"""Sales analytics on Spark.

Every operator is a function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and stays lazy until an action runs. ``salesengine.jobs``
wraps the operators as jobs that read a folder of Parquet tables.
"""

__all__ = ["jobs"]
