"""rillet: DataFrame jobs for ratings, text, graph, log and regression analytics on Spark.

Every job is a plain function over DataFrames (or a ``run_*`` job that reads the
named Parquet tables of a folder) and is expressed with Spark SQL, Structured
Streaming or MLlib, so Catalyst plans it and the cluster runs it.
"""

__all__ = ["session"]
