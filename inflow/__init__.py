"""inflow: load files, databases, REST APIs and message logs into tables with Spark.

Sources return DataFrames, transforms map DataFrame to DataFrame and work on
batches and streams alike, and sinks write tables or start streaming queries.
The caller owns the SparkSession.
"""

__version__ = "0.1.0"
