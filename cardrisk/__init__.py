"""Card-fraud analytics on Spark.

Lands raw card transactions in a Parquet lake, derives calendar, distance,
per-card velocity and historical-risk features, profiles and samples the
data, trains and evaluates a boosted-tree fraud model, and scores tables and
live streams with the same feature definitions.
"""

__all__ = ["schema"]
