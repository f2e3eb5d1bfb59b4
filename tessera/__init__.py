"""tessera: build model-ready country-by-day panels on Apache Spark.

The library turns raw sources of different grain and naming (case counts,
test counts, demographic, economic, religious and sub-daily weather tables)
into feature tables and one country-by-day panel, using DataFrame operations
that Catalyst plans and that scale out with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
