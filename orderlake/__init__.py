"""Order analytics on Apache Spark, from raw shop documents to published KPI tables."""

__version__ = "0.2.0"
