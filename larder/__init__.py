"""larder: Spark analytics for a recipe-delivery business.

Customer geocoding and nearest-supplier assignment, clickstream sessions and
daily reports, top-N order and part rankings, and streaming ingestion, all as
functions from DataFrames to DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
