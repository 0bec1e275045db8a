"""End-to-end reports.

Each report has a DataFrame-level function (inputs are DataFrames, so callers
can pass filtered or streaming-derived tables) and a path-level function of
``(spark, base_dir)`` that reads the raw tables with their declared schemas.
"""
