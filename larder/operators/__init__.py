"""Reusable table operators: functions from DataFrames to a DataFrame."""
