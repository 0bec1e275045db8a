"""Continuous and incremental processing of the clickstream."""
