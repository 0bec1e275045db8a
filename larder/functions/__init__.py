"""Column expressions shared by the operators and reports.

Each function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""
