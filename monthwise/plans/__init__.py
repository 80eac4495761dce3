"""Whole jobs over a warehouse folder.

Each job takes ``(spark, base_dir)`` plus optional parameters and returns a
DataFrame in its published column names and types.
"""
