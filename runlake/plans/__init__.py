"""Batch jobs, grouped by subject area.

In each package, the jobs take DataFrames or a warehouse, ``queries`` runs them on a directory of Parquet
exports, and ``sql/`` defines the same results in plain SQL.
"""
