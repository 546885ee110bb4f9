"""Predefined analyses over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Analyses that run a job write to a scratch directory; call the job directly to persist its outputs. The
``*_sql`` modules compute the same results in plain DuckDB SQL as an independent check.
"""
