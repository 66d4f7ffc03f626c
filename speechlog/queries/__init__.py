"""Report and job entry points. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

``data_dir`` contains the service's tables, as described in `sources.datasets`. Jobs write their
output to a new directory in the cluster's shared workspace, and streaming jobs replay historical
data over several runs. ``sql`` contains independent DuckDB reference queries for most results.
"""
