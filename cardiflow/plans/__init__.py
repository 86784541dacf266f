"""Predefined queries over a data directory containing the service's tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that also write output
accept an optional `output_dir`, which defaults to a new subdirectory of the shared directory.
"""
