"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
take ``output_dir``, which defaults to a new subdirectory of the cluster's shared directory.

A ``NAME_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. The tests compare the two results.
"""
