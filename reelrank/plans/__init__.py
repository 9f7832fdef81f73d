"""Predefined jobs that run on a directory of input tables.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables also take a
``store`` directory; if it is omitted, each run creates a new one in the cluster's shared directory.
Jobs that share a store reuse each other's output: data already stored is not reloaded from
``data_dir``. Each ``*_sql`` module provides DuckDB SQL reference queries for the corresponding
jobs, for use in tests.

*Silver* means the ratings that pass the cold-start filter, and the *newest model* is the highest
version in ``movie_factors``.
"""
