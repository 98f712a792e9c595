"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as a reference.
"""
