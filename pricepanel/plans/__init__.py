"""Predefined queries: functions that take a Spark session and a directory of input tables.

Queries that write output also take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with reference
implementations in plain DuckDB SQL, which the tests compare the query results against.
"""
