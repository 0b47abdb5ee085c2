"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the Parquet tables declared in ``sources.tables`` and is never modified.
Queries that run a job write its output to a new scratch directory and return the written data. The
``*_sql`` modules provide DuckDB reference SQL, which the tests compare against the Spark results.
"""
