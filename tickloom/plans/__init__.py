"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. The data directory is
treated as read-only; queries write any tables or checkpoints to a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as
the reference implementation.
"""
