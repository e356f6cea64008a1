"""Predefined queries: each takes a session and a Parquet data directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the job in
``riskloom.plans`` or ``riskloom.streaming`` to set the output path. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as a reference.
"""
