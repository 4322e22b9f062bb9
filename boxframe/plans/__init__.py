"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write files use a new directory under `spark.checkpoint.dir`. To keep, reuse or resume
that output, call the underlying job with your own output directory.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
