"""Predefined queries over a directory of the standard Parquet tables; see `dataset`.

Each query is a function that takes (spark, data_dir) and returns a DataFrame. Queries that write tables use a new
workspace under `spark.checkpoint.dir`, so they never modify existing data. Each module `x` has a companion `x_sql`
with equivalent DuckDB SQL, which the tests use to compute the expected results.
"""
