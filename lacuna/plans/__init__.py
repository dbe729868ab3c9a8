"""Named queries over a folder of Parquet tables. Each takes a SparkSession and the folder and returns a DataFrame.

Queries that write output use a new folder under ``spark.checkpoint.dir``. Each module has a companion module
with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
