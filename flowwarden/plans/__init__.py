"""Predefined pipelines over a data directory that stores each table as ``<name>.parquet``.

Every plan takes a SparkSession and the data directory and returns a DataFrame. Plans that write
output use a new directory under ``spark.checkpoint.dir``, and streaming plans run until all
available input is processed. Each ``*_sql`` module holds the DuckDB reference queries used to test
the corresponding plan module.
"""
