"""Predefined queries. Each takes a SparkSession and a folder of ``<table>.parquet`` files, and returns a DataFrame.

The input folder is never modified. Queries that run a write job use a scratch store or directory under
``spark.checkpoint.dir``, so they act as a dry run of the job against the real tables.
"""
