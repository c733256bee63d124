"""Spark-native sales and cricket analytics.

Every query is a function from Spark DataFrames to a DataFrame, written with
built-in Spark SQL expressions so that Catalyst can prune columns, push filters
into the Parquet scan and keep the work inside whole-stage code generation.
Each query also has a ``*_job(spark, base_dir)`` form that reads the landed
tables from a folder and runs it.
"""

__version__ = "0.1.0"
