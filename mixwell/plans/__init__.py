"""Predefined jobs that run on a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write results also take
``output``, the folder for their output tables, which defaults to a new folder under
``spark.checkpoint.dir``.
"""
