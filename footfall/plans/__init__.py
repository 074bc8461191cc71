"""Predefined pipelines that run the jobs and reports on a dataset folder.

Each is a function of ``(spark, folder)`` that returns a DataFrame. The folder is treated as read-only:
each run writes its tables, topics and checkpoints to a new workspace under ``spark.checkpoint.dir``.

Most functions have an equivalent DuckDB SQL query next to them, which the tests use as a reference.
"""
