"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read their input tables from ``data_dir``. Jobs that write
output also take ``out_dir``, which defaults to a temporary directory under ``spark.checkpoint.dir``.
"""
