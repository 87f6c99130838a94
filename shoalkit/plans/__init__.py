"""Batch jobs over the water monitoring tables.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write tables, models
or reports take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
