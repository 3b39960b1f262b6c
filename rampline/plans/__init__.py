"""Batch jobs that read a directory of input tables.

Every job is a function ``(spark, data_dir) -> DataFrame``. Jobs that write tables also accept
``out_dir``, which defaults to a new scratch directory that exists for the application's lifetime.
"""
