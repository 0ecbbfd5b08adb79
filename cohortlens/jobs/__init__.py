"""Batch jobs that publish tables and models.

Each takes ``(spark, data_dir)`` and an optional ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs are idempotent: restarting with the same directory neither loses nor duplicates rows.
"""
