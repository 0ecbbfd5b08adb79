"""Streaming jobs that incrementally update tables as files arrive.

Each takes ``(spark, data_dir)``, an optional ``output_dir`` and a ``Pace``, and returns its output table.
Restarting with the same ``output_dir`` resumes from the checkpoint. Rows may arrive arbitrarily late and
any number of times, so there are no watermarks: state grows with the number of keys and is stored in RocksDB.
"""
