"""Ready-made queries over a folder of stored tables, and end-to-end jobs with input/output paths.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame; the ``*_SQL`` constants
beside them state the same result in plain SQL over tables registered under their own names.
"""
