"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds plain SQL equivalents of many queries, used by the tests.
"""
