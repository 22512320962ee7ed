"""Jobs, organized by business domain.

Each module contains models, which transform DataFrames into a DataFrame, and the jobs that run them. A job takes
``(spark, data_dir, settings)``, reads its sources from ``data_dir``, persists any outputs, and returns its result.
"""
