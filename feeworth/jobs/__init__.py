"""Batch jobs that write tables, models and reports.

Each takes `(spark, input_dir, output_dir=None)` and returns its main result.
"""
