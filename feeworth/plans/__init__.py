"""Read-only analyses. Each takes `(spark, input_dir)` and returns a DataFrame."""
