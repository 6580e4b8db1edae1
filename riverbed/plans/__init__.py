"""End-to-end jobs over the input tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""
