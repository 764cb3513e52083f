"""Jobs and queries. Each public query takes ``(spark, source_dir)`` and returns a DataFrame."""
