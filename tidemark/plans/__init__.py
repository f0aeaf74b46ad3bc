"""End-to-end jobs.  Each takes ``(spark, base_dir)`` where ``base_dir`` holds one
parquet table per feed, and returns the job's result as a DataFrame."""
