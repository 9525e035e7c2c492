"""Complete jobs over named tables. Every job takes ``(spark, base_dir)`` and reads its
inputs as ``<base_dir>/<table>.parquet``; parameters have the documented defaults."""
