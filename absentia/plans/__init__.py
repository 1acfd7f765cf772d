"""Named jobs. Each public job takes ``(spark, data_dir)`` plus optional parameters."""
