"""Ready-made jobs.  Every job takes ``(spark, data_dir)`` plus keyword
parameters, reads the tables it needs from ``data_dir`` and returns a DataFrame."""
