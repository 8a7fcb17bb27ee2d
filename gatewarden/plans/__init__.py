"""Ready-made jobs and reports. Each takes a Spark session and the folder of
the stored tables, reads what it needs and returns a DataFrame."""
