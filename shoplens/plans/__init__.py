"""Batch jobs over a data folder: each function takes ``(spark, data_dir)``,
reads the tables it needs and returns the job's result as a DataFrame."""
