"""Ready-made jobs over a folder of Parquet tables, one function per job.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.
"""
