"""Named queries and file-to-file jobs.

Each query is a function ``(spark, folder)`` that reads the tables stored as
``<folder>/<table>.parquet`` and returns a DataFrame. Each job is a
``run_*`` function taking its input and output paths, as a scheduled batch
job would, and writing text lines.
"""
