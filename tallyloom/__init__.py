"""tallyloom: batch and streaming text-record analytics as Spark DataFrame jobs.

The library turns delimited text feeds, free text and small numeric tables into
typed DataFrames and runs the classic record-processing jobs on them: word and
tag counts, positional inverted indexes, per-key averages and top-k reports,
lookup joins, weekday totals, sparse matrix arithmetic and k-means clustering.
Every operator is written with Spark's own DataFrame expressions so Catalyst
plans it and it scales across a cluster.
"""

__version__ = "0.1.0"
