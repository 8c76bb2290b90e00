"""Structured Streaming versions of the counting, averaging, indexing and
snapshot jobs.

Sources are folders that new Parquet files land in. Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off with no input lost or counted twice. Results live in change-log tables
(see :class:`tallyloom.operators.upsert.ChangeLog`): ``foreachBatch`` appends
each micro-batch's changed rows under its batch id, so a replayed batch
rewrites only its own part, and a batch costs in proportion to its changes.
No watermark is set: late rows are never dropped, and the aggregation state
holds one row per result key.
"""
