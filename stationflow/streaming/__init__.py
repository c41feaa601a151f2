"""Structured Streaming versions of the archive, history and forecast jobs.

Every stream reads files as they arrive, keeps its progress in a checkpoint
folder and merges each micro-batch into a Parquet table with
``foreachBatch``.  Merges are idempotent, so a micro-batch replayed after a
restart leaves the table as it was.
"""
