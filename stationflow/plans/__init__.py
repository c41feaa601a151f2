"""Whole queries and jobs over a folder of input tables.

``queries`` holds read-only queries taking ``(spark, data_dir)``; ``jobs`` holds
the writing jobs (ingest, transform, union, marts, snapshot, the daily run).
"""
