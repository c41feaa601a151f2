"""Readers and writers: input tables, catalog tables, document files, fetching."""
