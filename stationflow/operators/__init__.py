"""Transforms from DataFrames to a DataFrame.  None of them writes or collects."""
