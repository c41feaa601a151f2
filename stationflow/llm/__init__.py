"""Operators that turn a document corpus into language-model training data.

Each module holds one operator and stands alone; ``queries`` applies them to
the tables of a data folder.
"""
