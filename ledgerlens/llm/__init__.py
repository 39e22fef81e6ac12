"""Operators that prepare text, pages and vectors for training language models.

Every operator takes and returns Spark DataFrames; ``jobs`` applies each of them to a stored
table.  Nothing else in the library imports this package.
"""
