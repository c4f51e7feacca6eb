"""Operators that prepare a document corpus for training language models.

Each module holds one operator as a function from DataFrames to DataFrames;
``queries`` applies them to the tables of an archive root. Nothing else in the
library imports this package.
"""
