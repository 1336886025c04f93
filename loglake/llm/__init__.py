"""Operators that prepare text for language-model training.

Every module holds one operator that takes and returns DataFrames.  Nothing
else in the library imports this package.
"""
