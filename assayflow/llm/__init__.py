"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames.  ``jobs`` applies each one to the tables of a
data folder; the modules beside it hold the operators.
"""
