"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and reads only the columns it
names, so extra columns never clash. ``jobs`` applies the operators to the
tables of a data folder.
"""
