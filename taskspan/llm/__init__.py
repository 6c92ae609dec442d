"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and names of its columns, selects what it
needs (extra columns never clash) and returns a new DataFrame.  The jobs over
the tables of one folder are in :mod:`taskspan.llm.queries`.
"""
