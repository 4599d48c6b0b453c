"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame.
Tables of documents have the columns ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``; further columns are kept or ignored as each
docstring says.
"""
