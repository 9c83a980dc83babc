"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; :mod:`statloom.llm.queries` binds them to the
corpus tables with production settings.
"""
