"""Operators for preparing language-model training data.

Every operator takes DataFrames and column names and returns DataFrames; the
jobs over a folder of tables are in :mod:`flowstats.llm.queries`.
"""
