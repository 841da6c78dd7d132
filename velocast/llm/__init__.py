"""Operators for preparing language-model training data.

Each module holds one operator that takes and returns DataFrames, plus the
job that applies it to a data folder's tables. Nothing else in ``velocast``
imports this package.
"""
