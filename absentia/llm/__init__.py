"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames, with documented parameters and
defined results for nulls, empty texts, ties and empty tables. ``words`` and
``links`` hold what several of them share.
"""
