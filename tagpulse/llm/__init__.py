"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to
stored tables. Nothing else in the package imports this subpackage.
"""
