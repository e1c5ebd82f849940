"""Preparation of text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame, like the rest of
the library; ``queries`` holds the named jobs over a folder of tables.
"""
