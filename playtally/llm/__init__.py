"""Operators for preparing language-model training data from document tables.

Each operator is a function from DataFrames to a DataFrame; the queries in
``llm.queries`` apply them to the tables of an input folder.
"""
