"""Operators that turn a corpus of documents into training data.

Each module holds one operator on a table of documents; ``queries`` applies
them to the ``documents`` table of a data folder.
"""
