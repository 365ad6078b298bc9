"""Preparing text for training language models.

Each module is one operator over a DataFrame of documents; ``queries`` applies
them to stored tables.  Nothing else in the library imports this subpackage.
"""
