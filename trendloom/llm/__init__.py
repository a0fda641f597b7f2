"""Operators that turn a corpus of documents into training data for language models.

They use the library's general helpers, and nothing else in the library depends on them.
"""
